"""Word and trigram counts over the ``tweets`` column.

Terms are partially aggregated in each task before the shuffle, so frequent terms do not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    posexplode_outer,
    sort_array,
)
from pyspark.sql.types import StructType

from textsignal.functions.terms import words
from textsignal.functions.trigrams import count_trigram_codes, decode_trigram

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error under 1%.
SKETCH_BITS = 14


def count_words(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each ``word`` as ``n_uses``, grouped by ``keys``."""
    tokens_df = texts_df.select(*keys, explode(words(col("tweets"))).alias("word"))
    return tokens_df.groupBy(*keys, "word").agg(count("*").alias("n_uses"))


def count_words_and_rows(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute the total count (``n_uses``) and document frequency (``n_rows``) of each ``word``."""
    sorted_words_df = texts_df.select(
        *keys, sort_array(words(col("tweets"))).alias("words")
    )
    # posexplode_outer stops Spark from inferring an empty-array filter that would tokenise and sort again.
    tokens_df = sorted_words_df.select(
        "*", posexplode_outer("words").alias("place", "word")
    ).dropna(subset="word")
    is_first_occurrence = ~col("word").eqNullSafe(get("words", col("place") - 1))
    return tokens_df.groupBy(*keys, "word").agg(
        count("*").alias("n_uses"), count_if(is_first_occurrence).alias("n_rows")
    )


def count_trigrams_and_rows(cleaned_df: DataFrame) -> DataFrame:
    """Compute the total count (``n_uses``) and document frequency (``n_rows``) of each ``trigram``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = count_trigram_codes(batch["tweets"])
            n_rows = np.bincount(matrix.buckets)
            n_uses = np.bincount(matrix.buckets, matrix.tfs)
            codes = np.flatnonzero(n_rows)
            yield pa.record_batch(
                {
                    "code": codes,
                    "n_uses": n_uses[codes].astype(np.int64),
                    "n_rows": n_rows[codes],
                }
            )

    batch_counts_df = cleaned_df.select("tweets").mapInArrow(
        count_per_batch, "code bigint, n_uses bigint, n_rows bigint"
    )
    totals_df = batch_counts_df.groupBy("code").agg(
        F.sum("n_uses").alias("n_uses"), F.sum("n_rows").alias("n_rows")
    )
    return totals_df.select(
        decode_trigram(col("code")).alias("trigram"), "n_uses", "n_rows"
    )


def build_vocabulary_sketches(cleaned_df: DataFrame, key: str) -> DataFrame:
    """Return ``n_rows`` and mergeable HyperLogLog sketches of the distinct ``words`` and ``trigrams`` per ``key``.

    Only sketches are shuffled, and their size does not grow with the vocabulary.
    """
    schema = (
        StructType([cleaned_df.schema[key]])
        .add("count_all", "long")
        .add("word", "string")
        .add("code", "long")
    )

    def extract_distinct_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key]
            matrix = count_trigram_codes(batch["tweets"])
            tokens = pc.split_pattern(batch["tweets"], " ")
            words_table = pa.table(
                {
                    key: keys.take(pc.list_parent_indices(tokens)),
                    "word": tokens.flatten(),
                }
            )
            trigram_keys = keys.take(matrix.per_entry(np.arange(batch.num_rows)))
            tables = [
                _group_by_all_columns(pa.table({key: keys}), ([], "count_all")),
                _group_by_all_columns(words_table).filter(pc.field("word") != ""),
                _group_by_all_columns(
                    pa.table(
                        {key: trigram_keys, "code": matrix.buckets.astype(np.int64)}
                    )
                ),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    return (
        cleaned_df.select(key, "tweets")
        .mapInArrow(extract_distinct_terms, schema)
        .groupBy(key)
        .agg(
            F.sum("count_all").alias("n_rows"),
            hll_sketch_agg("word", SKETCH_BITS).alias("words"),
            hll_sketch_agg("code", SKETCH_BITS).alias("trigrams"),
        )
    )


def _group_by_all_columns(table: pa.Table, *aggregates: tuple) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate(
        list(aggregates)
    )
