"""Stateless streaming queries that clean or label incoming tweets. Late rows are never dropped."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from textsignal.functions.cleaning import clean_text
from textsignal.operators.execution import cache_scope
from textsignal.operators.json_records import (
    select_accepted_records,
    check_tweet_lines,
    select_quarantined_lines,
)
from textsignal.operators.models import ClusterModel
from textsignal.operators.validation import filter_valid_rows
from textsignal.sources.folders import exists, list_hidden_entries, write_table_once
from textsignal.sources.json_lines import (
    add_file_names,
    add_line_numbers,
    read_json_lines,
    with_file_metadata,
)
from textsignal.streaming.runner import start, read_file_stream

CLEANED_SCHEMA = "file_name string, line_no bigint, tweet_id bigint, cleaned string"
LABELLED_SCHEMA = "tweet_id bigint, tweets string, label int"

_LOG = logging.getLogger(__name__)


def start_cleaning(
    spark: SparkSession,
    inbox: str,
    folder: str,
    every: str | None = None,
    join_parts: bool = False,
) -> StreamingQuery:
    """Start a query that cleans tweets from JSON Lines files as they arrive in ``inbox``.

    Valid rows are written to ``<folder>/cleaned``, and rejected lines to ``<folder>/quarantine`` with the
    rejection reason. Each micro-batch is written atomically as one partition of each table, so replaying
    it is idempotent.

    Files prefixed with ``_`` or ``.`` are treated as incomplete and skipped until renamed. A warning is
    logged for each of them at startup. See ``add_file_names`` for ``join_parts``.
    """
    for hidden_path in list_hidden_entries(spark, inbox):
        _LOG.warning("%s is not read while its name begins with _ or .", hidden_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cache_scope() as cache:
            validated_df = add_line_numbers(
                check_tweet_lines(add_file_names(batch_df, inbox, join_parts)),
                keep=cache,
            )
            cleaned_df = select_accepted_records(validated_df).withColumn(
                "cleaned", clean_text(col("tweets"))
            )
            write_table_once(
                cleaned_df.drop("tweets"), f"{folder}/cleaned/batch={batch_id}"
            )
            write_table_once(
                select_quarantined_lines(validated_df),
                f"{folder}/quarantine/batch={batch_id}",
            )

    lines_df = with_file_metadata(
        read_file_stream(spark, inbox, "value string", "text")
    )
    return start(lines_df.writeStream.foreachBatch(write_batch), folder, every)


def read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned tweets written so far by ``start_cleaning``."""
    paths = [path for path in [f"{folder}/cleaned"] if exists(spark, path)]
    return spark.read.schema(CLEANED_SCHEMA).parquet(*paths).drop("batch")


def start_cluster_labelling(
    tweets: DataFrame, model: ClusterModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that cleans raw tweets and appends them with their cluster label to ``<folder>/labelled``.

    The output is JSON Lines. The file sink records committed files in its metadata log, so Spark readers
    only see completed micro-batches.
    """
    cleaned_df = filter_valid_rows(tweets).select(
        "tweet_id", clean_text(col("tweets")).alias("tweets")
    )
    writer = (
        model.label(cleaned_df)
        .writeStream.format("json")
        .option("path", f"{folder}/labelled")
    )
    return start(writer, folder, every)


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled tweets written so far by ``start_cluster_labelling``."""
    return read_json_lines(spark, f"{folder}/labelled", LABELLED_SCHEMA)
