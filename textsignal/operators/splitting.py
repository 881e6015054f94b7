"""Seeded, deterministic random splits that are independent of row order and partitioning."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from textsignal.defaults import SEED

DUPLICATES_PER_TASK = 20_000
_HASH_BUCKETS = 2**40


def random_split(
    df: DataFrame, weights: Mapping[str | int, float], output_col: str, seed: int = SEED
) -> DataFrame:
    """Add ``output_col``, assigning each row a key of ``weights`` with probability proportional to its weight.

    The assignment is a hash of the seed, the row and its ``copy_no``. Reruns and task retries therefore
    produce the same split, and exact duplicates are assigned independently rather than all to one split.
    """
    if min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError("split weights must not be negative or all zero")
    bucket = pmod(xxhash64(lit(seed), *df.columns, "copy_no"), lit(_HASH_BUCKETS))
    upper_bounds = list(accumulate(weights.values()))
    split_cases = [
        when(col("draw") < int(bound / upper_bounds[-1] * _HASH_BUCKETS), lit(name))
        for name, bound in zip(weights, upper_bounds)
    ]
    hashed_df = number_duplicates(df).withColumn("draw", bucket)
    return hashed_df.select(*df.columns, coalesce(*split_cases).alias(output_col))


def train_test_split(
    df: DataFrame, train_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add ``side``, which is ``train`` for about ``train_fraction`` of the rows and ``test`` for the rest."""
    return random_split(
        df, {"train": train_fraction, "test": 1 - train_fraction}, "side", seed
    )


def number_duplicates(
    df: DataFrame, copies_per_task: int = DUPLICATES_PER_TASK
) -> DataFrame:
    """Add ``copy_no``, which numbers identical rows from 1.

    Duplicates are aggregated to counts before the shuffle and exploded again after it. To avoid skew,
    a very frequent row is exploded in ranges across multiple tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("n_copies"))
    one = lit(1).cast("bigint")
    range_start = col("first_no")
    n_copies = col("n_copies")
    infrequent_df = counts_df.filter(n_copies <= copies_per_task).withColumn(
        "first_no", one
    )
    frequent_df = (
        counts_df.filter(n_copies > copies_per_task)
        .withColumn("first_no", explode(sequence(one, n_copies, one * copies_per_task)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_numbers = sequence(
        range_start, least(range_start + (copies_per_task - 1), n_copies)
    )
    return infrequent_df.unionByName(frequent_df).select(
        *df.columns, explode(copy_numbers).alias("copy_no")
    )
