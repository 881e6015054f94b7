"""Statistical significance of classifier metrics: paired comparisons and bootstrap confidence intervals."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from textsignal.defaults import SEED
from textsignal.functions import contingency
from textsignal.operators.frames import left_join_lookup
from textsignal.operators.metrics import confusion_tables, filter_valid_pairs
from textsignal.operators.ranking import top_n_per_group
from textsignal.sources.folders import materialize

# Runs are packed in id order into bitmask blocks of 2 ** 6, one bit per run.
_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS

BOOTSTRAP_RESAMPLES = 2_000
# With fewer rows, a percentile interval is too unreliable to report.
MIN_BOOTSTRAP_ROWS = 100


def compare_runs(scored_df: DataFrame) -> DataFrame:
    """Compute McNemar's statistic for every pair of runs, over the tweets that both scored.

    Rows are deduplicated to the latest valid one per run and tweet, with ties broken by the smallest
    prediction and then the smallest label.

    To avoid pairing runs for every tweet, each tweet's results are packed into bitmasks, tweets with
    identical masks are aggregated, and only the distinct masks are exploded into run pairs. However
    often a tweet is scored, it contributes one row per block of runs to the join.
    """
    valid_df = filter_valid_pairs(scored_df)
    # Sequential run numbers keep the blocks dense even when run ids are sparse.
    run_ids_df = (
        valid_df.filter("run_id is not null")
        .select("run_id")
        .distinct()
        .orderBy("run_id")
    )
    runs_df = materialize(
        run_ids_df.withColumn("run_no", monotonically_increasing_id()), "runs"
    )
    order_by = [desc("scored_at"), "prediction", "label"]
    latest_df = top_n_per_group(
        valid_df.join(runs_df, "run_id"), ["tweet_id", "run_no"], order_by, limit=1
    )
    run_bit = expr(f"shiftleft(1L, int(run_no & {_BLOCK_SIZE - 1}))")
    masks_df = latest_df.groupBy(
        "tweet_id", shiftright("run_no", _BLOCK_BITS).alias("block")
    ).agg(
        bit_or(run_bit).alias("scored"),
        bit_or(when(col("label") == col("prediction"), run_bit).otherwise(0)).alias(
            "right"
        ),
    )
    block_pairs_df = generate_block_pairs(masks_df)
    mask_counts_df = block_pairs_df.groupBy(*block_pairs_df.columns).agg(
        count("*").alias("n_tweets")
    )
    run_pairs_df = _explode_run_masks(
        _explode_run_masks(mask_counts_df, "a"), "b"
    ).filter("run_a < run_b")

    def count_tweets_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_tweets")).otherwise(0))

    correct_a = col("right_a")
    correct_b = col("right_b")
    counts_df = run_pairs_df.groupBy("run_a", "run_b").agg(
        count_tweets_if(correct_a & correct_b).alias("both_right"),
        count_tweets_if(correct_a & ~correct_b).alias("only_a"),
        count_tweets_if(~correct_a & correct_b).alias("only_b"),
        count_tweets_if(~correct_a & ~correct_b).alias("both_wrong"),
    )
    for run_col in ("run_a", "run_b"):
        lookup_df = runs_df.select("run_no", col("run_id").alias(run_col))
        counts_df = left_join_lookup(counts_df, col(run_col), lookup_df).select(
            counts_df.columns
        )
    only_a, only_b = col("only_a"), col("only_b")
    return counts_df.withColumn(
        "mcnemar", try_divide(F.pow(only_a - only_b, 2), only_a + only_b)
    )


def generate_block_pairs(masks_df: DataFrame) -> DataFrame:
    """Self-join each tweet's (``block``, ``scored``, ``right``) rows, pairing a block with itself and all later ones.

    The join is salted to handle skew: a tweet's n blocks are hashed into about sqrt(n) salt values (the
    ``lane_*`` columns), and the salts of both sides are part of the join key. Its pairs are therefore
    generated by up to n tasks, while a tweet with few blocks is not replicated at all.
    """
    n_salts = floor(sqrt(count("*").over(Window.partitionBy("tweet_id"))))
    salted_df = masks_df.withColumn("n_lanes", n_salts).select(
        "tweet_id",
        pmod(xxhash64("block"), col("n_lanes")),
        explode(sequence(lit(0), col("n_lanes") - 1)),
        *("block", "scored", "right"),
    )
    left_df, right_df = (
        salted_df.toDF(
            "tweet_id",
            f"lane_{side}",
            f"lane_{other_side}",
            f"block_{side}",
            f"scored_{side}",
            f"right_{side}",
        )
        for side, other_side in ("ab", "ba")
    )
    join_keys = ["tweet_id", "lane_a", "lane_b"]
    return (
        left_df.join(right_df, join_keys).filter("block_a <= block_b").drop(*join_keys)
    )


def f1_intervals(
    scored_df: DataFrame, keys: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Compute ``weighted_f1`` per group with a 95% bootstrap confidence interval, ``f1_low`` to ``f1_high``.

    Sampling rows with replacement is equivalent to a multinomial draw from the confusion matrix, so
    resampling needs only each group's nine counts.
    """

    @arrow_udf("array<double>")
    def bootstrap_interval(matrices: pa.Array) -> pa.Array:
        intervals = [
            _bootstrap_f1_interval(np.array(matrix), seed)
            for matrix in matrices.to_pylist()
        ]
        return pa.array(intervals, pa.list_(pa.float64()))

    confusion_matrix = col("table")
    return (
        confusion_tables(scored_df, keys)
        .withColumn("ends", bootstrap_interval(confusion_matrix))
        .select(
            *keys,
            contingency.grand_total(confusion_matrix).alias("n_rows"),
            contingency.weighted_f1(confusion_matrix).alias("weighted_f1"),
            get("ends", 0).alias("f1_low"),
            get("ends", 1).alias("f1_high"),
        )
    )


def _explode_run_masks(masks_df: DataFrame, side: str) -> DataFrame:
    """Explode one side's bitmasks into a row per run, with its run number and whether it was correct."""
    bit_positions = sequence(lit(0), lit(_BLOCK_SIZE - 1))
    scored_positions = F.filter(
        bit_positions, lambda pos: getbit(f"scored_{side}", pos) == 1
    )
    return masks_df.withColumn("place", explode(scored_positions)).withColumns(
        {
            f"run_{side}": shiftleft(f"block_{side}", _BLOCK_BITS) + col("place"),
            f"right_{side}": getbit(f"right_{side}", "place") == 1,
        }
    )


def _bootstrap_f1_interval(
    confusion_matrix: np.ndarray, seed: int
) -> list[float] | None:
    n_rows = confusion_matrix.sum()
    if n_rows < MIN_BOOTSTRAP_ROWS:
        return None
    resamples = np.random.default_rng(seed).multinomial(
        n_rows, confusion_matrix.ravel() / n_rows, BOOTSTRAP_RESAMPLES
    )
    matrices = resamples.reshape(-1, *confusion_matrix.shape)
    support = matrices.sum(axis=2)
    predicted = matrices.sum(axis=1)
    f1 = 2 * matrices.diagonal(axis1=1, axis2=2) / np.maximum(support + predicted, 1)
    return np.percentile((f1 * support).sum(axis=1) / n_rows, [2.5, 97.5]).tolist()
