"""Exact area under the ROC curve, computed without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, try_divide


def roc_auc(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` per group from ``margin`` and ``positive``.

    ``auc`` is the fraction of (positive, negative) pairs in which the positive has the larger margin,
    with ties counting as one half, or null if there are no such pairs. Rows are aggregated by margin,
    and the distinct margins are range-partitioned. Pairs are counted within each partition, and then
    across partitions from their totals.
    """
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    margin_counts_df = (
        df.groupBy(*keys, "margin")
        .agg(
            count_if("positive").alias("n_positive"),
            count_if(~col("positive")).alias("n_negative"),
        )
        .withColumn("wins", n_positive / 2 * n_negative)
    )
    partitioned_df = margin_counts_df.repartitionByRange(*keys, "margin").withColumn(
        "range_no", spark_partition_id()
    )
    range_totals_df = _merge_partial_aucs(partitioned_df, [*keys, "range_no"], "margin")
    return _merge_partial_aucs(range_totals_df, keys, "range_no").select(
        *keys,
        n_positive,
        n_negative,
        try_divide("wins", n_positive.cast("double") * n_negative).alias("auc")
    )


def _merge_partial_aucs(
    partials_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial counts over disjoint margin ranges, where a range's positives outrank all preceding negatives."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_negatives = F.sum("n_negative").over(cumulative_window) - col(
        "n_negative"
    )
    wins = col("wins") + col("n_positive").cast("double") * preceding_negatives
    totals = [F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")]
    return partials_df.withColumn("wins", wins).groupBy(*keys).agg(*totals)
