"""Multiclass metrics for rows with a true ``label`` and a ``prediction``.

All metrics derive from one aggregate of nine counts per group, partially aggregated before the only
shuffle. Rows whose label or prediction is not a valid class are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from textsignal.defaults import CLASSES
from textsignal.functions import contingency
from textsignal.functions.classes import is_valid_class

RATE_COLUMNS = ("precision", "recall", "fpr", "f1")
_COUNT_COLUMNS = ("support", *(f"pred_{class_no}" for class_no in CLASSES))


def filter_valid_pairs(predictions: DataFrame) -> DataFrame:
    """Keep the rows whose label and prediction are both valid classes."""
    return predictions.filter(is_valid_class("label") & is_valid_class("prediction"))


def confusion_tables(
    predictions: DataFrame, keys: Sequence[str] = (), sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's confusion matrix as ``table``, with per-label sums of ``sum_cols``.

    Groups with no valid label-prediction pair are excluded.
    """
    sums = [
        array(*(F.sum(when(col("label") == c, col(name))) for c in CLASSES)).alias(name)
        for name in sum_cols
    ]
    table = contingency.contingency_table("label", "prediction").alias("table")
    return (
        predictions.groupBy(*keys)
        .agg(table, *sums)
        .filter(contingency.grand_total(col("table")) > 0)
    )


def explode_table_cells(
    tables: DataFrame, row_alias: str, column_alias: str
) -> DataFrame:
    """Explode ``table`` into one row per cell, including zero counts, with its ``share`` of the row total."""
    rows = tables.select("*", posexplode("table").alias(row_alias, "cells"))
    cells = rows.select("*", posexplode("cells").alias(column_alias, "n_rows"))
    share = try_divide("n_rows", contingency.array_sum(col("cells")))
    return cells.withColumn("share", share).drop("table", "cells")


def confusion_matrix(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows by ``label`` and ``prediction``, returning nine rows per group."""
    cells = explode_table_cells(
        confusion_tables(predictions, keys), "label", "prediction"
    )
    return cells.select(
        *keys, col("label").cast("bigint"), col("prediction").cast("bigint"), "n_rows"
    )


def class_metrics(tables: DataFrame) -> DataFrame:
    """Expand ``confusion_tables`` to one row per true ``label``, with its counts and ``RATE_COLUMNS``.

    Precision is 0 for a class that is never predicted. The false positive rate is null if no other
    class occurs among the true labels.
    """
    table = col("table")
    cells = col("cells")
    label = col("label")
    class_counts = tables.select(
        "*", posexplode(table).alias("label", "cells")
    ).withColumns(
        {
            "support": contingency.array_sum(cells),
            **{f"pred_{class_no}": get(cells, class_no) for class_no in CLASSES},
            "hits": get(cells, label),
            "predicted": get(contingency.column_totals(table), label),
        }
    )
    support = col("support")
    true_positives = col("hits")
    n_predicted = col("predicted")
    return class_counts.filter(support > 0).withColumns(
        {
            "precision": coalesce(try_divide(true_positives, n_predicted), lit(0.0)),
            "recall": true_positives / support,
            "fpr": try_divide(
                n_predicted - true_positives, contingency.grand_total(table) - support
            ),
            "f1": 2 * true_positives / (support + n_predicted),
        }
    )


def classification_report(
    predictions: DataFrame, keys: Sequence[str] = (), averaged: Sequence[str] = ()
) -> DataFrame:
    """Return each group's metrics: one row per true class, plus an overall row with ``scope`` ``all``.

    ``pred_0`` to ``pred_2`` break down a row's ``support`` by predicted class. The ``all`` row sums the
    counts, weights the rates by support and is the only row with an ``accuracy``. For each column in
    ``averaged``, the report includes its mean over the rows in that scope.
    """
    # Each class contributes to two scopes: its own with weight 1, and "all" weighted by its support.
    scopes = stack(
        lit(2),
        col("label").cast("string"),
        lit(1).cast("bigint"),
        lit("all"),
        "support",
    )
    per_class = class_metrics(confusion_tables(predictions, keys, averaged))
    return (
        per_class.select("*", scopes.alias("scope", "weight"))
        .groupBy(*keys, "scope")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(
                (F.sum(col(name) * col("weight")) / F.sum("weight")).alias(name)
                for name in RATE_COLUMNS
            ),
            when(col("scope") == "all", F.sum("hits") / F.sum("support")).alias(
                "accuracy"
            ),
            *(
                (F.sum(get(name, col("label"))) / F.sum("support")).alias(name)
                for name in averaged
            ),
        )
    )


def accuracy_summary(
    predictions: DataFrame, keys: Sequence[str] = (), count_col: str = "n_test"
) -> DataFrame:
    """Return each group's row count as ``count_col``, with ``n_correct`` and ``accuracy``."""
    counts = predictions.groupBy(*keys).agg(
        count("*").alias(count_col),
        count_if(col("label") == col("prediction")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", try_divide("n_correct", count_col))


def agreement_report(df: DataFrame, label_a_col: str, label_b_col: str) -> DataFrame:
    """Measure agreement between two label columns: one row per class, plus one with ``scope`` ``all``.

    ``n_a``, ``n_b`` and ``n_both`` count the rows with the class in the first, the second and both
    columns. Per-class ``kappa`` is one-vs-rest Cohen's kappa.
    """
    table = col("table")
    n = contingency.grand_total(table)

    def build_summary(
        scope: Column, n_a: Column, n_b: Column, n_both: Column, cells: Column
    ) -> Column:
        counts = n_a.alias("n_a"), n_b.alias("n_b"), n_both.alias("n_both")
        return struct(scope.alias("scope"), *counts, cells.alias("table"))

    def summarize_one_vs_rest(row: Column, class_no: Column) -> Column:
        n_a = contingency.array_sum(row)
        n_b = get(contingency.column_totals(table), class_no)
        n_both = get(row, class_no)
        cells = array(
            array(n_both, n_a - n_both), array(n_b - n_both, n - n_a - n_b + n_both)
        )
        return build_summary(class_no.cast("string"), n_a, n_b, n_both, cells)

    overall = build_summary(
        lit("all"), n, n, contingency.array_sum(contingency.diagonal(table)), table
    )
    return (
        df.agg(contingency.contingency_table(label_a_col, label_b_col).alias("table"))
        .select(inline(concat(transform(table, summarize_one_vs_rest), array(overall))))
        .withColumn("kappa", contingency.cohen_kappa(table))
        .drop("table")
    )


def alignment_report(df: DataFrame, cluster_col: str, label_col: str) -> DataFrame:
    """Cross-tabulate clusters and classes into nine cells, and flag the optimal one-to-one assignment as ``matched``.

    ``aligned_accuracy`` is the fraction of all rows that fall in matched cells.
    """
    table = col("table")
    aligned = (
        df.agg(contingency.contingency_table(cluster_col, label_col).alias("table"))
        .withColumn("matching", contingency.optimal_assignment(table))
        .withColumn(
            "aligned_accuracy",
            try_divide("matching.n_matched", contingency.grand_total(table)),
        )
    )
    is_matched = (get("matching.columns", cluster_col) == col(label_col)).alias(
        "matched"
    )
    return explode_table_cells(aligned, cluster_col, label_col).select(
        cluster_col, label_col, "n_rows", is_matched, "aligned_accuracy"
    )
