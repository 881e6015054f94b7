"""Metrics over a small contingency table, stored in a single column as a nested array of counts.

In a confusion matrix, rows are true classes and columns are predictions. A metric is null when its
denominator is 0. Counts are multiplied in floating point to avoid overflow.
"""

from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count_if,
    flatten,
    get,
    greatest,
    lit,
    log,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from textsignal.defaults import CLASSES


def contingency_table(
    row_field: str, column_field: str, n_rows: int = len(CLASSES)
) -> Column:
    """Aggregate two columns of zero-based indices into a contingency table, ignoring out-of-range values."""
    row_conditions = [col(row_field) == row_index for row_index in range(n_rows)]
    column_conditions = [col(column_field) == class_index for class_index in CLASSES]
    return array(
        *(array(*(count_if(a & b) for b in column_conditions)) for a in row_conditions)
    )


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def row_totals(table: Column) -> Column:
    """Return the sum of each row."""
    return transform(table, lambda row: array_sum(row))


def column_totals(table: Column) -> Column:
    """Return the sum of each column."""
    return transform(
        table[0], lambda _, j: array_sum(transform(table, lambda row: get(row, j)))
    )


def diagonal(table: Column) -> Column:
    """Return the counts on the main diagonal."""
    return transform(table, lambda row, i: get(row, i))


def grand_total(table: Column) -> Column:
    """Return the sum of all counts."""
    return array_sum(flatten(table))


def accuracy(table: Column) -> Column:
    """Compute accuracy: the diagonal sum divided by the total count."""
    return try_divide(array_sum(diagonal(table)), grand_total(table))


def weighted_f1(table: Column) -> Column:
    """Compute the mean per-class F1 score, weighted by support."""

    def weighted_class_f1(row: Column, i: Column) -> Column:
        support = array_sum(row)
        n_predicted = get(column_totals(table), i)
        return when(
            support > 0, 2 * get(row, i) / (support + n_predicted) * support
        ).otherwise(0.0)

    return try_divide(
        array_sum(transform(table, weighted_class_f1), "double"), grand_total(table)
    )


def cohen_kappa(table: Column) -> Column:
    """Compute Cohen's kappa: the agreement between rows and columns, corrected for chance."""
    n = grand_total(table).cast("double")
    marginal_products = zip_with(
        row_totals(table), column_totals(table), lambda a, b: a.cast("double") * b
    )
    chance_term = array_sum(marginal_products, "double")
    return try_divide(n * array_sum(diagonal(table)) - chance_term, n * n - chance_term)


def purity(table: Column) -> Column:
    """Compute purity: the sum of the row maxima divided by the total count."""
    row_maxima = transform(table, lambda row: array_max(row))
    return try_divide(array_sum(row_maxima), grand_total(table))


def adjusted_rand(table: Column) -> Column:
    """Compute the adjusted Rand index of the two clusterings from pair counts."""

    def count_pairs(counts: Column) -> Column:
        return array_sum(transform(counts, lambda n: n / 2 * (n - 1)), "double")

    row_pairs = count_pairs(row_totals(table))
    column_pairs = count_pairs(column_totals(table))
    cell_pairs = count_pairs(flatten(table))
    total_pairs = count_pairs(array(grand_total(table)))
    return try_divide(
        2 * (cell_pairs * total_pairs - row_pairs * column_pairs),
        row_pairs * (total_pairs - column_pairs)
        + column_pairs * (total_pairs - row_pairs),
    )


def normalized_mutual_information(table: Column) -> Column:
    """Compute the clusterings' mutual information, normalized by the arithmetic mean of their entropies."""

    def entropy(counts: Column) -> Column:
        probabilities = transform(
            F.filter(counts, lambda n: n > 0), lambda n: n / grand_total(table)
        )
        return array_sum(transform(probabilities, lambda p: -p * log(p)), "double")

    entropy_sum = entropy(row_totals(table)) + entropy(column_totals(table))
    mutual_information = greatest(entropy_sum - entropy(flatten(table)), lit(0.0))
    return try_divide(2 * mutual_information, entropy_sum)


def optimal_assignment(table: Column) -> Column:
    """Find the one-to-one assignment of rows to columns that maximizes the sum of matched counts.

    Returns a struct with that sum in ``n_matched`` and each row's assigned column in ``columns``.
    Ties are broken by lexicographic order.
    """

    def score_assignment(index: int, columns: tuple[int, ...]) -> Column:
        cells = array(*(get(get(table, i), j) for i, j in enumerate(columns)))
        return struct(
            array_sum(cells).alias("n_matched"),
            lit(-index).alias("preference"),
            lit(list(columns)).alias("columns"),
        )

    return greatest(
        *(
            score_assignment(*candidate)
            for candidate in enumerate(permutations(CLASSES))
        )
    )
