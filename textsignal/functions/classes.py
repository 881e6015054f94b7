"""Column expressions for class labels and per-class scores."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    when,
)

from textsignal.defaults import CLASSES


def is_valid_class(label_col: str) -> Column:
    """Return whether the named integer column holds a valid sentiment class, or null for null input."""
    return col(label_col).between(min(CLASSES), max(CLASSES))


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the array's maximum value. Ties resolve to the lowest index."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def margin(scores: Column, class_id: int) -> Column:
    """Return the score of the given class minus the highest score among the other classes."""
    return scores[class_id] - greatest(
        *(scores[other_id] for other_id in CLASSES if other_id != class_id)
    )


def top_probability(scores: Column) -> Column:
    """Return the softmax probability of the highest-scoring class."""
    return 1 / _sum_shifted_exp(scores)


def log_loss(scores: Column, label: Column) -> Column:
    """Return the negative log of the true class's softmax probability, which stays finite even for extreme scores."""
    return log(_sum_shifted_exp(scores)) + (
        array_max(scores) - get(scores, label.cast("int"))
    )


def prediction_counts(weight: Column | None = None) -> list[Column]:
    """Aggregate the ``prediction`` column into per-class counts ``pred_0``, ``pred_1`` and ``pred_2``."""
    weight = lit(1) if weight is None else weight
    return [
        F.sum(when(col("prediction") == class_id, weight).otherwise(0)).alias(
            f"pred_{class_id}"
        )
        for class_id in CLASSES
    ]


def majority_class() -> Column:
    """Return the most frequent class from the ``prediction_counts`` columns. Ties resolve to the lowest class ID."""
    return argmax(array(*(f"pred_{class_id}" for class_id in CLASSES)))


def _sum_shifted_exp(scores: Column) -> Column:
    """Sum ``exp(score - max_score)`` over all classes. Subtracting the maximum prevents overflow."""
    max_score = array_max(scores)
    return total(exp(scores[class_id] - max_score) for class_id in CLASSES)
