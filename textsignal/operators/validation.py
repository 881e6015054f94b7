"""Text and label column selection, and row validation."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from textsignal.functions.classes import is_valid_class

CORRUPT_RECORD = "_corrupt_record"


def select_text(df: DataFrame, text: str | int = "tweets") -> DataFrame:
    """Select the text column, by name or position, as the string column ``tweets``."""
    return df.select(_resolve_column(df, text).cast("string").alias("tweets"))


def select_labeled(df: DataFrame, label: str | int, text: str | int) -> DataFrame:
    """Select the label and text columns, by name or position, as ``label`` and ``tweets``.

    Positions ignore the corrupt record column added by schema inference, so a malformed line does
    not shift them.
    """
    return df.select(
        _resolve_column(df, label).alias("label"),
        _resolve_column(df, text).cast("string").alias("tweets"),
    )


def select_corpus(df: DataFrame) -> DataFrame:
    """Select the first three columns by position as ``label_a``, ``label_b`` and ``tweets``."""
    return df.select(
        _resolve_column(df, 0).try_cast("bigint").alias("label_a"),
        _resolve_column(df, 1).try_cast("bigint").alias("label_b"),
        _resolve_column(df, 2).cast("string").alias("tweets"),
    )


def select_labeled_output(df: DataFrame, label: str = "label") -> DataFrame:
    """Project labelled texts to the output schema: ``tweets``, then ``label``."""
    return df.select("tweets", col(label).alias("label"))


def filter_valid_rows(
    df: DataFrame, label_cols: Sequence[str] = (), check_range: bool = True
) -> DataFrame:
    """Keep rows with non-null text and a valid sentiment class in each of ``label_cols``.

    If ``check_range`` is false, any non-null label is accepted. The predicates are pushed down to the scan.
    """
    return df.filter(_is_valid(label_cols, check_range))


def find_rejected_rows(
    df: DataFrame, label_cols: Sequence[str] = (), check_range: bool = True
) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, with one row per validation error.

    Adds ``column_name``, ``reason`` (null_text, null_label or bad_label) and, for an invalid label,
    ``bad_value``.
    """
    errors = [_error_struct("tweets", when(isnull("tweets"), "null_text"), lit(None))]
    for label in label_cols:
        reason = when(isnull(label), "null_label")
        if check_range:
            reason = reason.when(~is_valid_class(label), "bad_label")
        errors.append(_error_struct(label, reason, col(label)))
    invalid_df = df.filter(~_is_valid(label_cols, check_range))
    return invalid_df.select("*", inline(array(*errors))).filter(isnotnull("reason"))


def _is_valid(label_cols: Sequence[str], check_range: bool) -> Column:
    conditions = [isnotnull(column) for column in ("tweets", *label_cols)]
    if check_range:
        conditions += [is_valid_class(label) for label in label_cols]
    return reduce(and_, conditions)


def _error_struct(column_name: str, reason: Column, value: Column) -> Column:
    return struct(
        lit(column_name).alias("column_name"),
        reason.alias("reason"),
        value.cast("bigint").alias("bad_value"),
    )


def _resolve_column(df: DataFrame, column: str | int) -> Column:
    if isinstance(column, int):
        column = [name for name in df.columns if name != CORRUPT_RECORD][column]
    return df["`{}`".format(column.replace("`", "``"))]
