"""Tests for row IDs and for running totals over groups that span partitions."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import col

from textsignal.operators.execution import session_setting, create_small_dataframe
from textsignal.operators.frames import add_row_ids, add_running_total
from textsignal.sources.folders import scratch_scope


def test_add_row_ids_preserves_edge_case_columns_and_scratch_is_cleaned_up(
    spark, scratch_purposes
):
    rows = [("same", 1)] * 5 + [(None, None)]
    column_names = ["row_no", "a.b c", "twice", "TWICE"]
    df = create_small_dataframe(spark, rows, "text string, size bigint").selectExpr(
        "*", "null", "map(1, text)"
    )
    with scratch_scope(spark):
        indexed_df, id_col = add_row_ids(df.toDF(*column_names))
        result = indexed_df.collect()
        assert scratch_purposes() == ["numbered"]
    assert scratch_purposes() == []
    assert indexed_df.columns == [*column_names, id_col] and id_col not in column_names
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert all(row[2:4] == (None, {1: row[0]}) for row in result)
    assert len({row[id_col] for row in result}) == len(rows)


@pytest.mark.parametrize("n_ranges", [8, 50])
def test_running_total_of_skewed_group_spans_range_partitions(spark, n_ranges):
    rows = [("hot" if i % 3 else [None, "cold"][i % 2], i, i % 7) for i in range(600)]
    df = create_small_dataframe(
        spark, rows, "span string, carried bigint, value bigint"
    )
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", str(n_ranges)),
    ):
        result = (
            add_running_total(df, ["span"], ["carried"], col("value"), "total")
            .orderBy("carried")
            .collect()
        )
    for key in ("hot", "cold", None):
        expected = itertools.accumulate(
            value for row_key, _, value in rows if row_key == key
        )
        assert [row.total for row in result if row.span == key] == list(expected)
