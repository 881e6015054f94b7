"""Row IDs, lookup joins and running totals that handle duplicate rows and heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from textsignal.sources.folders import materialize

PARTITIONS_PER_NARROW_FILE = 16


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    struct_col = unique_column_name("box", df)
    with_struct = df.withColumn(struct_col, struct)
    return with_struct.withColumns(
        {
            name: col(struct_col)[name]
            for name in with_struct.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def materialize_narrow(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a scratch table that is small relative to its corpus, coalescing it to avoid small files.

    Shuffle partitions are sized for full texts. With only a few numbers per row, the overhead of writing,
    listing and opening one file per partition would dominate. Every core still gets a task.
    """
    spark = df.sparkSession
    n_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // PARTITIONS_PER_NARROW_FILE
    )
    return materialize(
        df.coalesce(max(n_files, spark.sparkContext.defaultParallelism)), purpose
    )


def add_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique ID to every row, including duplicates; return the DataFrame and the ID column's name.

    The result is materialized to a scratch table because a retried task could assign different IDs. Later
    passes read only the columns they need, and a ``scratch_scope`` cleans up the table.
    """
    id_col = unique_column_name("row_no", df)
    # Use positional column names, since Parquet rejects names that are duplicated or differ only in case.
    renamed = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    materialized = materialize(
        renamed.withColumn("row_no", monotonically_increasing_id()), "numbered"
    )
    return materialized.toDF(*df.columns, id_col), id_col


def left_join_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join on ``key`` and the lookup's first column, adding its other columns (null if unmatched).

    If the lookup is materialized, Spark knows its size: it broadcasts a small one, and
    otherwise splits skewed partitions.
    """
    _, *value_cols = lookup.columns
    join_key = unique_column_name("link", df, lookup)
    return (
        df.withColumn(join_key, key)
        .drop(*value_cols)
        .join(lookup.toDF(join_key, *value_cols), join_key, "left")
        .drop(join_key)
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` within each key group, including the current row.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition computes a local
    sum, offset by the total of the preceding partitions. ``order_by`` must be unique within a group.
    The input is read twice, so it should be materialized.
    """
    range_col = unique_column_name("span", df)
    offset_col = unique_column_name("carried", df)
    partitioned = df.repartitionByRange(*keys, *order_by)
    group_key = F.struct(*keys) if keys else lit(0)
    range_key = F.struct(
        group_key.alias("group"), spark_partition_id().alias("range_no")
    )
    partitioned = materialize_narrow(
        partitioned.withColumn(range_col, range_key), "ranges"
    )

    preceding_window = (
        Window.partitionBy(f"{range_col}.group")
        .orderBy(f"{range_col}.range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(range_col).agg(F.sum(value).alias(offset_col))
    offsets = subtotals.withColumn(
        offset_col, coalesce(F.sum(offset_col).over(preceding_window), lit(0))
    )

    running_window = (
        Window.partitionBy(range_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, range_col)
        .withColumn(output_col, col(offset_col) + F.sum(value).over(running_window))
        .drop(range_col, offset_col)
    )
