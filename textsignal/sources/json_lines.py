"""Read and write JSON Lines files, as parsed records or as numbered raw lines for strict validation."""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from textsignal.defaults import MAX_JSON_FILES
from textsignal.operators.execution import create_small_dataframe
from textsignal.sources.folders import (
    absolute_path,
    list_hidden_entries,
    materialize,
    require_paths_absent,
    new_scratch_path,
    scratch_scope,
)
from textsignal.sources.tables import SCHEMAS


def read_json_lines(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a JSON Lines file or directory. Without a schema, inference requires an extra scan.

    A malformed line produces a row of nulls, which is later rejected by validation.
    """
    return spark.read.json(path, schema=schema)


def read_json_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read JSON Lines with an input table's schema, preserving malformed lines in ``_corrupt_record``."""
    return with_tweet_ids(read_json_lines(spark, path, json_schema(table_name)))


def require_fields(df: DataFrame, field_names: Sequence[str], path: str) -> None:
    """Raise if a non-empty input has no row with all the given fields set, e.g. because field names differ."""
    fields_df = df.select(*field_names)
    if fields_df.dropna().isEmpty() and not fields_df.isEmpty():
        raise ValueError(
            f"no row of {path} has the fields {', '.join(field_names)}; a corpus can also be read by position"
        )


def json_schema(table_name: str) -> str:
    """Return the JSON Lines read schema for a table. Apply ``with_tweet_ids`` to the loaded DataFrame."""
    return f"{SCHEMAS[table_name]}, id bigint, _corrupt_record string"


def with_tweet_ids(df: DataFrame) -> DataFrame:
    """Fill null ``tweet_id`` values from ``id``, the field name used by collectors, and drop ``id``."""
    return df.withColumn("tweet_id", coalesce("tweet_id", "id")).drop("id")


def write_json_lines(
    df: DataFrame, output_dir: str, max_files: int | None = MAX_JSON_FILES
) -> None:
    """Write a DataFrame as UTF-8 JSON Lines to a new directory. Fails without changes if it exists.

    Each file is written by one task, so limiting the file count also limits parallelism. With a limit,
    rows are first computed at full parallelism and staged as zstd-compressed Parquet, which the writer
    tasks only need to copy. Pass ``max_files=None`` for large outputs to write one file per task.
    """
    spark = df.sparkSession
    require_paths_absent(spark, output_dir)
    with scratch_scope(spark):
        if max_files is not None:
            staging_path = new_scratch_path(spark, "json-rows")
            df.write.parquet(staging_path, compression="zstd")
            df = spark.read.schema(df.schema).parquet(staging_path).coalesce(max_files)
        df.write.mode("errorifexists").json(output_dir)


def read_lines(
    spark: SparkSession,
    path: str,
    validate: Callable[[DataFrame], DataFrame] = lambda df: df,
    join_parts: bool = False,
) -> DataFrame:
    """Read a text file, or a directory recursively, as ``file_name``, ``line_no`` and ``line_text``.

    ``validate`` may add columns. Its result is materialized once before line numbers are assigned. A
    byte-order mark is stripped at the start of a file but preserved on any other line.
    """
    lines_df = add_file_names(
        with_file_metadata(spark.read.text(path, recursiveFileLookup=True)),
        path,
        join_parts,
    )
    return add_line_numbers(
        validate(lines_df), keep=partial(materialize, purpose="lines")
    )


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each entry under ``path`` that Spark skips due to a ``_`` or ``.`` prefix."""
    hidden_df = create_small_dataframe(
        spark, [(uri,) for uri in list_hidden_entries(spark, path)], "path string"
    )
    return hidden_df.select(
        _relative_file_name(col("path"), absolute_path(spark, path)).alias("file_name")
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text scan with its source file path and split offset."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def add_file_names(
    lines_df: DataFrame, root: str, join_parts: bool = False
) -> DataFrame:
    """Add ``file_name``, relative to ``root``, and a read-order ``serial`` to ``with_file_metadata`` output.

    With ``join_parts``, a subdirectory of ``part-`` files is treated as one file. All its parts must then
    be read together.
    """
    file_name = _relative_file_name(
        col("path"), absolute_path(lines_df.sparkSession, root)
    )
    if join_parts:
        file_name = regexp_replace(file_name, r"/part-[^/]*$", "")
    return lines_df.withColumns(
        {"file_name": file_name, "serial": monotonically_increasing_id()}
    )


def add_line_numbers(
    lines_df: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a 1-based ``line_no`` per file to ``add_file_names`` output. Other columns pass through.

    No task has to process a whole file: ``serial`` is consecutive within each split, and a cumulative
    sum of the split line counts provides the offset that converts it to a line number.

    ``keep`` materializes or caches a DataFrame. This keeps ``serial`` stable between the aggregation and
    the join, and gives Spark the size of the offsets so it broadcasts them only below its threshold.
    """
    persisted_df = keep(lines_df)
    split_keys = ["path", "split_start"]
    splits_df = persisted_df.groupBy("file_name", *split_keys).agg(
        count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy(*split_keys)
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - col("last")).alias("shift")
    )
    passthrough_cols = [
        name
        for name in lines_df.columns
        if name not in ("file_name", "serial", *split_keys)
    ]
    line_no = (col("serial") + col("shift")).alias("line_no")
    return persisted_df.join(keep(offsets_df), split_keys).select(
        "file_name", line_no, *passthrough_cols
    )


def _relative_file_name(uri: Column, root: str) -> Column:
    path = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_extract(
        path, rf"(?s)^(?:[^/]*(?://[^/]*)?{re.escape(root.rstrip('/'))}|.*)/(.+)", 1
    )
