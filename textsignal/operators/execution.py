"""Helpers for scoped caching, concurrent jobs and small DataFrames."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_FITS = 8
_TASKS_PER_CORE = 4
_SETTINGS_LOCK = threading.RLock()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config just long enough for Spark to capture it in a cache or a stream."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    # Without this, the cache keeps every shuffle partition, however small, and each pass launches a task for it.
    with session_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cache_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that eagerly caches DataFrames. They are unpersisted when the block exits."""
    with ExitStack() as stack:

        def cache(rows: DataFrame) -> DataFrame:
            stack.enter_context(persisted(rows)).count()
            return rows

        yield cache


def repartition_by_row_count(
    rows: DataFrame, n_rows: int, max_rows_per_task: int
) -> DataFrame:
    """Repartition evenly if the rows exceed one task's limit, using a multiple of the core count.

    Spark splits a scan by compressed bytes, which is a poor estimate of the size of the resulting vectors.
    """
    if n_rows <= max_rows_per_task:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * math.ceil(n_rows / (cores * max_rows_per_task)))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    tasks_per_item: int = 1,
) -> list[Result]:
    """Run iterative fits in a thread pool, so one fit's jobs use the idle time between another's.

    Fits whose ``tasks_per_item`` already saturates the cores run sequentially, which saves cache memory.
    """
    concurrency = math.ceil(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / tasks_per_item
    )
    with ThreadPoolExecutor(min(concurrency, MAX_CONCURRENT_FITS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data via Arrow, so Spark reads it without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
