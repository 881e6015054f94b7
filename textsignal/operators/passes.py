"""Tree aggregation of count vectors into a model-sized array.

Each task reduces its partition to one array, and the partial sums are combined in a tree. A pass
therefore shuffles no input rows, and its cost is unaffected by skew across clusters or classes.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructField, StructType

from textsignal.functions.vectors import CountMatrix, Vectors
from textsignal.operators.execution import persisted

# Maximum number of partial sums combined by any one task or by the driver.
FAN_IN = 64
# With fewer rows, task startup overhead dominates a pass.
MIN_ROWS_PER_TASK = 25_000
# Small enough for a block's working arrays to fit in the CPU cache.
ROWS_PER_BLOCK = 2_000

_PARTIAL_SUM_SCHEMA = StructType([StructField("partial", BinaryType())])

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]
BlockAggregator = Callable[[CountMatrix, np.ndarray | None], np.ndarray]


def sum_over_batches(
    rows: DataFrame,
    summarize: BatchAggregator,
    shape: tuple[int, ...],
    n_partitions: int,
) -> np.ndarray:
    """Sum ``summarize(batch)``, an array of ``shape``, over all Arrow batches of ``rows``."""

    def merge_partials(batch: pa.RecordBatch) -> np.ndarray:
        return _sum_serialized_arrays(batch["partial"].to_pylist(), shape)

    partials_df = _sum_partitions(rows, summarize)
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partials_df = _sum_partitions(
            partials_df.repartition(n_partitions), merge_partials
        )
    return _sum_serialized_arrays([row.partial for row in partials_df.collect()], shape)


def sum_over_vectors(
    rows: DataFrame,
    vectors: Vectors,
    summarize: BlockAggregator,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``summarize(matrix, None)``, an array of ``shape``, over the vectors in one pass, without caching."""
    read = vectors.read

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        block_starts = range(0, batch.num_rows, ROWS_PER_BLOCK)
        return sum(
            summarize(read(batch["vector"].slice(start, ROWS_PER_BLOCK)), None)
            for start in block_starts
        )

    vectors_df = rows.select(vectors.column.alias("vector"))
    return sum_over_batches(
        vectors_df, summarize_batch, shape, vectors_df.rdd.getNumPartitions()
    )


@dataclass(frozen=True)
class VectorBlocks:
    """Count vectors and optional labels, cached as compact blocks for repeated passes."""

    blocks: DataFrame
    n_rows: int | None
    n_partitions: int

    def sized(
        self, n_rows: int, rows_per_task: int = MIN_ROWS_PER_TASK
    ) -> "VectorBlocks":
        """Return the blocks with ``n_rows`` set, coalesced to at most one partition per ``rows_per_task`` rows."""
        n_partitions = max(1, min(math.ceil(n_rows / rows_per_task), self.n_partitions))
        return VectorBlocks(self.blocks.coalesce(n_partitions), n_rows, n_partitions)

    def sum(self, summarize: BlockAggregator, shape: tuple[int, ...]) -> np.ndarray:
        """Sum ``summarize(matrix, labels)``, an array of ``shape``, over all blocks."""

        def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                summarize(*_deserialize_block(block.as_buffer()))
                for block in batch["block"]
            )

        return sum_over_batches(self.blocks, summarize_batch, shape, self.n_partitions)


@contextmanager
def vector_blocks(
    rows: DataFrame,
    vectors: Vectors,
    label: str | None = None,
    rows_per_task: int | None = MIN_ROWS_PER_TASK,
) -> Iterator[VectorBlocks]:
    """Cache the rows' vectors, and the ``label`` column if given, for the duration of the context.

    A pass runs one task per ``rows_per_task`` rows, and at most one per partition. Passing ``None`` skips
    the row count, which saves a scan: ``n_rows`` is then unknown, and a pass runs one task per partition.
    """
    label_cols = [col(label).cast("int")] if label else []
    packed_df = rows.select(vectors.column.alias("vector"), *label_cols).mapInArrow(
        partial(_pack, vectors.read), "n_rows bigint, block binary"
    )
    with persisted(packed_df) as cached_df:
        n_rows = (
            None
            if rows_per_task is None
            else (cached_df.agg(F.sum("n_rows")).first()[0] or 0)
        )
        blocks = VectorBlocks(
            cached_df.select("block"), n_rows, cached_df.rdd.getNumPartitions()
        )
        yield blocks if n_rows is None else blocks.sized(n_rows, rows_per_task)


def _sum_partitions(rows: DataFrame, summarize: BatchAggregator) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(summarize(batch) for batch in batches if batch.num_rows)
        if isinstance(partial_sum, np.ndarray):
            yield pa.record_batch({"partial": [partial_sum.astype(float).tobytes()]})

    return rows.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)


def _sum_serialized_arrays(partials: list[bytes], shape: tuple[int, ...]) -> np.ndarray:
    return sum(
        (np.frombuffer(data).reshape(shape) for data in partials), np.zeros(shape)
    )


def _pack(
    read: Callable[[pa.Array], CountMatrix], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
            chunk = batch.slice(start, ROWS_PER_BLOCK)
            matrix = read(chunk["vector"])
            arrays = [
                matrix.offsets,
                matrix.buckets,
                matrix.tfs,
                *(labels.to_numpy() for labels in chunk.columns[1:]),
            ]
            downcast_arrays = [
                array.astype(np.min_scalar_type(int(array.max(initial=0))))
                for array in arrays
            ]
            yield pa.record_batch(
                {"n_rows": [chunk.num_rows], "block": [pickle.dumps(downcast_arrays)]}
            )


def _deserialize_block(block: pa.Buffer) -> tuple[CountMatrix, np.ndarray | None]:
    offsets, buckets, tfs, *labels = pickle.loads(block)
    matrix = CountMatrix(
        offsets.astype(np.intp), buckets.astype(np.intp), tfs.astype(float)
    )
    return matrix, labels[0] if labels else None
