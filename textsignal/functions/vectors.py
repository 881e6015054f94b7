"""Sparse count vectors and the linear algebra operations that Spark SQL lacks.

A count vector is a struct of sorted ``bucket_nos`` and their term frequencies ``tfs``. An Arrow batch
of these structs is already in compressed sparse row (CSR) layout, so NumPy can process it without a
per-row Python loop.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct, transform, unwrap_udt
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from textsignal.functions.terms import hash_bucket, words

COUNTS_TYPE = StructType(
    [
        StructField("bucket_nos", ArrayType(IntegerType())),
        StructField("tfs", ArrayType(IntegerType())),
    ]
)
NEAREST_TYPE = StructType(
    [StructField("cluster_no", IntegerType()), StructField("sq_distance", DoubleType())]
)
# Type tag that ``pyspark.ml`` uses to distinguish serialized sparse vectors from dense ones.
_SPARSE_VECTOR_TYPE = 0
# Sized so that a chunk stays in the CPU cache while it is multiplied by each dense vector.
_ENTRIES_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class CountMatrix:
    """A batch of count vectors in CSR format. Row ``i`` spans entries ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    buckets: np.ndarray
    tfs: np.ndarray

    @classmethod
    def tally(
        cls, lengths: np.ndarray, buckets: np.ndarray, width: int
    ) -> "CountMatrix":
        """Count bucket occurrences per row, where ``lengths`` splits the flat ``buckets`` array into rows."""
        index_dtype = np.int32 if len(lengths) * width < 2**31 else np.int64
        row_starts = np.arange(len(lengths) + 1, dtype=index_dtype) * width
        flat_indices, tfs = np.unique(
            np.repeat(row_starts[:-1], lengths) + buckets, return_counts=True
        )
        offsets = np.searchsorted(flat_indices, row_starts)
        return cls(
            offsets, flat_indices - np.repeat(row_starts[:-1], np.diff(offsets)), tfs
        )

    def as_lists(self, tf_dtype: type) -> list[pa.ListArray]:
        """Return the per-row buckets and counts as two Arrow list arrays."""
        offsets = pa.array(self.offsets.astype(np.int32))
        entries = self.buckets.astype(np.int32, copy=False), self.tfs.astype(
            tf_dtype, copy=False
        )
        return [pa.ListArray.from_arrays(offsets, values) for values in entries]

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        is_non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(is_non_empty))
        sums[is_non_empty] = np.add.reduceat(
            entry_values, self.offsets[:-1][is_non_empty]
        )
        return sums

    def sq_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return self.row_sums(np.square(self.tfs, dtype=float))

    def dot(self, vectors: np.ndarray) -> np.ndarray:
        """Compute dot products with dense vectors. The result has shape (vectors, rows)."""
        products = np.zeros((len(vectors), len(self.offsets) - 1))
        non_empty_rows = np.flatnonzero(np.diff(self.offsets))
        _, chunk_starts = np.unique(
            self.offsets[non_empty_rows] // _ENTRIES_PER_CHUNK, return_index=True
        )
        for rows in np.split(non_empty_rows, chunk_starts)[1:]:
            start = self.offsets[rows[0]]
            end = self.offsets[rows[-1] + 1]
            buckets, tfs, row_starts = (
                self.buckets[start:end],
                self.tfs[start:end],
                self.offsets[rows] - start,
            )
            # Bucket indices are always in range, and clipping is cheaper than bounds checking.
            products[:, rows] = [
                np.add.reduceat(vector.take(buckets, mode="clip") * tfs, row_starts)
                for vector in vectors
            ]
        return products

    def distance_offsets(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared distances minus each row's squared norm, which is sufficient to rank centroids."""
        return np.square(centroids).sum(axis=1, keepdims=True) - 2 * self.dot(centroids)

    def weighted_sum(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(self.buckets, self.per_entry(row_weights) * self.tfs, width)

    def group_sums(self, groups: np.ndarray, n_groups: int, width: int) -> np.ndarray:
        """Sum the rows by group. The result has shape (groups, width)."""
        flat_indices = self.per_entry(groups * width) + self.buckets
        return np.bincount(flat_indices, self.tfs, n_groups * width).reshape(
            n_groups, width
        )


@dataclass(frozen=True, eq=False)
class Vectors:
    """Per-row count vectors, defined by a Spark column and a function that converts a batch of it to a matrix.

    Counting and arithmetic run in the same UDF call, so vectors are never serialized between the two.
    """

    column: Column
    width: int
    read: Callable[[pa.Array], CountMatrix]

    def counts(self) -> Column:
        """Return the vectors as structs of ``bucket_nos`` and ``tfs``."""
        return self._map(COUNTS_TYPE, lambda matrix: matrix.as_lists(np.int32))

    def as_ml_vector(self) -> Column:
        """Return the vectors as sparse ``VectorUDT`` values for ``pyspark.ml`` estimators."""
        width = self.width

        def build_sparse_fields(matrix: CountMatrix) -> list:
            buckets, tfs = matrix.as_lists(float)
            n_rows = len(buckets)
            return [
                np.full(n_rows, _SPARSE_VECTOR_TYPE, np.int8),
                np.full(n_rows, width, np.int32),
                buckets,
                tfs,
            ]

        return self._map(VectorUDT(), build_sparse_fields)

    def nearest(self, centroids: np.ndarray) -> Column:
        """Return the nearest centroid's ``cluster_no`` and ``sq_distance``. Ties go to the lowest index."""

        def find_nearest(matrix: CountMatrix) -> list:
            partial_distances = matrix.distance_offsets(centroids)
            sq_distances = np.maximum(
                partial_distances.min(axis=0) + matrix.sq_norms(), 0.0
            )
            return [partial_distances.argmin(axis=0).astype(np.int32), sq_distances]

        return self._map(NEAREST_TYPE, find_nearest)

    def _map(
        self, result_type: DataType, compute_fields: Callable[[CountMatrix], list]
    ) -> Column:
        """Build a struct column by applying ``compute_fields`` to each batch. Null input yields a null struct."""
        read_batch = self.read
        field_names = (
            result_type.sqlType() if isinstance(result_type, VectorUDT) else result_type
        ).names

        @arrow_udf(result_type)
        def map_vectors(batch: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                compute_fields(read_batch(batch)), field_names, mask=batch.is_null()
            )

        return map_vectors(self.column)


def from_ml_vector(vector: Column) -> Column:
    """Convert a vector from ``Vectors.as_ml_vector`` to a struct of ``bucket_nos`` and ``tfs``."""
    fields = unwrap_udt(vector)
    return struct(
        fields["indices"].alias("bucket_nos"),
        fields["values"].cast("array<int>").alias("tfs"),
    )


def word_vectors(text: Column, width: int) -> Vectors:
    """Return hashed word count vectors. Words are hashed in the JVM and counted in the Python worker."""

    def read_batch(buckets: pa.ListArray) -> CountMatrix:
        return CountMatrix.tally(
            _list_lengths(buckets), buckets.flatten().to_numpy(), width
        )

    return Vectors(
        transform(words(text), lambda word: hash_bucket(word, width)), width, read_batch
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
