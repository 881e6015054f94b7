"""Exact top-k inner product search over a sharded, impact-ordered index.

Query blocks are cross-joined with the shards (see ``impact_shard``), and the per-shard results are merged.
Each task handles one shard and a bounded number of blocks, so larger inputs increase task count, not task size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    forall,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from textsignal.llm.impact_shard import ImpactShard
from textsignal.operators.frames import materialize_narrow
from textsignal.operators.ranking import top_n_per_group

QUANTIZATION_SCALE = 256
# Together these bound the size of a task's score accumulators.
VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 256
BLOCKS_PER_TASK = 16

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int = QUANTIZATION_SCALE) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ImpactIndex:
    """A materialized ``(shard, postings)`` table that supports top-k searches for ``k`` up to ``max_k``."""

    shards: DataFrame
    n_shards: int
    max_k: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_own: bool = True,
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest inner products per query.

        ``queries`` must have ``vec_id`` and ``vector`` columns, and is filtered and deduplicated as in
        ``build_index``. Ties go to the smaller id. With ``exclude_own``, a query's own id is excluded from
        its results. Queries with the same id share one ranking.
        """
        if not 1 <= k <= self.max_k:
            raise ValueError(f"k must be from 1 to {self.max_k}")

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, postings in zip(batch["queries"], batch["postings"]):
                    shard = ImpactShard.from_bytes(postings.as_py())
                    query_ids, vectors = block.values.flatten()
                    query_ids = query_ids.to_numpy()
                    exclusion_mask = (shard.ids[:, None] == query_ids) & exclude_own
                    for query_indices, vec_ids, scores in shard.search(
                        _to_padded_matrix(vectors, shard.vectors.shape[1]),
                        exclusion_mask,
                        k,
                    ):
                        yield pa.record_batch(
                            {
                                "query_id": query_ids[query_indices],
                                "vec_id": vec_ids,
                                "score": scores,
                            }
                        )

        queries = materialize_narrow(_select_valid_vectors(queries), "queries")
        n_queries = queries.count()
        blocks = queries.groupBy(
            _partition_id(n_queries, block_queries).alias("block")
        ).agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        partitioned_blocks = blocks.repartitionById(
            _num_partitions(n_queries, block_queries * BLOCKS_PER_TASK), "block"
        )
        # Without the hint, Spark may collect one side of the join on the driver to broadcast it.
        shard_block_pairs = self.shards.repartitionById(
            self.n_shards, "shard"
        ).crossJoin(partitioned_blocks.hint("shuffle_replicate_nl"))
        candidates = shard_block_pairs.mapInArrow(search_blocks, _RESULT_SCHEMA)
        top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def build_index(
    vectors: DataFrame, max_k: int, shard_vectors: int = VECTORS_PER_SHARD
) -> ImpactIndex:
    """Build an index from the ``vec_id`` and ``vector`` (integer array) columns. Other columns are ignored.

    Rows with a null id, vector or component are dropped, and duplicate rows are removed. Vectors are
    zero-padded, so their lengths may differ. Empty input produces an index that returns no results. Among
    identical vectors, only the ``max_k + 1`` smallest ids can ever be returned, so only those are indexed.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        shard = ImpactShard.build(
            rows["vec_id"].to_numpy(),
            _to_padded_matrix(rows["vector"].combine_chunks()),
        )
        return pa.table({"shard": rows["shard"][:1], "postings": [shard.to_bytes()]})

    pruned_vectors = materialize_narrow(
        top_n_per_group(
            _select_valid_vectors(vectors), ["vector"], ["vec_id"], max_k + 1
        ),
        "vectors",
    )
    n_vectors = pruned_vectors.count()
    sharded_vectors = pruned_vectors.select(
        _partition_id(n_vectors, shard_vectors).alias("shard"), "vec_id", "vector"
    )
    shards = materialize_narrow(
        sharded_vectors.groupBy("shard").applyInArrow(
            build_shard, "shard int, postings binary"
        ),
        "impacts",
    )
    return ImpactIndex(shards, _num_partitions(n_vectors, shard_vectors), max_k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    return typed_vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    ).distinct()


def _num_partitions(n_rows: int, rows_per_partition: int) -> int:
    return max(1, math.ceil(n_rows / rows_per_partition))


def _partition_id(n_rows: int, rows_per_partition: int) -> Column:
    return pmod(
        xxhash64("vec_id", "vector"), lit(_num_partitions(n_rows, rows_per_partition))
    ).cast("int")


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per vector.

    Components beyond ``width`` are dropped, since they would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
