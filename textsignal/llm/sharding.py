"""Shard assignment by vector bin packing, balancing bytes, tokens and rows together.

Group loads and residual shard capacities are vectors of fractions of the corpus totals. Each group is
assigned to the shard with the highest dot product, among those with enough byte capacity. Groups are
placed in weight tiers, heaviest first. Each tier is hash-partitioned into blocks of bounded size, and each
block packs into its own share of the capacity left by earlier tiers, so blocks run in parallel.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from textsignal.llm.texts import null_to_empty, text_key, word_count
from textsignal.operators.frames import (
    left_join_lookup,
    add_row_ids,
    add_running_total,
    materialize_narrow,
)

# Per-record overhead in bytes, excluding the text.
RECORD_BYTES = 8
GROUPS_PER_BLOCK = 50_000
# Group weights within a tier differ by less than this factor, so no single group can skew a block.
TIER_RATIO = 64
# A group that exceeds the capacity of a shard is split into parts of this many rows.
PART_ROWS = 512
MAX_SWEEPS = 16

_LOAD_COLUMNS = ("size", "n_tokens", "n_rows")


def with_load_columns(docs: DataFrame, n_tokens: Column | None = None) -> DataFrame:
    """Add the columns ``assign_shards`` requires: ``group_key`` (text hash), ``size`` in bytes and ``n_tokens``.

    ``n_tokens`` defaults to the word count; pass a column, such as the one from ``count_tokens``, to override
    it. Null and empty texts form one group, and their size is just the per-record overhead.
    """
    text = col("text")
    return docs.withColumns(
        {
            "group_key": text_key(text),
            "size": octet_length(null_to_empty(text)).cast("long") + RECORD_BYTES,
            "n_tokens": word_count(text) if n_tokens is None else n_tokens,
        }
    )


def assign_shards(
    docs: DataFrame, n_shards: int, block_groups: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous index within the shard, to the output of ``with_load_columns``.

    A group stays in one shard unless it exceeds a shard's capacity and has more than ``PART_ROWS`` rows.
    Rows with a null key form one group, and null loads count as zero. Slots are ordered by a hash of the
    id, so row order within a shard is pseudorandom; duplicate rows get distinct slots. Ties go to the
    lowest shard number. Empty input returns an empty DataFrame, and existing ``shard`` and ``slot``
    columns are overwritten. The result does not depend on the input partitioning.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    indexed_docs, row_id_column = add_row_ids(docs)
    row_loads = indexed_docs.select(
        col(row_id_column).alias("row_no"),
        struct("group_key", lit(0).cast("long").alias("part")).alias("item"),
        xxhash64("doc_id", "group_key").alias("turn"),
        *(
            coalesce(col(name).cast("long"), lit(0)).alias(name)
            for name in ("size", "n_tokens")
        ),
        lit(1).alias("n_rows"),
    )
    row_loads = materialize_narrow(row_loads, "loads")
    totals = np.array(
        [total or 1 for total in row_loads.agg(*_load_aggregates()).first()], float
    )
    row_loads = _split_heavy_groups(row_loads, totals, n_shards)
    group_assignments = _place_groups(
        materialize_narrow(
            row_loads.groupBy("item").agg(*_load_aggregates()), "groups"
        ),
        totals,
        n_shards,
        block_groups,
    )

    row_assignments = materialize_narrow(
        left_join_lookup(row_loads, col("item"), group_assignments).select(
            "row_no", "shard", "turn"
        ),
        "placed",
    )
    ranked = add_running_total(
        row_assignments, ["shard"], ["turn", "row_no"], lit(1), "place"
    )
    slots = ranked.select("row_no", "shard", (col("place") - 1).alias("slot"))
    return left_join_lookup(indexed_docs, col(row_id_column), slots).drop(row_id_column)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file holding a sorted, contiguous slot range."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.mode("errorifexists").partitionBy("shard").parquet(path)


def place_by_dot_product(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each load to the shard whose residual capacity has the highest dot product with it.

    The first dimension is bytes, and only shards with enough free bytes are eligible. If there are none,
    the shard with the most free bytes is used.
    """
    residual = residual.copy()
    byte_capacity = residual[:, 0]
    assignments = np.empty(len(loads), np.int32)
    for i, load in enumerate(loads):
        shard = np.where(byte_capacity >= load[0], residual @ load, -np.inf).argmax()
        assignments[i] = (
            shard if byte_capacity[shard] >= load[0] else byte_capacity.argmax()
        )
        residual[assignments[i]] -= load
    return assignments


def _load_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LOAD_COLUMNS]


def _dominant_share(totals: np.ndarray) -> Column:
    """Return a group's largest fraction of the corpus total across the load dimensions."""
    return greatest(
        *(col(name) / total for name, total in zip(_LOAD_COLUMNS, totals.tolist()))
    )


def _split_heavy_groups(
    row_loads: DataFrame, totals: np.ndarray, n_shards: int
) -> DataFrame:
    groups = row_loads.groupBy("item").agg(*_load_aggregates())
    heavy_groups = groups.filter(
        (_dominant_share(totals) > 1 / n_shards) & (col("n_rows") > PART_ROWS)
    ).select("item")
    # Safe to broadcast: in each of the three dimensions, fewer than n_shards groups can exceed a shard's capacity.
    heavy_groups = broadcast(materialize_narrow(heavy_groups, "heavy"))
    if heavy_groups.isEmpty():
        return row_loads
    ranked = add_running_total(
        row_loads.join(heavy_groups, "item", "left_semi"),
        ["item"],
        ["turn", "row_no"],
        lit(1),
        "rank",
    )
    split_rows = ranked.withColumn(
        "item", col("item").withField("part", ceil(col("rank") / PART_ROWS))
    ).drop("rank")
    return materialize_narrow(
        row_loads.join(heavy_groups, "item", "left_anti").unionByName(split_rows),
        "loads",
    )


def _place_groups(
    groups: DataFrame, totals: np.ndarray, n_shards: int, block_groups: int
) -> DataFrame:
    """Return the materialized ``(item, shard)`` assignments for all groups."""
    tier = floor(
        log(
            float(TIER_RATIO),
            greatest(lit(1.0), _dominant_share(totals) * float(totals[-1])),
        )
    ).alias("tier")
    tier_stats = groups.groupBy(tier).agg(count("*"), F.sum("size")).collect()
    residual = np.full((n_shards, len(_LOAD_COLUMNS)), 1 / n_shards)
    assignments = groups.select("item", lit(0).alias("shard")).filter(lit(False))
    for tier_id, n_groups, n_bytes in sorted(tier_stats, reverse=True):
        block_id = pmod(xxhash64("item"), lit(math.ceil(n_groups / block_groups)))
        tier_assignments = _place_tier(
            groups.filter(tier == tier_id).withColumn("block", block_id),
            totals,
            residual / n_bytes,
        )
        for shard, *load in (
            tier_assignments.groupBy("shard").agg(*_load_aggregates()).collect()
        ):
            residual[shard] -= load / totals
        assignments = assignments.union(tier_assignments.select("item", "shard"))
    return materialize_narrow(assignments, "shards")


def _place_tier(
    groups: DataFrame, totals: np.ndarray, residual_per_byte: np.ndarray
) -> DataFrame:
    def place_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("turn")
        loads = np.column_stack([block[name].to_numpy() for name in _LOAD_COLUMNS])
        order = _placement_order(loads / totals, len(residual_per_byte))
        assignments = place_by_dot_product(
            loads[order] / totals, residual_per_byte * loads[:, 0].sum()
        )
        return block.take(order).append_column("shard", pa.array(assignments))

    groups = groups.withColumn("turn", xxhash64("item"))
    schema = groups.withColumn("shard", lit(0)).schema
    return materialize_narrow(
        groups.groupBy("block").applyInArrow(place_block, schema), "tier"
    )


def _placement_order(loads: np.ndarray, n_shards: int) -> np.ndarray:
    """Return load indices with the heaviest first, then the rest in several sweeps of descending weight.

    Large texts mostly contribute bytes and small texts mostly contribute rows. A single sweep would
    allocate the byte capacity before any row-count skew became visible.
    """
    heaviest, remaining = np.split(
        np.argsort(-loads.sum(axis=1), kind="stable"), [4 * n_shards]
    )
    n_sweeps = np.clip(len(remaining) // (16 * n_shards), 1, MAX_SWEEPS)
    return np.concatenate(
        [heaviest, *(remaining[offset::n_sweeps] for offset in range(n_sweeps))]
    )
