"""Pack tokenized documents into fixed-capacity sequences using hierarchical best-fit bin packing.

Pieces (document chunks) are hash-partitioned into groups, and each group is packed with best-fit
decreasing. Nearly full bins are closed. Open bins become items in the parent group, which packs the
open bins of all its children the same way, up to the root. Packing uses only lengths, not token data.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from textsignal.llm.byte_bpe import load_vocabulary
from textsignal.llm.texts import (
    Texts,
    as_lists,
    map_text_batches,
    lengths_to_offsets,
    expand_ranges,
)
from textsignal.operators.frames import (
    left_join_lookup,
    add_row_ids,
    materialize_narrow,
)

CAPACITY = 1024
EOS_TOKEN_ID = 2
# Target number of pieces per group. Larger groups let best fit waste less space.
GROUP_SIZE = 32_768
MIN_FAN_IN = 8
FULL_BIN_THRESHOLD = 0.99
# Token ids are stored as little-endian uint32, the format that data loaders expect.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PLACEMENT_SCHEMA = (
    "item bigint, sequence_id bigint, offset bigint, group bigint, open_load bigint"
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents and return ``(doc_id, piece, start, length, token_ids)`` without a shuffle.

    ``eos_token_id`` is appended to every document, so a null or empty text is one token long. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder, and the others are
    full. Null ids and duplicate rows are processed like any other row, and other columns are ignored.
    """
    vocabulary = load_vocabulary(vocabulary_path)

    def chunk_batch(texts: Texts) -> pa.Array:
        ids, offsets = vocabulary.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_token_id).astype(TOKEN_ID_DTYPE)
        offsets = offsets + np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // capacity)
        starts_from_end = expand_ranges(-n_pieces, n_pieces) * capacity
        starts = np.maximum(0, np.repeat(np.diff(offsets), n_pieces) + starts_from_end)
        piece_offsets = np.append(np.repeat(offsets[:-1], n_pieces) + starts, len(ids))
        columns = [
            starts,
            np.diff(piece_offsets),
            Texts(
                ids.view(np.uint8), piece_offsets * TOKEN_ID_DTYPE.itemsize
            ).to_arrow(),
        ]
        return as_lists(
            lengths_to_offsets(n_pieces),
            pa.StructArray.from_arrays(columns, ["start", "length", "token_ids"]),
        )

    pieces = map_text_batches(
        col("text"),
        chunk_batch,
        "array<struct<start: bigint, length: bigint, token_ids: binary>>",
    )
    return docs.select("doc_id", posexplode(pieces).alias("piece", "cut")).select(
        "doc_id", "piece", "cut.*"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Bin-pack rows by ``length`` into few sequences, without gaps, adding ``sequence_id`` and ``offset``.

    Duplicate rows are each placed, and ties in length follow row order. Rows whose length is null or
    outside 1 to ``capacity`` cannot be packed and get nulls. Empty input yields empty output, and existing
    columns with the same names are overwritten. Full pieces are not shuffled, and no task holds much
    more than ``group_size`` lengths.
    """
    df, row_id_col = add_row_ids(pieces.drop("sequence_id", "offset"))
    is_short = col("length").between(1, capacity - 1).eqNullSafe(True)
    short_pieces = df.filter(is_short)
    items = materialize_narrow(
        short_pieces.select(col(row_id_col).alias("item"), col("length").cast("long")),
        "lengths",
    )
    n_groups = max(1, math.ceil(items.count() / group_size))
    grouped_items = items.withColumn("group", pmod(xxhash64("item"), lit(n_groups)))
    packed = left_join_lookup(
        short_pieces,
        col(row_id_col),
        _pack_level(grouped_items, n_groups, capacity, group_size),
    )

    is_full = col("length") == capacity
    full_piece_cols = {
        "sequence_id": when(is_full, col(row_id_col)),
        "offset": when(is_full, lit(0).cast("long")),
    }
    return packed.union(df.filter(~is_short).withColumns(full_piece_cols)).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``lengths`` of its pieces for masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.filter("sequence_id is not null")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in; return bin ids (each bin's first item index) and offsets."""
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r tokens of free space.
    free_space_mask = 0
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths):
        bin_id, free_space = item_idx, capacity
        if candidates := free_space_mask >> length:
            free_space = length + (candidates & -candidates).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def _pack_level(
    items: DataFrame, n_groups: int, capacity: int, group_size: int
) -> DataFrame:
    """Recursively pack this level of the tree and those above it; return ``(item, sequence_id, offset)``."""
    max_open_bins = max(MIN_FAN_IN**2, group_size // MIN_FAN_IN)
    placements = items.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity, max_open_bins), _PLACEMENT_SCHEMA
    )
    placements = materialize_narrow(placements, "bins")
    if n_groups == 1:
        return placements.select("item", "sequence_id", "offset")
    open_bins = placements.filter("open_load is not null").select(
        "item", col("open_load").alias("length"), "group"
    )
    # Use the largest fan-in that fits in a parent group, since merged bins are never split again.
    max_observed_open_bins = (
        open_bins.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    )
    fan_in = MIN_FAN_IN * max_open_bins // max_observed_open_bins
    parent_items = open_bins.withColumn("group", floor(col("group") / fan_in))
    merged = _pack_level(
        parent_items, math.ceil(n_groups / fan_in), capacity, group_size
    )
    return left_join_lookup(
        placements, col("sequence_id"), merged.toDF("bin", "merged_id", "bin_offset")
    ).select(
        "item",
        coalesce("merged_id", "sequence_id").alias("sequence_id"),
        (col("offset") + coalesce("bin_offset", lit(0))).alias("offset"),
    )


def _pack_group(group: pa.Table, capacity: int, max_open_bins: int) -> pa.Table:
    """Pack one group. Each bin is identified by its first item, whose ``open_load`` is set if the bin stays open."""
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    bin_ids, offsets = best_fit(group["length"].to_pylist(), capacity)
    loads = np.bincount(bin_ids, group["length"].to_numpy(), group.num_rows).astype(
        np.int64
    )

    # The emptiest bins are the best merge candidates. Close the rest to bound the size of the parent group.
    underfull = np.flatnonzero((loads > 0) & (loads < FULL_BIN_THRESHOLD * capacity))
    is_closed = np.ones(group.num_rows, bool)
    is_closed[
        underfull[np.argsort(loads[underfull], kind="stable")][:max_open_bins]
    ] = False
    return pa.table(
        {
            "item": group["item"],
            "sequence_id": group["item"].take(bin_ids),
            "offset": offsets,
            "group": group["group"],
            "open_load": pa.array(loads, mask=is_closed),
        }
    )
