"""Tests for document chunking and sequence packing, including a round-trip check."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_preserves_other_columns,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from textsignal.llm import queries
from textsignal.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_pieces,
)
from textsignal.llm.tables import read_table
from textsignal.operators.execution import create_small_dataframe


def reference_pieces(rows, library_ids, capacity):
    for (doc_id, _), ids in zip(rows, library_ids([text for _, text in rows])):
        ids = np.array([*ids, 2], "<u4")
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def reference_best_fit(lengths, capacity):
    loads = []
    for length in lengths:
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return loads


def validate_sequence_loads(packed_rows, capacity):
    """Assert that no sequence has gaps or overlaps or exceeds capacity, and return each one's token count."""
    loads = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= capacity
    return loads


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_linear_scan_reference(lengths):
    loads = Counter()
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert sorted(loads.values()) == sorted(reference_best_fit(lengths, 20))


def test_edge_case_documents_round_trip_through_packing(spark, library_ids):
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_documents())
        ),
        capacity=64,
    )
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), capacity=64)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    validate_sequence_loads(rows, 64)
    unpacked = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert Counter(unpacked) == Counter(
        reference_pieces(make_edge_case_documents(), library_ids, 64)
    )
    assert_preserves_other_columns(packed_df, {"offset"})


def test_tree_merge_combines_underfilled_bins_across_groups(spark):
    rng = random.Random(4)
    lengths = [rng.randint(1, 20) for _ in range(400)]
    # 100 groups, each filling about 40% of a bin. Without merging, each group would use its own bin.
    chunks_df = create_small_dataframe(spark, [(n,) for n in lengths], "length int")
    packed_rows = pack_pieces(chunks_df, capacity=100, group_size=4).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert len(validate_sequence_loads(packed_rows, 100)) <= 1.15 * sum(lengths) / 100


def test_tree_merge_preserves_unmergeable_bins(spark):
    chunks_df = spark.range(1500).selectExpr("if(id % 5 = 0, 7, 60) AS length")
    packed_rows = pack_pieces(chunks_df, capacity=100, group_size=100).collect()
    assert (
        len(packed_rows) == 1500
        and len(validate_sequence_loads(packed_rows, 100)) == 1200
    )


def test_invalid_lengths_get_null_offsets(spark):
    packed_df = pack_pieces(
        create_small_dataframe(
            spark, [(None,), (0,), (11,), (10,), (3,)], "length int"
        ),
        capacity=10,
    )
    assert {row.length: row.offset for row in packed_df.collect()} == {
        None: None,
        0: None,
        11: None,
        10: 0,
        3: 0,
    }


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_chunk(create_documents_df(spark, [])))
        ).collect()
        == []
    )


def test_query_packs_as_tightly_as_global_best_fit_decreasing(
    spark, small_tables, library_ids
):
    docs = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    packed_rows = queries.packed_pieces(spark, small_tables).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_pieces(docs, library_ids, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths_desc = sorted((row.length for row in packed_rows), reverse=True)
    assert len(validate_sequence_loads(packed_rows, 1024)) == len(
        reference_best_fit(lengths_desc, 1024)
    )
