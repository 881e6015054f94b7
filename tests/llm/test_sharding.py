"""Tests for shard balancing, co-location of duplicate texts and slot assignment."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpora import (
    assert_preserves_other_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from textsignal.llm import queries
from textsignal.llm.sharding import (
    assign_shards,
    place_by_dot_product,
    with_load_columns,
    write_shards,
)
from textsignal.llm.tables import read_table


def compute_shard_imbalances(rows):
    """Assert that slots are contiguous and return (max - min) / mean of the per-shard byte, token and row counts."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    loads = np.array(
        [
            np.sum([(row.size, row.n_tokens, 1) for row in shard_rows], axis=0)
            for shard_rows in shards.values()
        ]
    )
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def find_texts_in_multiple_shards(rows):
    shard_counts = Counter(
        text for text, _ in {(row.text or "", row.shard) for row in rows}
    )
    return {text for text, n in shard_counts.items() if n > 1}


def test_places_load_by_highest_dot_product_when_it_fits():
    residual = np.array([[5.0, 1, 1], [4, 6, 1], [4, 1, 6]])
    loads = np.array([[1.0, 3, 0], [1, 0, 3], [4, 1, 1], [9, 0, 0]])
    assert place_by_dot_product(loads, residual).tolist() == [1, 2, 0, 1]


def test_balances_bytes_tokens_and_rows_across_blocks_and_tiers(spark):
    rng = random.Random(8)
    # Mix long and short words so that byte and token counts are not proportional.
    texts = [
        f"{i} " + ("x" * rng.choice([1, 20]) + " ") * rng.randint(1, 60)
        for i in range(4000)
    ]
    rows = list(
        enumerate(texts + [generate_text(0, 30)] * 200 + [generate_text(1, 8000)])
    )
    sharded = assign_shards(
        with_load_columns(create_documents_df(spark, rows)), 6, block_groups=1000
    ).collect()
    assert (compute_shard_imbalances(sharded) < [0.005, 0.1, 0.15]).all()
    assert not find_texts_in_multiple_shards(sharded)
    resharded = assign_shards(
        with_load_columns(create_documents_df(spark, rows[::-1], partitions=7)),
        6,
        block_groups=1000,
    ).collect()
    assert sorted(resharded) == sorted(sharded)


def test_splits_only_groups_exceeding_shard_capacity(spark):
    rows = [(1, "the hot text")] * 4000 + [
        (i, generate_text(i % 3000, 4)) for i in range(8000)
    ]
    sharded = assign_shards(
        with_load_columns(create_documents_df(spark, rows)), 8
    ).collect()
    assert len(sharded) == len(rows)
    assert find_texts_in_multiple_shards(sharded) == {"the hot text"}
    assert (compute_shard_imbalances(sharded) < 0.1).all()


def test_writes_edge_case_rows_to_shards_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        with_load_columns(
            with_conflicting_columns(
                create_documents_df(spark, make_edge_case_documents())
            )
        ),
        4,
    )
    rows = sharded_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_documents())
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)
    assert not find_texts_in_multiple_shards(rows)
    assert_preserves_other_columns(sharded_df, {"size", "n_tokens", "shard", "slot"})
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, n_rows in Counter(row.shard for row in rows).items():
        assert pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist() == list(range(n_rows))


def test_empty_input_returns_no_shards(spark):
    assert (
        assign_shards(with_load_columns(create_documents_df(spark, [])), 3).collect()
        == []
    )


def test_query_shards_documents_table(spark, tables):
    docs_df = read_table(spark, tables, "documents")
    rows = queries.shard_assignments(spark, tables).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count() and {row.shard for row in rows} == set(
        range(24)
    )
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    assert compute_shard_imbalances(rows)[
        0
    ] < 0.01 and not find_texts_in_multiple_shards(rows)
