"""Tests for top-k search on the impact-ordered index against brute-force scoring."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns, write_corpus
from textsignal.llm import queries, queries_sql
from textsignal.llm.impact_shard import N_ROUNDS, ImpactShard
from textsignal.llm.top_k import build_index
from textsignal.operators.execution import create_small_dataframe

SCHEMA = "vec_id bigint, vector array<int>"


def reference_top_k(query_id, query, rows, k):
    scores = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 99),
    st.sampled_from([1, 3, 700]),
    st.integers(0, 9),
    st.sampled_from([0, 1, 127, 10**7]),
)
def test_shard_returns_exact_top_k_and_breaks_ties_by_smaller_id(
    seed, n_vectors, n_dims, max_magnitude
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n_vectors)
    vectors = rng.integers(-max_magnitude, max_magnitude + 1, (n_vectors, n_dims))
    shard = ImpactShard.from_bytes(ImpactShard.build(ids, vectors).to_bytes())
    actual = [
        row
        for batch in shard.search(vectors[:4], shard.ids[:, None] == ids[:4], 5)
        for row in zip(*batch)
    ]
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for i, (query_id, query) in enumerate(rows[:4]):
        assert [row[1:] for row in actual if row[0] == i] == [
            row[2:] for row in reference_top_k(query_id, query, rows, 5)
        ]


def test_search_terminates_early_before_low_impact_postings():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-12, 13, (2000, 16))
    vectors[:200] *= 8
    shard = ImpactShard.build(np.arange(2000), vectors)
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    assert (
        len(list(shard.search(vectors[:10], np.zeros((2000, 10), bool), 5))) < N_ROUNDS
    )


def test_handles_edge_case_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(i, rng.integers(-9, 10, 6).tolist()) for i in range(120)]
    valid_rows += [(200 + i, [9] * 6) for i in range(60)] + [
        (300, []),
        (301, [0] * 6),
        (302, [5]),
        (-4, [1] * 9),
    ]
    invalid_rows = [valid_rows[0], (None, [1]), (7, None), (8, [1, None])]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, valid_rows + invalid_rows, SCHEMA)
    )
    actual = (
        build_index(vectors_df, max_k=4, shard_vectors=20)
        .search(vectors_df, 4, block_queries=50)
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        row for query in valid_rows for row in reference_top_k(*query, valid_rows, 4)
    )


def test_search_avoids_broadcast_and_scales_tasks_with_row_count(
    spark, monkeypatch, capsys
):
    vectors_df = create_small_dataframe(spark, [(i, [i, 1]) for i in range(40)], SCHEMA)
    captured_dfs = []
    map_in_arrow = type(vectors_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(vectors_df), "mapInArrow", spy_map_in_arrow)
    build_index(vectors_df, max_k=1, shard_vectors=20).search(
        vectors_df, 1, block_queries=1
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out
    [shard_blocks_df] = captured_dfs
    partitions = shard_blocks_df.select("shard", "block").rdd.glom().collect()
    assert len(partitions) == 2 * 3
    assert all(
        len({row.shard for row in partition}) == 1 and len(partition) <= 16
        for partition in partitions
    )


def test_handles_small_and_empty_inputs(spark):
    two_vectors_df = create_small_dataframe(spark, [(1, [2]), (2, [-3])], SCHEMA)
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    index = build_index(two_vectors_df, max_k=5)
    assert sorted(map(tuple, index.search(two_vectors_df, 5).collect())) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert sorted(
        map(tuple, index.search(two_vectors_df, 1, exclude_own=False).collect())
    ) == [(1, 1, 1, 4), (2, 1, 2, 9)]
    assert (
        index.search(empty_df, 5).collect()
        == build_index(empty_df, max_k=5).search(two_vectors_df, 5).collect()
        == []
    )
    with pytest.raises(ValueError, match="k must"):
        index.search(two_vectors_df, 6)


def test_query_matches_reference_sql(spark, tables, tmp_path):
    edge_cases = [
        (0, [0.5, -0.001]),
        (1, [0.5, math.nan]),
        (2, [math.inf, 0]),
        (3, [None, 1]),
        (50, None),
        (4, [-0.3, 0.2]),
    ]
    for folder in (
        tables,
        write_corpus(
            tmp_path, embeddings=[*edge_cases, (5, [-0.3, 0.2]), (100, [0, 0])]
        ),
    ):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'"
            )
            expected = connection.execute(queries_sql.NEAREST_VECTORS).fetchall()
        assert expected and sorted(
            map(tuple, queries.nearest_vectors(spark, folder).collect())
        ) == sorted(expected)
