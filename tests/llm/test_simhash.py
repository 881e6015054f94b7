"""Tests for SimHash fingerprints, edges and near-duplicate groups against a brute-force reference."""

import itertools
import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.corpora import (
    assert_preserves_other_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from textsignal.llm import queries
from textsignal.llm.components import find_component_roots
from textsignal.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from textsignal.llm.tables import read_table
from textsignal.operators.execution import session_setting, create_small_dataframe

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_components(fingerprints, max_distance):
    return connected_components(
        fingerprints,
        (
            pair
            for pair in itertools.combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def reference_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = near_duplicate_components({value for _, value in fingerprints}, 2)
    non_null_id_rows = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in non_null_id_rows
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def make_near_duplicates():
    words = generate_text(1, 1500).split()
    return [
        (100 + i, " ".join([*words[: 30 * i], "edited", *words[30 * i + 1 :]]))
        for i in range(30)
    ]


@pytest.mark.parametrize(
    ("max_distance", "longest_list"),
    [(0, 8), (1, 2), (2, 1), (2, 4), (2, 10_000), (3, 8)],
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, longest_list
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for cluster_size in [2] * 80 + [5] * 20 + [250]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
                )
                - 2**63
            )
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_fingerprint_edges(
        fingerprints_df, max_distance, longest_list
    ).collect()
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert connected_components(fingerprints, edges) == near_duplicate_components(
        fingerprints, max_distance
    )


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    # Each fingerprint has 78 neighbours within Hamming distance 2, and all share six bytes.
    fingerprints_df = spark.range(4096).toDF("fingerprint")
    edges = find_fingerprint_edges(fingerprints_df).collect()
    assert len(edges) <= 13 * 4096
    assert len(connected_components(range(4096), edges)[0]) == 4096


def test_finds_component_roots_of_chain_star_and_cycles(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
        (901, 902),
        (902, 901),
    ]
    roots = find_component_roots(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    components = connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, roots)) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = make_edge_case_documents() + make_near_duplicates()
    actual = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, value & UINT64_MASK, group) for doc_id, value, group in actual
    ) == Counter(reference_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 1


def test_deduplication_keeps_one_row_per_group(spark, capsys):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(
                spark, make_edge_case_documents() + make_near_duplicates()
            )
        )
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduplicated_df.explain()
    # Duplicate detection and the join share one shuffle of the texts; the other shuffle is of the retained keys.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    representative_ids = {
        group for _, _, group in reference_groups(make_near_duplicates())
    }
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 6, None, -(2**63), 7, 8, *representative_ids]
    )
    assert_preserves_other_columns(deduplicated_df, set())


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_rejects_max_distance_above_index_limit(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_fingerprint_edges(spark.range(2).toDF("fingerprint"), max_distance=4)


def test_query_groups_documents_table(spark, small_tables):
    docs = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_groups(docs)
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, small_tables).collect())
    ) == sorted(expected)
