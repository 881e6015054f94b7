"""Tests for per-source targets and systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_preserves_other_columns,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from textsignal.llm import queries
from textsignal.llm.mixing import mix_sources, plan_mix
from textsignal.operators.execution import session_setting, create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"


def corpus():
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["Zed", "a", "é", "￿", "😀", "", None]
    rows = [
        (100 + i, generate_text(i, rng.randint(1, 60)), rng.choice(sources))
        for i in range(400)
    ]
    duplicates = [(50, "the same row", "repeats")] * 90
    return [
        *rows,
        *duplicates,
        (60, None, "nothing"),
        *((*row, "odd") for row in make_edge_case_documents()[:-2]),
    ]


def reference_targets(sizes, weights, total, max_repeats):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        remaining = total - sum(targets.values())
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if shares[source] > max_repeats * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped


def assert_matches_production_mix(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    for source, target in reference_targets(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    ).items():
        rows, rate = by_source[source], target / (sizes[source] or 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(math.floor(rate) <= row.copies <= math.ceil(rate) for row in rows)
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) <= 1
        assert abs(sum(row.copies * row.size for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_meets_targets_regardless_of_partitioning(spark):
    docs = create_small_dataframe(spark, corpus(), SCHEMA)
    plan_df = plan_mix(with_conflicting_columns(docs), **queries.MIX_CONFIG)
    plan = plan_df.collect()
    assert Counter(row[:3] for row in plan) == Counter(corpus())
    assert all(row.size == len((row.text or "").encode().split()) for row in plan)
    assert_matches_production_mix(plan)
    assert_preserves_other_columns(plan_df, {"size", "copies", "target"})

    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        mixed_df = mix_sources(
            with_conflicting_columns(docs.repartition(5)), **queries.MIX_CONFIG
        )
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(
        row[:3] for row in plan for _ in range(row.copies)
    )
    assert_preserves_other_columns(mixed_df, set())


def test_supports_named_weights_and_custom_size_column(spark):
    rows = [(i, None, ["a", None, "unnamed"][i % 3]) for i in range(300)]
    plan_df = plan_mix(
        create_small_dataframe(spark, rows, SCHEMA),
        {"a": 3, None: 1, "absent": 9},
        total_share=0.4,
        size=lit(5),
    )
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {
        "a": 90,
        None: 30,
        "unnamed": 0,
    }


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(create_small_dataframe(spark, [], SCHEMA), [1]).collect() == []


def test_query_mixes_fixture_documents(spark, tables):
    plan = queries.source_mix(spark, tables).collect()
    assert len(plan) == 1000
    assert all(row.taken == row.copies * row.size for row in plan)
    assert_matches_production_mix(plan)
