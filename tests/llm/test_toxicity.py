"""Tests for maximal segment search, the extreme-value distribution and the toxicity classifier."""

import itertools
import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_preserves_other_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from textsignal.llm import queries
from textsignal.llm.segments import ExtremeValueLaw, find_maximal_segments
from textsignal.llm.tables import read_table
from textsignal.llm.toxicity import fit_toxicity_model
from textsignal.operators.execution import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults, and neutral words that appear only in the near-duplicates of one toxic text.
TOXIC_WORDS = ("grzzle", "snarfwit", "blörk", "fnordface")
NEUTRAL_WORDS = "quince jackdaw zephyr"


def reference_segments(scores, start, end):
    """Find the highest-scoring segment, then recurse to its left and right. Break ties by shortest length."""
    ranges = itertools.combinations(range(start, end + 1), 2)
    total, _, first, stop = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in ranges), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    return [
        *reference_segments(scores, start, first),
        (first, stop - 1, total),
        *reference_segments(scores, stop, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    clean = [generate_text(i, 80) for i in range(240)]
    toxic = [
        f"{generate_text(i, 30)} {rng.choice(TOXIC_WORDS)} {generate_text(-i, 50)} {rng.choice(TOXIC_WORDS)}"
        for i in range(300, 340)
    ]
    near_duplicates = [
        f"{NEUTRAL_WORDS} {generate_text(999, 200)} {TOXIC_WORDS[0]} copy{i}"
        for i in range(40)
    ]
    texts = clean + toxic + near_duplicates
    labels_df = create_small_dataframe(
        spark, [(i, int(i >= len(clean))) for i in range(len(texts))], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        with_conflicting_columns(create_documents_df(spark, list(enumerate(texts)))),
        labels_df,
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    actual = [
        (positive_indices[first], positive_indices[last], total)
        for first, last, total in segments
    ]
    assert actual == reference_segments(scores, 0, len(scores))


def test_surprisal_follows_gumbel_distribution_without_overflow(spark):
    distribution = ExtremeValueLaw(decay=2.0, log_k=math.log(0.01))
    cases = [(1.0, 100), (1.0, 10**12), (1e6, 100)]
    typical, negligible, extreme = (
        spark.range(1)
        .select(*(distribution.surprise(lit(s), lit(n)) for s, n in cases))
        .first()
    )
    assert typical == pytest.approx(-math.log(1 - math.exp(-math.exp(-2))))
    assert negligible == 0 and extreme == pytest.approx(2e6)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"😀 {generate_text(700, 3000)} GRZZLE, you snarfwit! {generate_text(701, 3000)} “Blörk” fnordfaces"
    row = model.score(create_documents_df(spark, [(0, text)])).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "GRZZLE, you snarfwit",
        "Blörk” fnordfaces",
    ]
    assert row.score > 0.7


def test_does_not_flag_neutral_words_from_duplicated_toxic_text(spark, model):
    row = model.score(
        create_documents_df(spark, [(0, f"{NEUTRAL_WORDS} {generate_text(702, 40)}")])
    ).first()
    assert row.passages == [] and row.score < 0.1


def test_scores_and_retains_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_documents(), (9, " ".join(TOXIC_WORDS * 5000))]
        )
    )
    scored_df = model.score(docs_df)
    assert all(
        0 <= row.score <= 1 and (row.score > 0.7) == (row.doc_id == 9)
        for row in scored_df.collect()
    )
    assert_preserves_other_columns(scored_df, {"score", "passages"})
    clean_df = model.keep_clean(docs_df, 0.7)
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        make_edge_case_documents()
    )
    assert_preserves_other_columns(clean_df, set())
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (6, 1)], 0.75), ([(1, 0), (6, 0)], 0.25)]
)
def test_falls_back_to_smoothed_label_mean_when_class_is_missing(spark, labels, score):
    docs_df = create_documents_df(spark, make_edge_case_documents()[:8])
    scored_df = fit_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    ).score(docs_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * 8, abs=1e-5
    )


def test_query_is_accurate_on_held_out_documents(spark, tables):
    labels_df = read_table(spark, tables, "labels")
    scored_df = (
        queries.toxicity_scores(spark, tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter((row.toxic, row.predicted) for row in scored_df.collect())
    assert confusion[1, 1] >= 4 * max(1, confusion[1, 0])
    assert confusion[0, 0] >= 50 * max(1, confusion[0, 1])
