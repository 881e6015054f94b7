"""Tests for the attention network and the quality classifier."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_preserves_other_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from textsignal.llm import quality, queries
from textsignal.llm.attention import Bags, ForwardPass, init_weights
from textsignal.llm.labelled import sample_labelled_documents
from textsignal.llm.quality import encode_passages, fit_quality_model
from textsignal.llm.tables import read_table
from textsignal.llm.texts import Texts
from textsignal.operators.execution import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text_with_junk(seed, n_before, n_after):
    # Synthetic text, deliberately corrupted for the test.
    junk = generate_text(seed + 1000, 64).replace(" ", "#$% ")
    return (
        f"{generate_text(seed, n_before)} {junk} {generate_text(seed + 2000, n_after)}"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            (
                generate_text(i, 384)
                if i % 2
                else make_text_with_junk(i, 64 * (i % 5), 64 * (5 - i % 5))
            ),
        )
        for i in range(80)
    ]
    labels = create_small_dataframe(
        spark, [(i, i % 2) for i in range(80)], LABELS_SCHEMA
    )
    return fit_quality_model(
        with_conflicting_columns(create_documents_df(spark, rows)), labels
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 4)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])
    weights = {
        name: rng.normal(0, 0.4, value.shape)
        for name, value in init_weights(4, labels, rng).items()
    }

    def loss(overrides):
        scores = ForwardPass(weights | overrides, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in ForwardPass(weights, bags).gradients(labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_documents()]
    batched, _ = encode_passages(Texts.from_arrow(pa.array(texts)))
    per_text_features = [
        encode_passages(Texts.from_arrow(pa.array([text])))[0].features
        for text in texts
    ]
    assert np.array_equal(batched.features, np.vstack(per_text_features))


def test_repeat_detection_runs_on_small_groups_of_whole_texts(monkeypatch):
    texts = Texts.from_arrow(pa.array(["one two " * 500] * 300))
    word_counts, is_repeat = [], quality._is_repeat
    monkeypatch.setattr(
        quality,
        "_is_repeat",
        lambda hashes, scope: word_counts.append(len(hashes))
        or is_repeat(hashes, scope),
    )
    encode_passages(texts)
    assert max(word_counts) < 100_000 and all(
        count % 1_000 == 0 for count in word_counts
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), [(1, None), (1, None)], []],
    ids=["odd", "null", "none"],
)
def test_passages_are_independent_of_group_size(monkeypatch, rows):
    def encode(group_bytes):
        monkeypatch.setattr(quality, "GROUP_BYTES", group_bytes)
        bags, boundaries = encode_passages(
            Texts.from_arrow(pa.array([text or "" for _, text in rows], pa.string()))
        )
        return bags.features, bags.offsets, boundaries

    np.testing.assert_equal(encode(4), encode(1 << 40))


def test_repeats_are_detected_only_within_same_scope():
    hashes = np.array([2**64 - 1, 50, 2**64 - 1, 50, 2**64 - 1, 50], np.uint64)
    assert np.flatnonzero(
        quality._is_repeat(hashes, np.array([0, 0, 0, 1, 1, 1]))
    ).tolist() == [2, 5]


def test_attention_finds_corrupted_passage_at_end_of_long_text(spark, model):
    rows = [(0, make_text_with_junk(500, 64 * 40, 0)), (1, generate_text(500, 64 * 41))]
    corrupted, clean = (
        model.score(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert corrupted.score < 0.3 and clean.score > 0.7
    top_passage = max(corrupted.passages, key=lambda passage: passage.attention)
    assert (
        "#$%" in corrupted.text[top_passage.start : top_passage.end]
        and top_passage.attention > 0.5
    )


def test_scores_full_text_of_edge_case_rows(spark, model):
    scored_df = model.score(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_documents()))
    )
    rows = scored_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_documents())
    for row in rows:
        assert 0 <= row.score <= 1
        assert "".join(
            (row.text or "")[passage.start : passage.end] for passage in row.passages
        ) == (row.text or "")
        assert sum(passage.attention for passage in row.passages) == pytest.approx(1)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert_preserves_other_columns(scored_df, {"score", "passages"})
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (4, 1)], 0.75)])
def test_falls_back_to_smoothed_label_mean_without_both_classes(spark, labels, score):
    docs = create_documents_df(spark, make_edge_case_documents()[:8])
    scored_df = fit_quality_model(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    ).score(docs)
    assert {row.score for row in scored_df.collect()} == {score}


def test_sample_excludes_invalid_labels_and_respects_size_limit(spark):
    rows = [
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (4, 1),
        (5, 0),
        (5, 0),
        (6, 1),
        (None, 1),
        (99, 1),
    ]
    docs = create_documents_df(spark, make_edge_case_documents())
    labels = create_small_dataframe(spark, rows, LABELS_SCHEMA)
    assert sorted(
        row[:2]
        for row in sample_labelled_documents(docs, labels, "quality", 9).collect()
    ) == [(1, 1), (5, 0), (6, 1)]
    assert sample_labelled_documents(docs, labels, "quality", 2).count() <= 2


def test_query_is_accurate_on_held_out_documents(spark, tables):
    scored_df = (
        queries.quality_scores(spark, tables)
        .filter("held_out")
        .join(read_table(spark, tables, "labels"), "doc_id")
    )
    confusion = Counter((row.quality, row.predicted) for row in scored_df.collect())
    assert all(
        confusion[label, label] >= 9 * max(1, confusion[label, 1 - label])
        for label in (0, 1)
    )
