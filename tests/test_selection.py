"""Tests for label source comparison and for promoting a candidate classifier over the stored one."""

import numpy as np
import pytest

from tests import brute_force
from tests.sample_tables import read_rows
from textsignal.jobs import selection
from textsignal.operators.models import LinearModel
from textsignal.plans import training
from textsignal.sources.model_store import (
    load_published_linear_model,
    load_linear_model_from_table,
)


def test_label_sources_are_evaluated_on_same_test_set(spark, tables):
    corpus = read_rows(tables, "labeled_tweets")
    valid_rows = [
        row
        for row in corpus
        if row["tweets"] is not None and {row["label_a"], row["label_b"]} <= {0, 1, 2}
    ]
    annotator_row, lexicon_row, cluster_row = rows = training.compare_label_sources(
        spark, tables
    ).collect()
    assert [row.source for row in rows] == ["label_a", "label_b", "cluster"]
    assert {(row.n_rows, row.n_test) for row in rows} == {
        (len(valid_rows), annotator_row.n_test)
    }
    assert brute_force.is_within_sampling_tolerance(
        annotator_row.n_test, len(valid_rows), 0.3
    )
    assert annotator_row.agreement == 1 and 0.58 <= annotator_row.accuracy <= 0.95
    assert lexicon_row.agreement == pytest.approx(
        np.mean([row["label_a"] == row["label_b"] for row in valid_rows]), abs=0.03
    )
    assert 0.5 <= lexicon_row.accuracy <= 0.78
    assert cluster_row.agreement >= 1 / 3 and cluster_row.accuracy == pytest.approx(
        cluster_row.agreement, abs=0.1
    )


def test_compare_label_sources_handles_empty_corpus(spark, empty_tables):
    assert {
        row[1:] for row in training.compare_label_sources(spark, empty_tables).collect()
    } == {(0, 0, None, 0, None)}


def test_retrain_compares_candidates_with_stored_classifiers(spark, tables):
    for row in training.retrain_and_promote(spark, tables).collect():
        points, labels = brute_force.load_corpus_features(
            tables, 10_000, row.model_name
        )
        is_correct = (
            points
            @ load_linear_model_from_table(spark, tables, row.model_name).weights.T
        ).argmax(axis=1) == labels
        assert row.n_rows == len(labels) and brute_force.is_within_sampling_tolerance(
            row.n_test, row.n_rows, 0.3
        )
        assert brute_force.is_within_sampling_tolerance(
            row.stored_correct, row.n_test, is_correct.mean()
        )
        assert row.promoted == (row.candidate_correct > row.stored_correct)
        assert 0.7 <= row.candidate_correct / row.n_test <= 0.97
        assert (
            row.published_correct > is_correct.sum()
            if row.promoted
            else row.published_correct == is_correct.sum()
        )


def test_only_better_candidate_is_promoted_and_publish_is_atomic(
    spark, tmp_path, monkeypatch
):
    corpus_df = spark.createDataFrame(
        [(0, "bad"), (1, "fine"), (2, "good")] * 10, "label_a bigint, tweets string"
    )

    def retrain(model):
        result = selection.retrain_and_promote(
            spark, corpus_df, {"label_a": model}, str(tmp_path)
        ).first()
        return result.promoted, result.published_correct

    def load_published_weights():
        return load_published_linear_model(spark, str(tmp_path / "label_a")).weights

    def raise_interrupted(*_):
        raise InterruptedError

    assert retrain(LinearModel(np.zeros((3, 50)))) == (True, 30)
    first_weights = load_published_weights()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("textsignal.sources.folders.rename", raise_interrupted)
        retrain(LinearModel(2 * first_weights))
    assert np.array_equal(load_published_weights(), first_weights)
    assert retrain(LinearModel(2 * first_weights)) == (False, 30)
    assert np.array_equal(load_published_weights(), 2 * first_weights)
