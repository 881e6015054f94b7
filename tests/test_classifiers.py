"""Tests for classifier training, checking objective values and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql.functions import col

from tests import brute_force
from tests.brute_force import assert_consistent_report, is_within_sampling_tolerance
from tests.sample_tables import read_rows, write_tables
from textsignal.functions.vectors import word_vectors
from textsignal.jobs.inputs import load_labelled_corpus
from textsignal.jobs.training import train
from textsignal.operators.classifiers import fit_logistic, build_labeled_features
from textsignal.operators.passes import VectorBlocks, vector_blocks
from textsignal.operators.penalised import fit_penalised, fit_svm
from textsignal.plans import training
from textsignal.sources.tables import read_table

FIT_FUNCTIONS = [fit_logistic, fit_penalised, fit_svm]


def count_rows_by_class(data_dir, table="labeled_tweets", label="label_a"):
    rows = read_rows(data_dir, table)
    counts = Counter(
        str(row[label])
        for row in rows
        if row["tweets"] is not None and row[label] in (0, 1, 2)
    )
    return {**counts, "all": sum(counts.values())}


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "label bigint, tweets string")


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (training.sentiment_report_label_a, "label_a", 0.58),
        (training.sentiment_report_label_b, "label_b", 0.58),
        (training.svm_sentiment_report, "label_a", 0.72),
    ],
)
def test_held_out_reports(spark, tables, query, label, least_accuracy):
    report = assert_consistent_report(query(spark, tables).collect())
    for scope, n in count_rows_by_class(tables, label=label).items():
        assert is_within_sampling_tolerance(report[scope].support, n, 0.3)
    # Training accuracy is almost perfect, so exceeding the upper bound would indicate data leakage.
    assert least_accuracy <= report["all"].accuracy <= 0.95


def test_word_classifier_learns_cluster_pseudo_labels(spark, tables):
    report = assert_consistent_report(
        training.pseudo_label_report(spark, tables).collect()
    )
    overall = report.pop("all")
    n_valid = sum(row["tweets"] is not None for row in read_rows(tables, "raw_tweets"))
    assert is_within_sampling_tolerance(overall.support, n_valid, 0.2)
    assert overall.accuracy >= 0.5
    assert all(
        row.recall >= row.fpr + 0.1
        for row in report.values()
        if 0.1 <= row.support / overall.support <= 0.9
    )


@pytest.fixture(scope="module")
def independent_predictions(spark, tables):
    """Return the cluster labels of ``clustered_tweets`` and its predictions from one reference model per label column."""
    features, clusters = brute_force.load_corpus_features(
        tables, 2_000, "label", "clustered_tweets"
    )
    corpora = {
        label: brute_force.load_corpus_features(tables, 2_000, label)
        for label in ("label_a", "label_b")
    }
    weights = {
        label: brute_force.fit_reference_weights(spark, *corpus)
        for label, corpus in corpora.items()
    }
    return clusters, {
        label: (features @ label_weights.T).argmax(axis=1)
        for label, label_weights in weights.items()
    }


def test_cross_corpus_report_matches_reference_model(
    spark, tables, independent_predictions
):
    clusters, predictions = independent_predictions
    report = assert_consistent_report(
        training.cross_corpus_report(spark, tables).collect()
    )
    assert {scope: row.support for scope, row in report.items()} == count_rows_by_class(
        tables, "clustered_tweets", "label"
    )
    brute_force.assert_similar_confusion(report, clusters, predictions["label_a"], 0.2)
    with pytest.raises(AssertionError):
        brute_force.assert_similar_confusion(
            report, clusters, np.zeros_like(clusters), 0.2
        )


def test_cross_corpus_accuracy_matches_reference_model(
    spark, tables, independent_predictions
):
    clusters, predictions = independent_predictions
    accuracy = training.cross_corpus_accuracy(spark, tables).first().accuracy
    assert accuracy == pytest.approx(
        (predictions["label_b"] == clusters).mean(), abs=0.07
    )


def test_cross_corpus_queries_train_on_correct_label_column(spark, tmp_path):
    texts = ["bad awful", "plain old", "good lovely"]
    corpus = [(i, i % 3, (i + 1) % 3, texts[i % 3]) for i in range(60)]
    # Six test rows match label_a and three match label_b; a zero-weight model gets four of twelve right.
    clustered = [
        (i, (i + shift) % 3, texts[i]) for i in range(3) for shift in (0, 0, 1, 2)
    ]
    folder = write_tables(tmp_path, labeled_tweets=corpus, clustered_tweets=clustered)
    assert (
        training.cross_corpus_report(spark, folder)
        .filter("scope = 'all'")
        .first()
        .accuracy
        == 0.5
    )
    assert training.cross_corpus_accuracy(spark, folder).first() == (12, 3, 0.25)


def test_cross_corpus_accuracy(spark, awkward_tables, empty_tables):
    [row] = training.cross_corpus_accuracy(spark, awkward_tables).collect()
    assert (
        row.n_test
        == count_rows_by_class(awkward_tables, "clustered_tweets", "label")["all"]
    )
    assert row.accuracy == row.n_correct / row.n_test
    assert training.cross_corpus_accuracy(spark, empty_tables).collect() == [
        (0, 0, None)
    ]


def test_cross_validation_tests_every_row_once(spark, tables):
    rows = training.cross_validate_sentiment(spark, tables).collect()
    folds = [
        assert_consistent_report([row for row in rows if row.fold_no == fold_no])
        for fold_no in range(1, 6)
    ]
    for scope, n in count_rows_by_class(tables).items():
        assert sum(fold[scope].support for fold in folds) == n
        assert all(
            is_within_sampling_tolerance(fold[scope].support, n, 0.2) for fold in folds
        )
    assert 0.58 <= np.mean([fold["all"].accuracy for fold in folds]) <= 0.95


def test_tuning_flags_best_hyperparameters(spark, tables):
    rows = training.tune_width_and_penalty(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (w, p) for w in (2_000, 10_000) for p in (0, 0.001, 0.01, 0.1)
    ]
    [n_test] = {row.n_test for row in rows}
    assert is_within_sampling_tolerance(n_test, count_rows_by_class(tables)["all"], 0.3)
    assert all(row.accuracy == row.n_correct / n_test >= 0.58 for row in rows)
    [best] = [row for row in rows if row.best]
    assert best.n_correct == max(row.n_correct for row in rows)
    assert 0.75 <= best.accuracy <= 0.95


def test_tuning_prefers_simpler_model_on_ties(spark, empty_tables):
    best_df = training.tune_width_and_penalty(spark, empty_tables).filter("best")
    assert best_df.collect() == [(2_000, 0.1, 0, 0, None, True)]


def test_saved_weights_fit_training_data(spark, tables):
    features, labels = brute_force.load_corpus_features(tables, 10_000)
    weights = brute_force.to_dense_matrix(
        training.fit_sentiment_weights(spark, tables), 10_000
    )
    probabilities = brute_force.softmax(features @ weights.T)
    assert not weights[:, ~features.any(axis=0)].any()
    assert (probabilities.argmax(axis=1) == labels).mean() >= 0.8
    assert -np.log(probabilities[np.arange(len(labels)), labels]).mean() < 0.55


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_penalised_weights_converge_to_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features, labels = brute_force.load_corpus_features(data_dir, 10_000)
    weights_df = training.fit_penalised_weights(spark, data_dir)
    weights = brute_force.to_dense_matrix(weights_df, 10_000)
    residuals = brute_force.softmax(features @ weights.T) - np.eye(3)[labels]
    assert np.abs(residuals.T @ features / len(labels) + 0.01 * weights).max() <= 1e-4
    assert weights_df.count() == 3 * features.any(axis=0).sum()


def test_per_class_hinge_objective_is_no_worse_than_pyspark_ml(spark, tables):
    features, labels = brute_force.load_corpus_features(tables, 10_000)

    def objective(weights, class_no):
        margins = np.where(labels == class_no, 1, -1) * (features @ weights)
        return np.maximum(0, 1 - margins).mean() + 0.005 * weights @ weights

    corpus_df = load_labelled_corpus(spark, read_table(spark, tables, "labeled_tweets"))
    for class_no, weights in enumerate(train(corpus_df, fit=fit_svm).weights):
        one_vs_rest_df = build_labeled_features(
            corpus_df.withColumn("label", col("label") == class_no), 10_000
        )
        reference_model = LinearSVC(
            regParam=0.01, standardization=False, fitIntercept=False
        ).fit(one_vs_rest_df)
        assert objective(weights, class_no) <= 1.001 * objective(
            reference_model.coefficients.toArray(), class_no
        )


def test_svm_trains_with_low_max_iterations(spark):
    df = create_labelled_df(spark, [(0, "bad"), (1, "fine"), (2, "good")])
    assert all(
        row.prediction == row.label
        for row in fit_svm(df, 50, max_iterations=2).predict(df).collect()
    )


def test_penalised_fit_raises_on_non_convergence(spark):
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_penalised(
            create_labelled_df(spark, [(0, "bad day"), (1, "a day"), (2, "good day")]),
            50,
            max_iterations=1,
        )


def test_rows_per_task_determines_partition_count(spark):
    df = spark.range(40, numPartitions=8).selectExpr("string(id) AS tweets")
    with vector_blocks(df, word_vectors(col("tweets"), 50), rows_per_task=10) as blocks:
        assert blocks.n_partitions == 4


@pytest.mark.parametrize("fit", [fit_penalised, fit_svm])
def test_heavily_duplicated_text_does_not_stall_convergence(
    spark, small_tables, monkeypatch, fit
):
    sum_calls, original_sum = [], VectorBlocks.sum
    monkeypatch.setattr(
        VectorBlocks,
        "sum",
        lambda *args, **kwargs: sum_calls.append(1) or original_sum(*args, **kwargs),
    )
    corpus_df = load_labelled_corpus(
        spark, read_table(spark, small_tables, "labeled_tweets")
    ).drop("tweet_id")
    duplicates_df = create_labelled_df(spark, [(2, "the same words again")] * 200)
    assert (
        train(corpus_df.union(duplicates_df), fit=fit)
        .predict(duplicates_df)
        .first()
        .prediction
        == 2
    )
    assert len(sum_calls) < 150


def test_raw_tweet_labels_match_corpus_model_predictions(spark, small_tables):
    rows = training.train_and_label_raw_tweets(spark, small_tables).collect()
    valid_rows = [
        row
        for row in read_rows(small_tables, "raw_tweets")
        if row["tweets"] is not None
    ]
    assert Counter(row[:2] for row in rows) == Counter(
        (row["tweet_id"], brute_force.clean(row["tweets"])) for row in valid_rows
    )
    weights = brute_force.to_dense_matrix(
        training.fit_sentiment_weights(spark, small_tables), 10_000
    )
    scores = (
        brute_force.vectors([brute_force.words(row.tweets) for row in rows], 10_000)
        @ weights.T
    )
    assert (scores.argmax(axis=1) == [row.label for row in rows]).mean() >= 0.95


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    "rows",
    [
        [(0, "bad day"), (1, "a day"), (2, "good day")] * 5,
        [(0, "bad"), (1, "fine")],
        [(2, "only")],
    ],
    ids=["three classes", "missing class", "one row"],
)
def test_fits_linearly_separable_data(spark, fit, rows):
    model = train(create_labelled_df(spark, rows), 50, fit)
    assert model.weights.shape == (3, 50)
    assert all(
        row.prediction == row.label
        for row in model.predict(create_labelled_df(spark, rows)).collect()
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize("rows", [[], [(1, " ")]], ids=["no rows", "no words"])
def test_empty_training_data_returns_zero_weights(spark, fit, rows):
    assert not train(create_labelled_df(spark, rows), 50, fit).weights.any()


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize("label", [-1, 3, None])
def test_rejects_invalid_labels(spark, fit, label):
    with pytest.raises(ValueError, match="1 training labels"):
        train(create_labelled_df(spark, [(0, "fine"), (label, "odd")]), 50, fit)
