"""Naive single-process reference implementations of the library's computations, using dense arrays."""

import struct
from functools import cache

import numpy as np
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession

from tests.sample_tables import read_rows

_NON_SPACE = r"[^\t-\r ]"


def clean(text: str) -> str:
    text = regex.sub(f"@{_NON_SPACE}+", "USER_MENTION", text.lower())
    text = regex.sub(rf"(www\.|https?://){_NON_SPACE}+", "LINK", text)
    text = regex.sub(f"#({_NON_SPACE}+)", r"'\1'", text)
    text = regex.sub(r"(?<![\p{L}\p{Nd}_])rt(?![\p{L}\p{Nd}_])", "", text)
    text = regex.sub(r"\.\.+", " ", text).strip("".join(map(chr, range(33))))
    text = regex.sub("[^A-Za-z0-9_ .$]", "", regex.sub(r"[\t-\r ]+", " ", text))
    return " ".join(
        token
        for token in text.split(" ")
        if regex.fullmatch("[A-Za-z][A-Za-z0-9_.]*", token)
    )


def words(text: str) -> list[str]:
    return [] if text and not text.strip(" ") else text.rstrip(" ").split(" ")


def trigrams(text: str) -> list[str]:
    return (
        [text[start : start + 3] for start in range(max(len(text) - 2, 1))]
        if text
        else []
    )


@cache
def term_hash(term: str) -> int:
    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    data = term.encode()
    state = 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        )
    state = state % 2**32 ^ len(data)
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> bits) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def vectors(term_lists: list[list[str]], n_features: int) -> np.ndarray:
    matrix = np.zeros((len(term_lists), n_features))
    for row, terms in zip(matrix, term_lists):
        np.add.at(row, [term_hash(term) % n_features for term in terms], 1)
    return matrix


@cache
def tweet_vectors(data_dir: str) -> np.ndarray:
    texts = [
        row["tweets"]
        for row in read_rows(data_dir, "raw_tweets")
        if row["tweets"] is not None
    ]
    return vectors([trigrams(clean(text)) for text in texts], 2_000)


def load_corpus_features(
    data_dir: str,
    n_features: int,
    label_column: str = "label_a",
    table: str = "labeled_tweets",
) -> tuple[np.ndarray, np.ndarray]:
    return build_features_and_labels(
        read_rows(data_dir, table), n_features, label_column
    )


def build_features_and_labels(
    rows: list[dict], n_features: int, label_column: str
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        row
        for row in rows
        if row["tweets"] is not None and row[label_column] in (0, 1, 2)
    ]
    return vectors([words(row["tweets"]) for row in rows], n_features), np.array(
        [row[label_column] for row in rows]
    )


def fit_reference_weights(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on a random 80% of the dense examples, independently of the library's code."""
    train_mask = np.random.default_rng(11).random(len(labels)) < 0.8
    rows = [
        (
            float(label),
            SparseVector(len(vector), np.flatnonzero(vector), vector[vector > 0]),
        )
        for vector, label in zip(features[train_mask], labels[train_mask])
    ]
    train_df = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    return (
        LogisticRegression(family="multinomial", fitIntercept=False)
        .fit(train_df)
        .coefficientMatrix.toArray()
    )


def assert_similar_confusion(
    report: dict, labels: np.ndarray, predictions: np.ndarray, tolerance: float
) -> None:
    """Assert that confusion counts match the reference predictions to within ``tolerance`` times the support."""
    for scope, row in report.items():
        expected = predictions if scope == "all" else predictions[labels == int(scope)]
        assert row.support == len(expected)
        counts = np.array([row.pred_0, row.pred_1, row.pred_2])
        assert (
            np.abs(counts - np.bincount(expected, minlength=3)).max()
            <= tolerance * row.support
        )


def sq_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    )


def fit_daily_centres(
    data_dir: str, initial_centroids: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    rows = [
        row for row in read_rows(data_dir, "raw_tweets") if row["tweets"] is not None
    ]
    centroids = initial_centroids.copy()
    weights = [1] * len(initial_centroids)
    for day in sorted({row["collected_at"].date() for row in rows}):
        texts = [row["tweets"] for row in rows if row["collected_at"].date() == day]
        points = vectors([trigrams(clean(text)) for text in texts], 2_000)
        assignments = sq_distances(points, centroids).argmin(axis=1)
        for cluster, weight in enumerate(weights):
            members = points[assignments == cluster]
            weights[cluster] += len(members)
            centroids[cluster] = (
                weight * centroids[cluster] + members.sum(axis=0)
            ) / weights[cluster]
    return centroids, [weight - 1 for weight in weights]


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def to_dense_matrix(entries: DataFrame, n_features: int) -> np.ndarray:
    """Build a dense three-row matrix from a DataFrame whose first columns are (row, bucket, value)."""
    matrix = np.zeros((3, n_features))
    for row, bucket, value, *_ in entries.collect():
        matrix[row, bucket] = value
    return matrix


def assert_consistent_report(rows: list) -> dict:
    """Assert that a classification report's metrics match its counts, and return its rows keyed by scope."""
    by_scope = {row.scope: row for row in rows}
    classes = [int(scope) for scope in by_scope if scope != "all"]
    confusion = np.zeros((3, 3))
    for label in classes:
        confusion[label] = [
            by_scope[str(label)][f"pred_{prediction}"] for prediction in range(3)
        ]
    weighted = np.zeros(4)
    for label in classes:
        row, tp = by_scope[str(label)], confusion[label, label]
        support = confusion[label].sum()
        predicted = confusion[:, label].sum()
        fpr = (
            (predicted - tp) / (confusion.sum() - support)
            if len(classes) > 1
            else np.nan
        )
        metrics = np.array(
            [tp / max(predicted, 1), tp / support, fpr, 2 * tp / (support + predicted)]
        )
        np.testing.assert_allclose(
            np.array([row.precision, row.recall, row.fpr, row.f1], float), metrics
        )
        assert (row.support, row.accuracy) == (support, None)
        weighted += metrics * support / confusion.sum()
    overall = by_scope["all"]
    np.testing.assert_allclose(
        np.array([overall.precision, overall.recall, overall.fpr, overall.f1], float),
        weighted,
    )
    np.testing.assert_allclose(overall.accuracy, confusion.trace() / confusion.sum())
    assert [overall.support, overall.pred_0, overall.pred_1, overall.pred_2] == [
        confusion.sum(),
        *confusion.sum(axis=0),
    ]
    return by_scope


def is_within_sampling_tolerance(count: int, n: int, fraction: float) -> bool:
    return abs(count - fraction * n) <= 3 * n**0.5
