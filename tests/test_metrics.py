"""Tests for metrics against hand-computed values, and for approximations against exact results."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparison import assert_matches_sql, run_sql
from tests.sample_tables import at, read_rows, write_tables
from textsignal.functions import contingency
from textsignal.functions.classes import log_loss, top_probability
from textsignal.operators.execution import session_setting
from textsignal.operators.metrics import classification_report
from textsignal.operators.roc import roc_auc
from textsignal.operators.significance import generate_block_pairs
from textsignal.plans import run_metrics, run_metrics_sql, vocabulary, vocabulary_sql

TYPICAL_PAIRS = [
    (0, 0),
    (0, 0),
    (1, 0),
    (1, 1),
    (1, 1),
    (2, 1),
    (2, 2),
    (0, 2),
    (2, 2),
    (2, 2),
]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            TYPICAL_PAIRS,
            [
                ("0", 3, 2, 1, 0, 2 / 3, 2 / 3, 1 / 7, 2 / 3, None),
                ("1", 3, 0, 2, 1, 2 / 3, 2 / 3, 1 / 7, 2 / 3, None),
                ("2", 4, 1, 0, 3, 0.75, 0.75, 1 / 6, 0.75, None),
                ("all", 10, 3, 3, 4, 0.7, 0.7, 16 / 105, 0.7, 0.7),
            ],
        ),
        (
            [(0, 0), (2, 0), (0, 1), (0, 1)],
            [
                ("0", 2, 1, 0, 1, 1 / 3, 0.5, 1.0, 0.4, None),
                ("1", 2, 2, 0, 0, 0.0, 0.0, 0.0, 0.0, None),
                ("all", 4, 3, 0, 1, 1 / 6, 0.25, 0.5, 0.2, 0.25),
            ],
        ),
        (
            [(0, 0), (1, 0), (-1, 1), (1, None)],
            [
                ("0", 2, 1, 1, 0, 1.0, 0.5, None, 2 / 3, None),
                ("all", 2, 1, 1, 0, 1.0, 0.5, None, 2 / 3, 0.5),
            ],
        ),
        ([(None, 0)], []),
    ],
    ids=[
        "ordinary",
        "never predicted and never true",
        "one true class",
        "no valid pair",
    ],
)
def test_classification_report(spark, pairs, expected):
    report_df = classification_report(
        spark.createDataFrame(pairs, "prediction int, label int")
    )
    assert [tuple(row) for row in report_df.orderBy("scope").collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_overall_metrics_match_pyspark_ml(spark):
    predictions_df = spark.createDataFrame(
        [*TYPICAL_PAIRS, (2, 0), (2, 0)], "prediction int, label int"
    )
    overall = classification_report(predictions_df).filter("scope = 'all'").first()
    ml_metric_names = {
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
        "fpr": "weightedFalsePositiveRate",
        "f1": "f1",
        "accuracy": "accuracy",
    }
    ml_df = predictions_df.withColumn("prediction", col("prediction").cast("double"))
    for metric, ml_name in ml_metric_names.items():
        assert overall[metric] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=ml_name).evaluate(ml_df)
        )


def test_contingency_metrics_handle_trillions_of_rows(spark):
    contingency_df = spark.createDataFrame(
        [([[0, 10**12, 0], [3 * 10**12, 0, 0], [0, 0, 0]],)],
        "table array<array<bigint>>",
    )
    metrics = [
        contingency.purity,
        contingency.adjusted_rand,
        contingency.normalized_mutual_information,
        contingency.cohen_kappa,
    ]
    assert contingency_df.select(
        *(metric(col("table")) for metric in metrics)
    ).first() == pytest.approx((1, 1, 1, -0.6))


def test_extreme_scores_do_not_overflow(spark):
    scores = lit([5_000.0, -5_000.0, 5_000.0])
    result = (
        spark.range(1).select(top_probability(scores), log_loss(scores, lit(1))).first()
    )
    assert result == pytest.approx((0.5, 10_000 + np.log(2)))


def test_roc_auc_matches_pairwise_count_across_range_partitions(spark):
    rng = np.random.default_rng(1)
    is_positive = rng.random(300) < 0.4
    margins = rng.integers(-20, 20, 300) + 5.0 * is_positive
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(
        zip(["g"] * 300, margins.tolist(), is_positive.tolist()),
        ["key", "margin", "positive"],
    )
    pair_scores = [
        (np.sign(a - b) + 1) / 2
        for a, b in product(margins[is_positive], margins[~is_positive])
    ]
    assert roc_auc(df, ["key"]).first() == (
        "g",
        is_positive.sum(),
        (~is_positive).sum(),
        pytest.approx(np.mean(pair_scores)),
    )


def test_f1_intervals_match_row_level_bootstrap(spark, tables):
    def weighted_f1(cells):
        confusion = np.bincount(cells, minlength=9).reshape(3, 3)
        support = confusion.sum(axis=1)
        predicted = confusion.sum(axis=0)
        return (
            2 * confusion.diagonal() / np.maximum(support + predicted, 1) * support
        ).sum() / len(cells)

    valid_rows = [
        row
        for row in read_rows(tables, "scored_tweets")
        if {row["label"], row["prediction"]} <= {0, 1, 2}
    ]
    rows = run_metrics.bootstrap_f1_intervals(spark, tables).collect()
    assert sorted(rows) == sorted(
        run_metrics.bootstrap_f1_intervals(spark, tables).collect()
    )
    assert {row.run_id for row in rows} == {row["run_id"] for row in valid_rows}
    rng = np.random.default_rng(2)
    for row in rows:
        cells = np.array(
            [
                3 * pair["label"] + pair["prediction"]
                for pair in valid_rows
                if pair["run_id"] == row.run_id
            ]
        )
        assert (row.n_rows, row.weighted_f1) == (
            len(cells),
            pytest.approx(weighted_f1(cells)),
        )
        if len(cells) < 100:
            assert (row.f1_low, row.f1_high) == (None, None)
            continue
        low, high = np.percentile(
            [weighted_f1(rng.choice(cells, len(cells))) for _ in range(3_000)],
            [2.5, 97.5],
        )
        assert (row.f1_low, row.f1_high) == pytest.approx(
            (low, high), abs=0.1 * (high - low)
        )


def test_approx_vocabulary_size_is_within_tolerance(spark, any_tables):
    estimates = {
        row[:2]: row
        for row in vocabulary.approx_vocabulary_size(spark, any_tables).collect()
    }
    exact = run_sql(vocabulary_sql.EXACT_VOCABULARY_SIZES, any_tables).to_pylist()
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["is_total"], row["topic"]]
        assert estimate.n_rows == row["n_rows"]
        for name in ("n_words", "n_trigrams"):
            assert estimate[name] == pytest.approx(row[name] or 0, rel=0.05, abs=2)


def test_paired_comparison_handles_many_runs_with_sparse_ids(spark, tmp_path):
    scored_rows = [
        (tweet_id, (i - 99) * 10**9, 0, i * tweet_id % 3, at(0))
        for i in range(300)
        for tweet_id in range(1 + i % 2)
    ]
    data_dir = write_tables(tmp_path, scored_tweets=scored_rows)
    assert_matches_sql(
        run_metrics.paired_run_comparison(spark, data_dir),
        run_metrics_sql.PAIRED_OUTCOMES,
        data_dir,
    )


def test_block_pairs_for_skewed_tweet_id_are_distributed_across_partitions(spark):
    masks_df = spark.range(400).selectExpr(
        "id DIV 400 AS tweet_id", "id AS block", "1 AS scored", "0 AS right"
    )
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        sizes = [
            size
            for _, size in generate_block_pairs(masks_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) == 400 * 401 / 2 and max(sizes) < sum(sizes) / 4
