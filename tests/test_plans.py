"""Tests for the query plan properties that keep queries efficient on large tables."""

import threading

import pytest
from pyspark.ml import Estimator
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from textsignal.jobs.inputs import load_labelled_corpus
from textsignal.operators.classifiers import fit_logistic
from textsignal.operators.kmeans import Start, fit_kmeans
from textsignal.operators.passes import VectorBlocks
from textsignal.operators.penalised import fit_svm
from textsignal.plans.catalog import discover_queries
from textsignal.sources.json_lines import write_json_lines
from textsignal.sources.tables import read_table, spread

# Only text cleaning filters out tokens, so each occurrence of this fragment in a plan is one cleaning pass.
CLEANING_PLAN_FRAGMENT = "ltrim(regexp_replace(concat"

CLEANING_QUERIES = """
    clean_tweets clean_tweets_keep_emoticons daily_intake_counts trigram_frequencies hashed_trigram_counts
    assign_nearest_centre cluster_profile cluster_exemplars approx_distance_quantiles daily_topic_sentiment
    explain_predictions hashtag_sentiment emoticon_class_crosstab cluster_sentiment_mix
""".split()

BUILT_IN_QUERIES = """
    clean_tweets normalize_tweet_markup tag_emoticons cleaning_rule_effects tokenize_corpus word_counts_by_label
    hashed_word_counts train_test_split predict_corpus_labels stored_model_report roc_auc_by_class
    explain_predictions author_sentiment classification_report paired_run_comparison
""".split()


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(name, mode="simple"):
        discover_queries()[name](spark, small_tables).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", CLEANING_QUERIES)
def test_text_is_cleaned_once(plan_of, name):
    assert plan_of(name).count(CLEANING_PLAN_FRAGMENT) == 1


@pytest.mark.parametrize("name", BUILT_IN_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plan
    ]


@pytest.mark.parametrize(
    "name", ["predict_corpus_labels", "stored_model_report", "roc_auc_by_class"]
)
def test_both_stored_classifiers_share_one_scan(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("pmod(hash(")) == (1, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("word_counts_by_label", "formatted")
    assert "ReadSchema: struct<label_a:bigint,tweets:string>" in plan
    assert "IsNotNull(tweets)" in plan and "LessThanOrEqual(label_a,2)" in plan


@pytest.mark.parametrize(
    "name", ["confusion_matrix", "classification_report", "bootstrap_f1_intervals"]
)
def test_metrics_shuffle_once(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["cluster_top_words", "cluster_exemplars", "class_top_words"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial")
        for line in plan_of(name).splitlines()
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df) is df


def test_fits_unpersist_cached_data(spark, small_tables):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_ids = get_cached_rdd_ids()
    for name in ("fit_trigram_centres", "fit_penalised_weights"):
        discover_queries()[name](spark, small_tables).collect()
    assert get_cached_rdd_ids() <= initial_ids


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: fit_logistic(df, 50, max_iterations=2),
        lambda df: fit_svm(df, 50, max_iterations=2),
        lambda df: fit_kmeans(df, "word", [Start()], max_iterations=2),
        lambda df: fit_kmeans(df, "word", [Start(2), Start(3)], max_iterations=2),
    ],
    ids=["logistic", "support vectors", "one start", "several starts"],
)
def test_fit_caches_one_copy_of_feature_vectors(spark, small_tables, monkeypatch, fit):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_ids = get_cached_rdd_ids()
    cache_counts = []
    lock = threading.Lock()
    original_fit = Estimator.fit
    original_sum = VectorBlocks.sum

    def spy_fit(estimator, df):
        with lock:
            df.count()
            # An estimator caches its own copy unless the input is already cached.
            cache_counts.append(
                len(get_cached_rdd_ids() - initial_ids)
                + (not df.storageLevel.useMemory)
            )
            return original_fit(estimator, df)

    def spy_sum(*args, **kwargs):
        cache_counts.append(len(get_cached_rdd_ids() - initial_ids))
        return original_sum(*args, **kwargs)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    monkeypatch.setattr(VectorBlocks, "sum", spy_sum)
    fit(load_labelled_corpus(spark, read_table(spark, small_tables, "labeled_tweets")))
    assert set(cache_counts) == {1}


def test_pseudo_label_job_materializes_text_once(spark, small_tables, scratch_purposes):
    discover_queries()["pseudo_label_report"](spark, small_tables).collect()
    assert scratch_purposes() == ["rejects", "split"]


def test_json_write_materializes_at_full_parallelism_before_coalescing(
    spark, tmp_path, scratch_purposes, monkeypatch, capsys
):
    original_write = DataFrameWriter.json

    def explain_and_write(writer, *args):
        writer._df.explain()
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "json", explain_and_write)
    df = spark.range(60, numPartitions=6).selectExpr(
        "id", "spark_partition_id() AS task"
    )
    write_json_lines(df, str(tmp_path / "out"))
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "Exchange" not in plan
    assert len(list((tmp_path / "out").glob("*.json"))) == 2
    assert sorted(spark.read.json(str(tmp_path / "out")).collect()) == [
        (i, i // 10) for i in range(60)
    ]
    assert scratch_purposes() == []


def test_logistic_fit_splits_large_partition_to_limit_rows_per_task(spark, monkeypatch):
    partition_sizes, original_fit = [], Estimator.fit

    def spy_fit(estimator, df):
        partition_sizes.extend(
            n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    monkeypatch.setattr("textsignal.operators.classifiers.MAX_EXAMPLES_PER_TASK", 100)
    train_df = spark.range(950, numPartitions=1).selectExpr(
        "id % 3 AS label", "concat('word', id % 3) AS tweets"
    )
    fit_logistic(train_df, 50, max_iterations=2, rows_per_task=10)
    assert sum(partition_sizes) == 950 + 1 and max(partition_sizes) <= 100
