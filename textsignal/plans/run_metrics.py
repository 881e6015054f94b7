"""Queries that evaluate the classifier runs in the audit log and measure agreement between corpus labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from textsignal.operators import metrics
from textsignal.operators.significance import compare_runs, f1_intervals
from textsignal.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by true and predicted class."""
    return metrics.confusion_matrix(
        _read_valid_predictions(spark, data_dir), ["run_id"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's precision, recall, false positive rate and F1, by class and overall."""
    return metrics.classification_report(
        _read_valid_predictions(spark, data_dir), ["run_id"]
    )


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on the tweets both scored, using McNemar's test for a significant difference."""
    return compare_runs(_read_valid_predictions(spark, data_dir))


def bootstrap_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's weighted F1."""
    return f1_intervals(_read_valid_predictions(spark, data_dir), ["run_id"])


def accuracy_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy by the topic under which a tweet was first collected.

    Both sides are aggregated before the join to avoid fan-out: duplicate tweets yield one row per run.
    """
    with_topic_df = read_table(spark, data_dir, "raw_tweets").filter(isnotnull("topic"))
    first_topic_df = with_topic_df.groupBy("tweet_id").agg(
        F.min(struct("collected_at", "topic")).topic.alias("topic")
    )
    tweet_accuracy_df = metrics.accuracy_summary(
        _read_valid_predictions(spark, data_dir), ["tweet_id", "run_id"], "n_rows"
    )
    return (
        tweet_accuracy_df.join(first_topic_df, "tweet_id", "left")
        .groupBy("run_id", "topic")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_correct").alias("n_correct"))
        .withColumn("accuracy", col("n_correct") / col("n_rows"))
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's kappa between the annotator and lexicon labels, by class and overall."""
    corpus_df = read_table(spark, data_dir, "labeled_tweets")
    return metrics.agreement_report(corpus_df, "label_a", "label_b")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's fraction of correct predictions."""
    return _overall_metric(spark, data_dir, "accuracy", "accuracy")


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct true labels that each run was evaluated on."""
    return _read_valid_predictions(spark, data_dir).select("run_id", "label").distinct()


def precision_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, TP / (TP + FP), per run and true label."""
    return _metric_by_label(spark, data_dir, "precision")


def recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recall, TP / (TP + FN), per run and true label."""
    return _metric_by_label(spark, data_dir, "recall")


def fpr_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false positive rate, FP / (FP + TN), per run and true label."""
    return _metric_by_label(spark, data_dir, "fpr")


def f1_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return F1, the harmonic mean of precision and recall, per run and true label."""
    return _metric_by_label(spark, data_dir, "f1")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's average precision across classes, weighted by support."""
    return _overall_metric(spark, data_dir, "precision", "weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's average recall across classes, weighted by support."""
    return _overall_metric(spark, data_dir, "recall", "weighted_recall")


def weighted_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's average false positive rate across classes, weighted by support."""
    return _overall_metric(spark, data_dir, "fpr", "weighted_fpr")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's average F1 across classes, weighted by support."""
    return _overall_metric(spark, data_dir, "f1", "weighted_f1")


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_pairs(read_table(spark, data_dir, "scored_tweets"))


def _metric_by_label(spark: SparkSession, data_dir: str, rate: str) -> DataFrame:
    class_metrics_df = metrics.class_metrics(
        metrics.confusion_tables(_read_valid_predictions(spark, data_dir), ["run_id"])
    )
    return class_metrics_df.select("run_id", col("label").cast("bigint"), rate)


def _overall_metric(
    spark: SparkSession, data_dir: str, figure: str, name: str
) -> DataFrame:
    overall_df = classification_report(spark, data_dir).filter("scope = 'all'")
    return overall_df.select("run_id", col(figure).alias(name))
