"""Queries that train sentiment classifiers and evaluate them on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from textsignal.functions.terms import hash_bucket, words
from textsignal.jobs import evaluation, selection
from textsignal.jobs.inputs import load_labelled_corpus
from textsignal.jobs.training import train, train_and_label
from textsignal.operators.metrics import accuracy_summary, classification_report
from textsignal.operators.penalised import fit_penalised, fit_svm
from textsignal.plans.views import CORPUS_LABELS
from textsignal.sources.folders import new_scratch_path
from textsignal.sources.model_store import (
    load_linear_model,
    save_linear_model,
    load_linear_model_from_table,
    weights_to_dataframe,
)
from textsignal.sources.tables import read_table, spread


def sentiment_report_label_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the human-annotated labels with a 70/30 train/test split and report the test metrics."""
    return evaluation.evaluate_sentiment(
        spark, _read_corpus(spark, data_dir), "label_a", _new_rejects_path(spark)
    )


def sentiment_report_label_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the lexicon-based labels with a 70/30 train/test split and report the test metrics."""
    return evaluation.evaluate_sentiment(
        spark, _read_corpus(spark, data_dir), "label_b", _new_rejects_path(spark)
    )


def svm_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear SVM on the same train/test split as ``sentiment_report_label_a``."""
    return evaluation.evaluate_sentiment(
        spark, _read_corpus(spark, data_dir), fit=fit_svm
    )


def pseudo_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a word-based classifier using the raw tweets' trigram clusters as pseudo-labels."""
    tweets_df = spread(read_table(spark, data_dir, "raw_tweets"))
    return evaluation.pseudo_label_report(spark, tweets_df, _new_rejects_path(spark))


def cross_corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the human-annotated labels and report metrics against the second corpus's cluster IDs."""
    return classification_report(_predict_cross_corpus(spark, data_dir, "label_a"))


def cross_corpus_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the lexicon-based labels and return the accuracy against the second corpus's cluster IDs."""
    return accuracy_summary(_predict_cross_corpus(spark, data_dir, "label_b"))


def cross_validate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sentiment classifier's accuracy and its variability with five-fold cross-validation."""
    return evaluation.cross_validate(spark, _read_corpus(spark, data_dir))


def tune_width_and_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the sentiment classifier's hash width and regularisation strength by held-out accuracy."""
    return evaluation.tune_width_and_penalty(spark, _read_corpus(spark, data_dir))


def compare_label_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon-based and cluster labels with human annotations, using the same annotated test set."""
    return selection.compare_label_sources(
        spark, _read_corpus(spark, data_dir), _new_rejects_path(spark)
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both stored classifiers and, for each, publish the better of the current and retrained models."""
    current_models = {
        label: load_linear_model_from_table(spark, data_dir, label)
        for label in CORPUS_LABELS
    }
    publish_dir = new_scratch_path(spark, "published")
    return selection.retrain_and_promote(
        spark,
        _read_corpus(spark, data_dir),
        current_models,
        publish_dir,
        _new_rejects_path(spark),
    )


def fit_sentiment_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full corpus, save the model for later scoring, and return its non-zero weights."""
    train_df = load_labelled_corpus(
        spark, spread(_read_corpus(spark, data_dir)), rejects=_new_rejects_path(spark)
    )
    model_path = f"{new_scratch_path(spark, 'weights')}/model.json"
    save_linear_model(spark, train(train_df), model_path)
    return weights_to_dataframe(spark, load_linear_model(spark, model_path))


def fit_penalised_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regularised model, which has a unique optimum, and return the weights of non-empty hash buckets."""
    train_df = load_labelled_corpus(spark, spread(_read_corpus(spark, data_dir)))
    model = train(train_df, fit=fit_penalised)
    words_df = train_df.select(explode(words(col("tweets"))).alias("word"))
    used_buckets_df = words_df.select(
        hash_bucket(col("word"), model.width).alias("bucket_no")
    ).distinct()
    weights_df = weights_to_dataframe(spark, model, keep_zeros=True)
    return weights_df.join(used_buckets_df, "bucket_no").select(*weights_df.columns)


def train_and_label_raw_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full corpus and write every raw tweet with its predicted class as JSON Lines."""
    corpus_df = spread(_read_corpus(spark, data_dir))
    tweets_df = spread(read_table(spark, data_dir, "raw_tweets"))
    return train_and_label(
        spark,
        corpus_df,
        tweets_df,
        new_scratch_path(spark, "labelled"),
        rejects=_new_rejects_path(spark),
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_tweets")


def _new_rejects_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "rejects")


def _predict_cross_corpus(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    corpus_df = _read_corpus(spark, data_dir)
    clustered_df = read_table(spark, data_dir, "clustered_tweets")
    return evaluation.predict_cross_corpus(
        spark, corpus_df, clustered_df, label, _new_rejects_path(spark)
    )
