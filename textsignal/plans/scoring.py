"""Queries that score tweets with the stored classifiers and evaluate those classifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    posexplode,
)

from textsignal.defaults import CLASSES
from textsignal.functions.classes import log_loss, margin
from textsignal.jobs.training import score_tweets
from textsignal.operators.metrics import alignment_report, classification_report
from textsignal.operators.models import predict_with_models
from textsignal.operators.ranking import top_n_per_group
from textsignal.operators.roc import roc_auc
from textsignal.operators.term_counts import count_words
from textsignal.operators.validation import filter_valid_rows
from textsignal.plans.views import CORPUS_LABELS, read_cleaned_tweets
from textsignal.sources.folders import new_scratch_path
from textsignal.sources.model_store import load_linear_model_from_table
from textsignal.sources.tables import read_texts

NUM_TOP_WORDS = 20


def predict_corpus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus with both stored classifiers and return each prediction with its true label."""
    score_cols = [
        get("scores", class_no).alias(f"score_{class_no}") for class_no in CLASSES
    ]
    return _score_corpus(spark, data_dir).select(
        "model_name", "tweet_id", "label", "prediction", *score_cols
    )


def score_raw_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw tweet's predicted class and probability to a table and return that table."""
    tweets_df = read_texts(spark, data_dir, "raw_tweets")
    model = load_linear_model_from_table(spark, data_dir)
    return score_tweets(spark, tweets_df, model, new_scratch_path(spark, "scored"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each raw tweet's predicted class with positive and negative per-word contributions."""
    tweets_df = read_cleaned_tweets(spark, data_dir).select("tweet_id", "tweets")
    return (
        load_linear_model_from_table(spark, data_dir).explain(tweets_df).drop("tweets")
    )


def stored_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification metrics and log loss for both stored classifiers on the full corpus."""
    scored_df = filter_valid_rows(_score_corpus(spark, data_dir), ["label"])
    loss_df = scored_df.withColumn("log_loss", log_loss(col("scores"), col("label")))
    return classification_report(loss_df, ["model_name"], averaged=["log_loss"])


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each stored classifier and class."""
    margins_df = filter_valid_rows(_score_corpus(spark, data_dir), ["label"]).select(
        "model_name", "label", _explode_margins()
    )
    keys = ["model_name", "class_no"]
    auc_df = roc_auc(
        margins_df.withColumn("positive", col("label") == col("class_no")), keys
    )
    model_classes_df = (
        spark.range(1)
        .select(explode(lit(list(CORPUS_LABELS))).alias("model_name"))
        .withColumn("class_no", explode(lit(list(CLASSES))))
    )
    return model_classes_df.join(auc_df, keys, "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stored classifier's calibration by comparing predicted probability with accuracy.

    ``band`` is the probability bin: bin ``n`` covers probabilities from ``n / 10`` up to ``(n + 1) / 10``.
    """
    scored_df = filter_valid_rows(_score_corpus(spark, data_dir), ["label"])
    probability_bin = (
        least(floor(col("probability") * 10), lit(9)).cast("int").alias("band")
    )
    return scored_df.groupBy("model_name", probability_bin).agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        avg((col("prediction") == col("label")).cast("double")).alias("accuracy"),
    )


def cross_corpus_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the second corpus's clusters with predicted classes and flag the best mapping.

    Cluster IDs are arbitrary, so plain accuracy against them depends on the numbering;
    ``aligned_accuracy`` is permutation-invariant.
    """
    clustered_df = filter_valid_rows(
        read_texts(spark, data_dir, "clustered_tweets"), ["label"]
    )
    scored_df = load_linear_model_from_table(spark, data_dir).predict(
        clustered_df.withColumnRenamed("label", "cluster_no")
    )
    return alignment_report(scored_df, "cluster_no", "prediction")


def class_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most influential corpus words for each stored classifier and class.

    A word's ``influence`` is its margin for the class multiplied by its occurrence count.
    """
    models = [
        load_linear_model_from_table(spark, data_dir, name) for name in CORPUS_LABELS
    ]
    weights = array(*(model.word_weights(col("word")) for model in models))
    weights_by_model = explode(map_from_arrays(lit(list(CORPUS_LABELS)), weights))
    influence_df = (
        count_words(read_texts(spark, data_dir, "labeled_tweets"))
        .select("*", weights_by_model.alias("model_name", "scores"))
        .select("*", _explode_margins())
        .filter("margin > 0")
        .withColumn("influence", col("margin") * col("n_uses"))
    )
    top_words_df = top_n_per_group(
        influence_df,
        ["model_name", "class_no"],
        [desc("influence"), "word"],
        NUM_TOP_WORDS,
    )
    return top_words_df.select(
        "model_name", "class_no", "rank_no", "word", "n_uses", "margin", "influence"
    )


def _score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus with both stored classifiers; ``label`` holds each model's target value."""
    models = {
        name: load_linear_model_from_table(spark, data_dir, name)
        for name in CORPUS_LABELS
    }
    scored_df = predict_with_models(
        models, read_texts(spark, data_dir, "labeled_tweets")
    )
    label_by_model = map_from_arrays(lit(list(CORPUS_LABELS)), array(*CORPUS_LABELS))
    return scored_df.withColumn("label", label_by_model[col("model_name")])


def _explode_margins() -> Column:
    """Explode the ``scores`` column into one row per ``class_no`` with its ``margin``."""
    margins = array(*(margin(col("scores"), class_no) for class_no in CLASSES))
    return posexplode(margins).alias("class_no", "margin")
