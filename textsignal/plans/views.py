"""Derived DataFrames shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textsignal.functions.cleaning import clean_text
from textsignal.sources.model_store import (
    load_cluster_model_from_table,
    load_linear_model_from_table,
)
from textsignal.sources.tables import read_texts

# Label columns of the corpus. Each is also the name of the stored classifier that predicts it.
CORPUS_LABELS = ("label_a", "label_b")


def read_cleaned_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tweets with non-null text and clean the ``tweets`` column."""
    return read_texts(spark, data_dir, "raw_tweets").withColumn(
        "tweets", clean_text(col("tweets"))
    )


def read_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned tweets and assign each to the nearest centroid of the stored trigram model."""
    return load_cluster_model_from_table(spark, data_dir, "trigram").assign(
        read_cleaned_tweets(spark, data_dir)
    )


def predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ``tweets``, their ``cleaned`` text and the stored classifier's prediction on the cleaned text."""
    tweets_df = read_texts(spark, data_dir, "raw_tweets").withColumn(
        "cleaned", clean_text(col("tweets"))
    )
    return load_linear_model_from_table(spark, data_dir).predict(tweets_df, "cleaned")
