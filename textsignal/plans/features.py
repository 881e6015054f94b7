"""Queries for text feature extraction and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from textsignal.defaults import SMALL_HASH_WIDTH, LARGE_HASH_WIDTH
from textsignal.functions.terms import hashed_counts, words
from textsignal.functions.trigrams import trigram_vectors
from textsignal.functions.vectors import from_ml_vector
from textsignal.jobs.inputs import load_labelled_corpus
from textsignal.operators import splitting
from textsignal.operators.classifiers import build_labeled_features
from textsignal.plans import views
from textsignal.sources.folders import new_scratch_path, write_table
from textsignal.sources.tables import read_table, read_texts, spread


def hashed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus row's term frequency per non-empty hash bucket. Rows with duplicate IDs are not merged."""
    counts = hashed_counts(words(col("tweets")), LARGE_HASH_WIDTH).alias("counts")
    vectors_df = read_texts(spark, data_dir, "labeled_tweets").select(
        "tweet_id", counts
    )
    entries = inline(arrays_zip("counts.bucket_nos", "counts.tfs")).alias(
        "bucket_no", "tf"
    )
    return vectors_df.select("tweet_id", entries).withColumn(
        "tf", col("tf").cast("bigint")
    )


def hashed_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw tweet's sparse vector of trigram counts, used as the clustering features."""
    counts = trigram_vectors(col("tweets"), SMALL_HASH_WIDTH).counts()
    return (
        views.read_cleaned_tweets(spark, data_dir)
        .withColumn("counts", counts)
        .select("tweet_id", "counts.*")
    )


def labeled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as labelled word count vectors for reuse across training runs, and return the table."""
    output_dir = new_scratch_path(spark, "examples")
    corpus_df = spread(read_table(spark, data_dir, "labeled_tweets"))
    features_df = build_labeled_features(
        load_labelled_corpus(spark, corpus_df, rejects=f"{output_dir}/rejects"),
        SMALL_HASH_WIDTH,
    )
    stored_df = write_table(features_df, f"{output_dir}/examples")
    return stored_df.withColumn("counts", from_ml_vector(col("features"))).select(
        "tweet_id", "label", "counts.*"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each corpus row to the training (70%) or test (30%) split."""
    return splitting.train_test_split(
        read_table(spark, data_dir, "labeled_tweets"), 0.7
    )
