"""Jobs for training a sentiment classifier and scoring tweets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textsignal.defaults import LARGE_HASH_WIDTH
from textsignal.jobs.inputs import Source, load_cleaned_tweets, load_labelled_corpus
from textsignal.operators.classifiers import fit_logistic
from textsignal.operators.models import LinearModel
from textsignal.sources.folders import require_paths_absent, write_table
from textsignal.sources.json_lines import read_json_lines, write_json_lines

# Fits a model with the given number of hashed features on the label and tweets columns.
FitFunction = Callable[[DataFrame, int], LinearModel]


def train(
    df: DataFrame, n_features: int = LARGE_HASH_WIDTH, fit: FitFunction = fit_logistic
) -> LinearModel:
    """Fit a classifier on all rows, predicting ``label`` from the uncleaned words in ``tweets``."""
    return fit(df.select("label", "tweets"), n_features)


def score_tweets(
    spark: SparkSession,
    tweets: Source,
    model: LinearModel,
    output_path: str,
    rejects: str | None = None,
) -> DataFrame:
    """Clean and score raw tweets, write the predictions and probabilities to a new table, and return it."""
    require_paths_absent(spark, output_path)
    scored_df = model.predict(load_cleaned_tweets(spark, tweets, rejects))
    return write_table(
        scored_df.select("tweet_id", "prediction", "probability"), output_path
    )


def train_and_label(
    spark: SparkSession,
    corpus: Source,
    tweets: Source,
    output_path: str,
    label_col: str = "label_a",
    rejects: str | None = None,
) -> DataFrame:
    """Train on the full corpus, and write the cleaned tweets with their predicted labels as JSON Lines.

    Returns the written rows: ``tweet_id``, ``tweets`` and ``label``.
    """
    require_paths_absent(spark, output_path)
    model = train(load_labelled_corpus(spark, corpus, label_col, rejects))
    scored_df = model.predict(load_cleaned_tweets(spark, tweets, rejects))
    labelled_df = scored_df.select(
        "tweet_id", "tweets", col("prediction").alias("label")
    )
    write_json_lines(labelled_df, output_path, max_files=None)
    return read_json_lines(spark, output_path, labelled_df.schema.toDDL())
