"""Queries that aggregate the raw tweets' predicted sentiment by day, hashtag, author and other dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
)

from textsignal.defaults import CLASSES
from textsignal.functions import contingency
from textsignal.functions.classes import majority_class, prediction_counts
from textsignal.functions.cleaning import hashtags
from textsignal.functions.times import utc_date
from textsignal.operators.metrics import explode_table_cells
from textsignal.plans import views
from textsignal.plans.cleaning import with_emoticon_counts
from textsignal.sources.model_store import load_linear_model_from_table

# Indexed by a bitmask: 1 if the tweet has a positive emoticon, plus 2 if it has a negative one.
EMOTICON_KINDS = ("none", "positive", "negative", "both")


def daily_topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution per topic and UTC posting date."""
    grouped = views.predicted(spark, data_dir).groupBy(
        utc_date("created_at").alias("posted_on"), "topic"
    )
    return grouped.agg(count("*").alias("n_rows"), *prediction_counts()).withColumn(
        "main_class", majority_class()
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution per hashtag."""
    candidates_df = views.predicted(spark, data_dir).filter(col("tweets").contains("#"))
    hashtags_df = candidates_df.select(
        "prediction", explode(hashtags(col("tweets"))).alias("hashtag")
    )
    return hashtags_df.groupBy("hashtag").agg(
        count("*").alias("n_rows"), *prediction_counts()
    )


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's sentiment distribution and share of their majority class, to find dominant accounts.

    Rows are pre-aggregated by author and text, which spreads high-volume authors across tasks to avoid skew.
    """
    text_counts_df = (
        views.predicted(spark, data_dir)
        .filter(isnotnull("author_id"))
        .groupBy("author_id", "cleaned", "prediction")
        .count()
    )
    count_cols = prediction_counts(col("count"))
    authors_df = text_counts_df.groupBy("author_id").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_texts"), *count_cols
    )
    class_totals = text_counts_df.agg(array(*count_cols)).scalar()
    majority_count = greatest(*(f"pred_{class_no}" for class_no in CLASSES))
    return authors_df.withColumn("main_class", majority_class()).withColumn(
        "share_of_class", majority_count / get(class_totals, "main_class")
    )


def emoticon_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate emoticons with predicted classes to identify which class is the positive one."""
    kind_index = least("n_positive", lit(1)) + 2 * least("n_negative", lit(1))
    tweets_df = with_emoticon_counts(views.predicted(spark, data_dir)).withColumn(
        "kind", kind_index
    )
    crosstab_df = tweets_df.agg(
        contingency.contingency_table("kind", "prediction", len(EMOTICON_KINDS)).alias(
            "table"
        )
    )
    return explode_table_cells(crosstab_df, "kind", "prediction").select(
        get(lit(list(EMOTICON_KINDS)), "kind").alias("emoticons"),
        "prediction",
        "n_rows",
        "share",
    )


def cluster_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate trigram clusters with predicted classes to check whether clusters correlate with sentiment."""
    scored_df = load_linear_model_from_table(spark, data_dir).predict(
        views.read_cluster_assignments(spark, data_dir)
    )
    crosstab_df = scored_df.agg(
        contingency.contingency_table("cluster_no", "prediction").alias("table")
    )
    return explode_table_cells(crosstab_df, "cluster_no", "prediction")
