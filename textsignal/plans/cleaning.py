"""Queries that clean raw tweets or audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    regexp_count,
    struct,
)

from textsignal.functions import cleaning, emoticons
from textsignal.sources.tables import read_table, read_texts, spread


def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each raw tweet to the lower-case words and placeholders used as model input."""
    tweets_df = read_texts(spark, data_dir, "raw_tweets")
    return tweets_df.select(
        "tweet_id", cleaning.clean_text(col("tweets")).alias("cleaned")
    )


def clean_tweets_keep_emoticons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each raw tweet, preserving as tags the emoticons that standard cleaning removes."""
    tweets_df = read_texts(spark, data_dir, "raw_tweets")
    return tweets_df.select(
        "tweet_id", emoticons.clean_keeping_emoticons(col("tweets")).alias("cleaned")
    )


def normalize_tweet_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each tweet's markup to readable text, and count its mentions, links and hashtags.

    Punctuation, emoji and non-Latin scripts are preserved. Each count is computed on the input to the
    corresponding step.
    """
    counters_by_step = {
        cleaning.mask_mentions: ("n_mentions", cleaning.MENTION),
        cleaning.mask_urls: ("n_links", cleaning.LINK),
        cleaning.unwrap_hashtags: ("n_hashtags", cleaning.HASHTAG),
    }
    text = col("normalized")
    tweets_df = spread(read_table(spark, data_dir, "raw_tweets"))
    normalized_df = tweets_df.select("tweet_id", col("tweets").alias("normalized"))
    for step in cleaning.MARKUP_STEPS:
        if step in counters_by_step:
            count_col, pattern = counters_by_step[step]
            normalized_df = normalized_df.withColumn(
                count_col, regexp_count(text, lit(pattern))
            )
        normalized_df = normalized_df.withColumn("normalized", step(text))
    return normalized_df


def tag_emoticons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the emoticons in each raw tweet with tags, and count the positive and negative ones."""
    tagged_df = with_emoticon_counts(read_texts(spark, data_dir, "raw_tweets"))
    return tagged_df.select("tweet_id", "tagged", "n_positive", "n_negative")


def with_emoticon_counts(tweets: DataFrame) -> DataFrame:
    """Add ``tagged``, ``n_positive`` and ``n_negative`` for the raw text in ``tweets``."""
    raw_text = col("tweets")
    tagged_text = col("tagged")
    return tweets.withColumn("tagged", emoticons.tag_emoticons(raw_text)).withColumns(
        {
            "n_positive": emoticons.count_added_tags(
                raw_text, tagged_text, emoticons.POSITIVE_TAG
            ),
            "n_negative": emoticons.count_added_tags(
                raw_text, tagged_text, emoticons.NEGATIVE_TAG
            ),
        }
    )


def cleaning_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cleaning step, count the tweets it changes or empties and its input and output characters.

    All steps are measured in a single scan.
    """
    texts_df = read_texts(spark, data_dir, "raw_tweets").select(
        col("tweets").alias("text_0")
    )
    step_metrics = []
    for step_no, step in enumerate(cleaning.CLEANING_STEPS, start=1):
        before = col(f"text_{step_no - 1}")
        after = col(f"text_{step_no}")
        texts_df = texts_df.withColumn(f"text_{step_no}", step(before))
        step_metrics.append(
            struct(
                lit(step_no).alias("step_no"),
                count_if(after != before).alias("n_changed"),
                count_if((after == "") & (before != "")).alias("n_emptied"),
                coalesce(F.sum(length(before)), lit(0)).alias("chars_in"),
                coalesce(F.sum(length(after)), lit(0)).alias("chars_out"),
            )
        )
    return texts_df.agg(array(*step_metrics).alias("effects")).select(inline("effects"))
