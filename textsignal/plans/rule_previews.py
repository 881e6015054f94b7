"""Queries that preview each raw tweet before and after a single text rule, for debugging.

The ``input`` column holds the text after all preceding rules have been applied.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from textsignal.functions import cleaning, emoticons, terms
from textsignal.sources.tables import read_texts


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview lowercasing the text."""
    return _preview_step(spark, data_dir, cleaning.lowercase)


def mask_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview replacing mentions with a placeholder."""
    return _preview_step(spark, data_dir, cleaning.mask_mentions)


def mask_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview replacing URLs with a placeholder."""
    return _preview_step(spark, data_dir, cleaning.mask_urls)


def unwrap_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview converting hashtags to quoted words."""
    return _preview_step(spark, data_dir, cleaning.unwrap_hashtags)


def drop_retweet_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview removing retweet markers."""
    return _preview_step(spark, data_dir, cleaning.drop_retweet_marker)


def collapse_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview replacing consecutive dots with a space."""
    return _preview_step(spark, data_dir, cleaning.collapse_dots)


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview trimming the text and collapsing repeated whitespace."""
    return _preview_step(spark, data_dir, cleaning.normalize_whitespace)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview removing punctuation and non-ASCII characters."""
    return _preview_step(spark, data_dir, cleaning.strip_punctuation)


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview filtering each text's tokens to the word-like ones."""
    tokens = terms.words(_text_before_step(cleaning.keep_word_like))
    return _preview_rule(spark, data_dir, tokens, cleaning.filter_tokens)


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview joining the word-like tokens into the cleaned text."""
    tokens = cleaning.filter_tokens(
        terms.words(_text_before_step(cleaning.keep_word_like))
    )
    return _preview_rule(spark, data_dir, tokens, cleaning.join_tokens)


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview splitting the cleaned text into character trigrams."""
    return _preview_rule(
        spark, data_dir, cleaning.clean_text(col("tweets")), terms.char_ngrams
    )


def tag_positive_emoticons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview tagging positive emoticons in the raw text."""
    return _preview_rule(
        spark, data_dir, col("tweets"), emoticons.tag_positive_emoticons
    )


def tag_negative_emoticons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview tagging negative emoticons after the positive ones have been tagged."""
    text = emoticons.tag_positive_emoticons(col("tweets"))
    return _preview_rule(spark, data_dir, text, emoticons.tag_negative_emoticons)


def _text_before_step(step: cleaning.TextRule) -> Column:
    preceding_steps = cleaning.CLEANING_STEPS[: cleaning.CLEANING_STEPS.index(step)]
    return cleaning.apply_steps(col("tweets"), preceding_steps)


def _preview_step(
    spark: SparkSession, data_dir: str, step: cleaning.TextRule
) -> DataFrame:
    return _preview_rule(spark, data_dir, _text_before_step(step), step)


def _preview_rule(
    spark: SparkSession, data_dir: str, before: Column, rule: cleaning.TextRule
) -> DataFrame:
    input_df = read_texts(spark, data_dir, "raw_tweets").select(
        "tweet_id", before.alias("input")
    )
    return input_df.withColumn("output", rule(col("input")))
