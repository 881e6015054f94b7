"""Queries that compute word and trigram statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from textsignal.defaults import SMALL_HASH_WIDTH, LARGE_HASH_WIDTH
from textsignal.functions.terms import hash_bucket, non_empty_words, words
from textsignal.operators.term_counts import (
    count_trigrams_and_rows,
    build_vocabulary_sketches,
    count_words,
    count_words_and_rows,
)
from textsignal.operators.validation import filter_valid_rows
from textsignal.plans import views
from textsignal.sources.tables import read_texts

# A word is frequent if it accounts for at least 1 / FREQUENT_WORD_DENOMINATOR of all word occurrences.
FREQUENT_WORD_DENOMINATOR = 1_000


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus exactly as the word models do, returning one row per word with its position."""
    corpus_df = read_texts(spark, data_dir, "labeled_tweets")
    return corpus_df.select(
        "tweet_id", posexplode(words(col("tweets"))).alias("word_pos", "word")
    )


def word_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrence count, document frequency and relative frequency per annotated class."""
    corpus_df = filter_valid_rows(
        read_texts(spark, data_dir, "labeled_tweets"), ["label_a"]
    )
    word_counts_df = count_words_and_rows(corpus_df, "label_a")
    class_totals_df = corpus_df.groupBy("label_a").agg(
        F.sum(size(words(col("tweets")))).alias("class_uses")
    )
    share = (col("n_uses") / col("class_uses")).alias("share")
    # Invalid labels have been filtered out, so at most three rows are broadcast.
    return word_counts_df.join(broadcast(class_totals_df), "label_a").select(
        *word_counts_df.columns, share
    )


def trigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character trigram's occurrence count and document frequency in the cleaned tweets."""
    return count_trigrams_and_rows(views.read_cleaned_tweets(spark, data_dir))


def hash_collision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct corpus words and the most frequent word per bucket, for both hash widths."""
    vocabulary_df = count_words(read_texts(spark, data_dir, "labeled_tweets"))
    word_widths_df = vocabulary_df.withColumn(
        "width", explode(lit([SMALL_HASH_WIDTH, LARGE_HASH_WIDTH]))
    )
    return word_widths_df.groupBy(
        "width", hash_bucket(col("word"), col("width")).alias("bucket_no")
    ).agg(
        count("*").alias("n_words"),
        F.sum("n_uses").alias("n_uses"),
        min_by("word", struct(-col("n_uses"), "word")).alias("top_word"),
        F.max("n_uses").alias("top_uses"),
    )


def cross_corpus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary rate per test label, relative to the training corpus."""
    train_df = filter_valid_rows(
        read_texts(spark, data_dir, "labeled_tweets"), ["label_a"]
    )
    test_df = filter_valid_rows(
        read_texts(spark, data_dir, "clustered_tweets"), ["label"]
    )
    train_vocabulary_df = count_words(train_df).select("word", lit(True).alias("known"))
    is_unseen = isnull("known")
    coverage_df = (
        count_words(test_df, "label")
        .join(train_vocabulary_df, "word", "left")
        .groupBy("label")
        .agg(
            F.sum("n_uses").alias("n_uses"),
            count("*").alias("n_words"),
            F.sum(when(is_unseen, col("n_uses")).otherwise(0)).alias("unseen_uses"),
            count_if(is_unseen).alias("unseen_words"),
        )
    )
    return coverage_df.withColumn("unseen_share", col("unseen_uses") / col("n_uses"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and trigram counts per topic and overall, to help choose the hash widths.

    The overall estimates come from merging the per-topic HyperLogLog sketches, so the input is scanned once.
    """
    topic_sketches_df = build_vocabulary_sketches(
        views.read_cleaned_tweets(spark, data_dir), "topic"
    )
    total_df = topic_sketches_df.agg(
        lit(None).alias("topic"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_union_agg("words").alias("words"),
        hll_union_agg("trigrams").alias("trigrams"),
    )
    sketches_df = topic_sketches_df.withColumn("is_total", lit(False)).unionByName(
        total_df.withColumn("is_total", lit(True))
    )
    estimate_cols = [
        hll_sketch_estimate(name).alias(f"n_{name}") for name in ("words", "trigrams")
    ]
    return sketches_df.select("is_total", "topic", "n_rows", *estimate_cols)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with at least 0.1% of all occurrences in the cleaned tweets; these dominate the feature vectors.

    The counts are exact: a single pass with partial aggregation is cheaper than a sketch followed by a recount.
    """
    word_col = explode(non_empty_words(col("tweets"))).alias("word")
    word_counts_df = (
        views.read_cleaned_tweets(spark, data_dir)
        .select(word_col)
        .groupBy("word")
        .agg(count("*").alias("n_uses"))
    )
    with_total_df = word_counts_df.withColumn(
        "total_uses", word_counts_df.agg(F.sum("n_uses")).scalar()
    )
    return with_total_df.filter(
        col("n_uses") * FREQUENT_WORD_DENOMINATOR >= col("total_uses")
    )
