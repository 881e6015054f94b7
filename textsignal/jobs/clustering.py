"""Text clustering jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from textsignal.defaults import MAX_JSON_FILES
from textsignal.functions.cleaning import clean_text
from textsignal.jobs.inputs import Source, load_cleaned_tweets, load_valid_rows
from textsignal.operators.kmeans import Start, fit_cluster_model
from textsignal.operators.models import ClusterModel
from textsignal.operators.validation import select_labeled_output, filter_valid_rows
from textsignal.sources.folders import materialize, require_paths_absent
from textsignal.sources.json_lines import write_json_lines
from textsignal.sources.keyed_table import KeyedTable


def cluster_tweets(
    spark: SparkSession,
    tweets: Source,
    rejects_path: str | None = None,
    config: Start = Start(),
) -> DataFrame:
    """Clean raw tweets and cluster them on trigram features. Returns ``tweet_id``, ``tweets`` and ``label``."""
    cleaned_df = materialize(
        load_cleaned_tweets(spark, tweets, rejects_path), "cleaned"
    )
    return fit_cluster_model(cleaned_df, "trigram", config).label(cleaned_df)


def cluster_label_tweets(
    spark: SparkSession,
    tweets: Source,
    output_path: str,
    rejects_path: str | None = None,
    config: Start = Start(),
    max_files: int | None = MAX_JSON_FILES,
) -> DataFrame:
    """Run ``cluster_tweets``, write the texts and labels to a new JSON Lines folder, and return the labeled rows.

    This bootstraps pseudo-labels for unlabeled tweets. Cluster IDs are arbitrary.
    """
    require_paths_absent(spark, output_path)
    labeled_df = cluster_tweets(spark, tweets, rejects_path, config)
    write_json_lines(select_labeled_output(labeled_df), output_path, max_files)
    return labeled_df


def cluster_corpus_words(
    spark: SparkSession,
    corpus: Source,
    rejects_path: str | None = None,
    config: Start = Start(),
) -> DataFrame:
    """Cluster the corpus on uncleaned word features, and return each row's ``cluster_no`` alongside ``label_a``.

    Labels are not used for fitting, so any non-null value is accepted.
    """
    corpus_df = load_valid_rows(
        spark, corpus, "labeled_tweets", ["label_a"], rejects_path, check_range=False
    )
    return (
        fit_cluster_model(corpus_df, "word", config)
        .assign(corpus_df)
        .drop("sq_distance")
    )


def cluster_label_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores the latest record for each tweet, with its cleaned text and cluster label.

    The raw text is stored as a tiebreaker for records with the same timestamp.
    """
    schema = "tweet_id bigint, collected_at timestamp, raw_text string, tweets string, label int"
    return KeyedTable(
        spark, path, schema, keys=["tweet_id"], newest_by=["collected_at", "raw_text"]
    )


def upsert_cluster_labels(
    table: KeyedTable, batch_df: DataFrame, model: ClusterModel
) -> None:
    """Clean and label a batch of raw tweets, and upsert it into a ``cluster_label_table``.

    Batches may overlap, be replayed or arrive out of order. A record without text never deletes a stored row.
    """
    valid_df = filter_valid_rows(batch_df).select(
        "tweet_id", "collected_at", col("tweets").alias("raw_text")
    )
    unlabeled_df = valid_df.withColumns(
        {"tweets": lit(None).cast("string"), "label": lit(None).cast("int")}
    )
    table.merge(unlabeled_df, complete=lambda df: _label_unlabelled_rows(df, model))


def _label_unlabelled_rows(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Clean and label rows with a null label. Existing rows keep their text and label."""
    new_text = when(isnull("label"), clean_text(col("raw_text")))
    cleaned_df = df.withColumn("new_text", new_text).withColumnRenamed(
        "label", "stored_label"
    )
    return model.label(cleaned_df, "new_text").select(
        "tweet_id",
        "collected_at",
        "raw_text",
        coalesce("tweets", "new_text").alias("tweets"),
        coalesce("stored_label", "label").alias("label"),
    )
