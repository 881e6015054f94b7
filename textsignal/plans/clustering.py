"""Queries that fit k-means models or assign tweets to clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros

from textsignal.defaults import SEED
from textsignal.functions.times import MICROS_PER_DAY
from textsignal.jobs import clustering as jobs
from textsignal.operators.execution import create_small_dataframe
from textsignal.operators.kmeans import (
    Clusters,
    Start,
    warm_start_kmeans,
    fit_cluster_model,
    fit_kmeans,
    compute_cluster_stats,
)
from textsignal.plans import views
from textsignal.sources.folders import materialize, new_scratch_path
from textsignal.sources.model_store import (
    centres_to_dataframe,
    load_cluster_model,
    save_cluster_model,
    load_cluster_model_from_table,
)
from textsignal.sources.tables import read_table, read_texts, spread

SWEPT_CLUSTER_COUNTS = range(2, 7)
NUM_RESTARTS = 5

_FITS_SCHEMA = "fit int, cluster_no int, n_rows bigint, cost double, total_cost double, centre array<double>"


def cluster_label_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tweets, group them into three trigram clusters and export them as JSON Lines."""
    output_dir = new_scratch_path(spark, "clustered")
    tweets_df = spread(read_table(spark, data_dir, "raw_tweets"))
    return jobs.cluster_label_tweets(
        spark, tweets_df, f"{output_dir}/tweets", f"{output_dir}/rejects"
    )


def cluster_corpus_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus into three word clusters and return each row's cluster and label."""
    corpus_df = spread(read_table(spark, data_dir, "labeled_tweets"))
    return jobs.cluster_corpus_words(
        spark, corpus_df, new_scratch_path(spark, "rejects")
    )


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw tweet's nearest stored trigram centre and squared distance, without refitting."""
    return views.read_cluster_assignments(spark, data_dir).select(
        "tweet_id", "cluster_no", "sq_distance"
    )


def upsert_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each tweet's latest cluster label in two batches: a historical backfill, then the last week."""
    tweets_df = read_table(spark, data_dir, "raw_tweets")
    model = load_cluster_model_from_table(spark, data_dir, "trigram")
    label_table = jobs.cluster_label_table(
        spark, new_scratch_path(spark, "cluster-labels")
    )
    collected_micros = unix_micros("collected_at")
    [cutoff_micros] = tweets_df.agg(
        greatest(F.min(collected_micros), F.max(collected_micros) - 7 * MICROS_PER_DAY)
    ).first()
    is_recent = col("collected_at") > timestamp_micros(lit(cutoff_micros or 0))
    for batch_df in (tweets_df.filter(~is_recent), tweets_df.filter(is_recent)):
        jobs.upsert_cluster_labels(label_table, batch_df, model)
    return label_table.read().drop("raw_text")


def fit_trigram_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three centres to the raw tweets, save the model for later batches and return its cluster statistics."""
    cleaned_df = _materialize_cleaned_tweets(spark, data_dir)
    model_path = f"{new_scratch_path(spark, 'centres')}/model.json"
    save_cluster_model(spark, fit_cluster_model(cleaned_df, "trigram"), model_path)
    fits = compute_cluster_stats(cleaned_df, [load_cluster_model(spark, model_path)])
    return _summarize_fits(spark, [1], fits).drop("fit", "total_cost")


def refine_stored_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on all tweets, warm-starting from the stored trigram centres to keep cluster IDs stable."""
    model = load_cluster_model_from_table(spark, data_dir, "trigram")
    clusters = warm_start_kmeans(views.read_cleaned_tweets(spark, data_dir), model)
    return centres_to_dataframe(spark, clusters.means, clusters.sizes)


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit word clusters to the corpus for k = 2 to 6 and report the costs, to check whether k = 3 is enough."""
    corpus_df = read_texts(spark, data_dir, "labeled_tweets")
    fits = compute_cluster_stats(
        corpus_df,
        fit_kmeans(corpus_df, "word", [Start(k) for k in SWEPT_CLUSTER_COUNTS]),
    )
    return _summarize_fits(spark, SWEPT_CLUSTER_COUNTS, fits).withColumnRenamed(
        "fit", "k"
    )


def cluster_best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the raw tweets with five random initializations and flag the lowest-cost fit (the first on ties)."""
    configs = [Start(seed=SEED + offset) for offset in range(NUM_RESTARTS)]
    cleaned_df = _materialize_cleaned_tweets(spark, data_dir)
    fits = compute_cluster_stats(cleaned_df, fit_kmeans(cleaned_df, "trigram", configs))
    attempts = range(1, NUM_RESTARTS + 1)
    best_attempt = min(attempts, key=lambda attempt: fits[attempt - 1].total_cost)
    return _summarize_fits(spark, attempts, fits).select(
        col("fit").alias("attempt"),
        "cluster_no",
        "n_rows",
        "total_cost",
        (col("fit") == best_attempt).alias("best"),
        "centre",
    )


def _materialize_cleaned_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        views.read_cleaned_tweets(spark, data_dir).select("tweets"), "cleaned"
    )


def _summarize_fits(
    spark: SparkSession, names: Sequence[int], fits: Sequence[Clusters]
) -> DataFrame:
    rows = [
        (fit_id, cluster_no, int(size), float(cost), fit.total_cost, centre.tolist())
        for fit_id, fit in zip(names, fits)
        for cluster_no, (size, cost, centre) in enumerate(
            zip(fit.sizes, fit.costs, fit.centres)
        )
    ]
    return create_small_dataframe(spark, rows, _FITS_SCHEMA)
