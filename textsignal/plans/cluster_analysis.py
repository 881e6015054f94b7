"""Queries that profile the stored clusters and compare them with the sentiment labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    stack,
    when,
)

from textsignal.defaults import CLUSTER_COUNT
from textsignal.functions import contingency
from textsignal.functions.terms import non_empty_words
from textsignal.functions.times import utc_date
from textsignal.operators.metrics import alignment_report
from textsignal.operators.ranking import top_n_per_group
from textsignal.operators.silhouette import compute_silhouette_scores
from textsignal.operators.validation import filter_valid_rows
from textsignal.plans import views
from textsignal.sources.model_store import load_cluster_model_from_table
from textsignal.sources.tables import read_texts

NUM_TOP_WORDS = 20
NUM_EXEMPLARS = 10
PERCENTILES = (50, 90, 99)
# The rank error of an approximate percentile is at most the cluster size divided by this value.
PERCENTILE_ACCURACY = 10_000


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trigram cluster's size, distinct authors, squared distances and mean text length."""
    return (
        views.read_cluster_assignments(spark, data_dir)
        .groupBy("cluster_no")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("author_id").alias("n_authors"),
            F.sum("sq_distance").alias("cost"),
            F.max("sq_distance").alias("max_sq_distance"),
            avg(length("tweets")).alias("mean_length"),
        )
    )


def daily_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's daily row share and mean squared distance, to detect when centres need refitting."""
    grouped = views.read_cluster_assignments(spark, data_dir).groupBy(
        utc_date("collected_at").alias("collected_on"), "cluster_no"
    )
    daily_stats_df = grouped.agg(
        count("*").alias("n_rows"), avg("sq_distance").alias("mean_sq_distance")
    )
    return daily_stats_df.withColumn(
        "share",
        col("n_rows") / F.sum("n_rows").over(Window.partitionBy("collected_on")),
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trigram cluster separation using the mean silhouette score over all tweets."""
    return compute_silhouette_scores(
        views.read_cleaned_tweets(spark, data_dir),
        load_cluster_model_from_table(spark, data_dir, "trigram"),
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each cluster's squared distance percentiles, for use as outlier thresholds."""
    probabilities = [pct / 100 for pct in PERCENTILES]
    quantiles_df = (
        views.read_cluster_assignments(spark, data_dir)
        .groupBy("cluster_no")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("sq_distance", probabilities, PERCENTILE_ACCURACY).alias(
                "distances"
            ),
        )
    )
    percentile_cols = explode(
        map_from_arrays(lit(list(PERCENTILES)), "distances")
    ).alias("pct", "sq_distance")
    return quantiles_df.select("*", percentile_cols).select(
        "cluster_no", "pct", "n_rows", "sq_distance"
    )


def cluster_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most over-represented words in each cluster, to help name the clusters manually.

    ``excess`` is the fraction of the cluster's rows containing the word minus the same fraction over all rows.
    """
    # Add an empty-string sentinel to every row, so its per-cluster counts equal the cluster sizes.
    row_words = array_union(non_empty_words(col("tweets")), array(lit("")))
    counts_per_cluster = array(
        *(
            count_if(col("cluster_no") == cluster_no)
            for cluster_no in range(CLUSTER_COUNT)
        )
    )
    word_counts_df = (
        views.read_cluster_assignments(spark, data_dir)
        .select("cluster_no", explode(row_words).alias("word"))
        .groupBy("word")
        .agg(counts_per_cluster.alias("counts"))
    )
    with_sizes_df = word_counts_df.withColumn(
        "sizes", word_counts_df.agg(F.max("counts")).scalar()
    )
    cluster_words_df = with_sizes_df.select(
        "word",
        "sizes",
        contingency.array_sum(col("counts")).alias("n_rows_all"),
        posexplode(when(col("word") != "", col("counts"))).alias(
            "cluster_no", "n_rows"
        ),
    ).filter("n_rows > 0")
    cluster_share = col("n_rows") / get("sizes", "cluster_no")
    overall_share = col("n_rows_all") / contingency.array_sum(col("sizes"))
    scored_df = cluster_words_df.withColumn("excess", cluster_share - overall_share)
    top_words_df = top_n_per_group(
        scored_df, ["cluster_no"], [desc("excess"), "word"], NUM_TOP_WORDS
    )
    return top_words_df.select(
        "cluster_no", "rank_no", "word", "n_rows", "n_rows_all", "excess"
    )


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's 10 nearest and 10 farthest distinct texts, by distance to its centre."""
    distinct_texts_df = (
        views.read_cleaned_tweets(spark, data_dir)
        .groupBy(col("tweets").alias("cleaned"))
        .agg(
            count_if(col("tweets") != "").alias("n_rows"),
            F.min("tweet_id").alias("tweet_id"),
        )
        # Filter on the aggregate to avoid predicate pushdown, which would evaluate the cleaning expression twice.
        .filter("n_rows > 0")
    )
    assigned_df = load_cluster_model_from_table(spark, data_dir, "trigram").assign(
        distinct_texts_df, "cleaned"
    )
    sq_distance = col("sq_distance")
    sort_keys_by_kind = stack(
        lit(2), lit("nearest"), sq_distance, lit("farthest"), -sq_distance
    )
    candidates_df = assigned_df.select("*", sort_keys_by_kind.alias("kind", "place"))
    exemplars_df = top_n_per_group(
        candidates_df, ["cluster_no", "kind"], ["place", "cleaned"], NUM_EXEMPLARS
    )
    return exemplars_df.select(
        "cluster_no", "kind", "rank_no", "cleaned", "sq_distance", "n_rows", "tweet_id"
    )


def cluster_label_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate word clusters against annotated classes and flag the best one-to-one mapping."""
    corpus_df = filter_valid_rows(
        read_texts(spark, data_dir, "labeled_tweets"), ["label_a"]
    )
    assigned_df = load_cluster_model_from_table(spark, data_dir, "word").assign(
        corpus_df
    )
    return alignment_report(assigned_df, "cluster_no", "label_a").withColumn(
        "label_a", col("label_a").cast("bigint")
    )


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score word clusters against each label column with permutation-invariant metrics: purity, ARI and NMI."""
    corpus_df = read_texts(spark, data_dir, "labeled_tweets")
    assigned_df = load_cluster_model_from_table(spark, data_dir, "word").assign(
        corpus_df
    )
    contingency_df = assigned_df.agg(
        *(
            contingency.contingency_table("cluster_no", label_col).alias(label_col)
            for label_col in views.CORPUS_LABELS
        )
    ).unpivot([], list(views.CORPUS_LABELS), "label_name", "table")
    table_col = col("table")
    return contingency_df.select(
        "label_name",
        contingency.grand_total(table_col).alias("n_rows"),
        contingency.purity(table_col).alias("purity"),
        contingency.adjusted_rand(table_col).alias("adjusted_rand"),
        contingency.normalized_mutual_information(table_col).alias("nmi"),
    ).filter("n_rows > 0")
