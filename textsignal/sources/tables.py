"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Raw posts from the collector. Redeliveries and edits produce duplicate IDs.
    "raw_tweets": "tweet_id bigint, author_id bigint, topic string, created_at timestamp,"
    " collected_at timestamp, tweets string",
    # The training corpus: label_a comes from annotators, label_b from a lexicon.
    "labeled_tweets": "tweet_id bigint, label_a bigint, label_b bigint, tweets string",
    # A second corpus, labelled with cluster IDs.
    "clustered_tweets": "tweet_id bigint, label bigint, tweets string",
    # Predictions for audited posts, per classifier run.
    "scored_tweets": "tweet_id bigint, run_id bigint, label bigint, prediction bigint,"
    " scored_at timestamp",
    # JSON Lines files, one row per line.
    "tweet_lines": "file_name string, line_no bigint, line_text string",
    "corpus_lines": "file_name string, line_no bigint, line_text string",
    # Stored models in sparse format, one row per non-zero parameter.
    "cluster_centres": "model_name string, cluster_no bigint, bucket_no bigint, coordinate double",
    "class_weights": "model_name string, class_no bigint, bucket_no bigint, weight double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's rows with non-null text, repartitioning if needed for parallel text processing."""
    return spread(read_table(spark, data_dir, table_name)).filter("tweets is not null")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan to the default parallelism. A scan with enough partitions is not shuffled.

    Text processing is far more expensive than reading, so a table with one or two partitions would
    leave most cores idle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
