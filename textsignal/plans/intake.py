"""Ingestion and export queries: row validation, quarantine and JSON Lines files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from textsignal.functions.cleaning import clean_text
from textsignal.functions.times import utc_date
from textsignal.operators import validation
from textsignal.operators.json_records import infer_fields
from textsignal.plans.views import CORPUS_LABELS
from textsignal.sources.folders import new_scratch_path, write_table
from textsignal.sources.json_lines import read_json_lines, write_json_lines
from textsignal.sources.tables import read_table, spread

LABELS_BY_TABLE = {
    "raw_tweets": (),
    "labeled_tweets": CORPUS_LABELS,
    "clustered_tweets": ("label",),
}


def select_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the text column of the raw tweets."""
    return validation.select_text(read_table(spark, data_dir, "raw_tweets"))


def select_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the corpus's first label column and its text column by position."""
    return validation.select_labeled(
        read_table(spark, data_dir, "labeled_tweets"), label=1, text=3
    )


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tweets that pass validation."""
    return validation.filter_valid_rows(
        read_table(spark, data_dir, "raw_tweets")
    ).select("tweet_id", "tweets")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw tweets that pass validation."""
    return valid_rows(spark, data_dir).agg(count("*").alias("n_rows"))


def labeled_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus rows with a non-null text and annotator label, in the export schema."""
    corpus_df = read_table(spark, data_dir, "labeled_tweets")
    valid_df = validation.filter_valid_rows(corpus_df, ["label_a"], check_range=False)
    return validation.select_labeled_output(valid_df, "label_a")


def export_labeled_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled texts to a JSON Lines directory and read them back."""
    output_dir = new_scratch_path(spark, "export")
    write_json_lines(labeled_output(spark, data_dir), output_dir)
    return read_json_lines(spark, output_dir, "tweets string, label bigint")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid rows to a quarantine table, one row per validation error, and return the table."""
    rejected_dfs = [
        validation.find_rejected_rows(
            read_table(spark, data_dir, table_name), label_cols
        ).select(
            lit(table_name).alias("source"),
            "tweet_id",
            "column_name",
            "reason",
            "bad_value",
        )
        for table_name, label_cols in LABELS_BY_TABLE.items()
    ]
    return write_table(
        reduce(DataFrame.unionByName, rejected_dfs),
        new_scratch_path(spark, "quarantine"),
    )


def daily_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct tweet IDs, and null, empty and non-empty cleaned texts per UTC day."""
    tweets_df = spread(read_table(spark, data_dir, "raw_tweets")).select(
        utc_date("collected_at").alias("collected_on"),
        "tweet_id",
        (clean_text(col("tweets")) == "").alias("is_empty"),
    )
    return tweets_df.groupBy("collected_on").agg(
        count("*").alias("n_rows"),
        count_distinct("tweet_id").alias("n_ids"),
        count_if(isnull("is_empty")).alias("n_null"),
        count_if("is_empty").alias("n_empty"),
        count_if(~col("is_empty")).alias("n_kept"),
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each JSON Lines file's schema, to detect schema drift that would misalign positional reads."""
    schema_dfs = [
        infer_fields(spread(read_table(spark, data_dir, table_name))).select(
            lit(table_name).alias("source"), "*"
        )
        for table_name in ("tweet_lines", "corpus_lines")
    ]
    return reduce(DataFrame.unionByName, schema_dfs)
