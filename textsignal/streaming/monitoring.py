"""Streaming aggregations that upsert running metrics into a table.

No watermark is set, because late rows must always be counted. State still stays small: a few values
per hour and class, or per run and day, regardless of row count. ``state_partitions`` is fixed when a
query first starts, and each state partition writes one file per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from textsignal.functions import contingency
from textsignal.functions.cleaning import clean_text
from textsignal.functions.times import MICROS_PER_HOUR, utc_date
from textsignal.operators.execution import session_setting
from textsignal.operators.models import LinearModel
from textsignal.operators.validation import filter_valid_rows
from textsignal.sources.keyed_table import KeyedTable
from textsignal.streaming.runner import start

# Hourly state grows by only three rows per hour, regardless of input volume.
HOURLY_STATE_PARTITIONS = 4


def hourly_sentiment_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_hourly_sentiment``."""
    schema = "hour_start timestamp, prediction int, n_rows bigint, n_late bigint, mean_probability double"
    return KeyedTable(
        spark, f"{folder}/hours", schema, ["hour_start", "prediction"], ["n_rows"]
    )


def start_hourly_sentiment(
    tweets_df: DataFrame,
    model: LinearModel,
    folder: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that counts raw tweets by UTC hour of ``created_at`` and predicted class.

    ``n_late`` counts the rows collected more than an hour after they were posted.
    """
    valid_df = filter_valid_rows(tweets_df).filter(isnotnull("created_at"))
    scored_df = model.predict(valid_df.withColumn("tweets", clean_text(col("tweets"))))
    delay_micros = unix_micros("collected_at") - unix_micros("created_at")
    hourly_df = scored_df.groupBy(
        window("created_at", "1 hour").start.alias("hour_start"), "prediction"
    ).agg(
        count("*").alias("n_rows"),
        count_if(delay_micros > MICROS_PER_HOUR).alias("n_late"),
        avg("probability").alias("mean_probability"),
    )
    table = hourly_sentiment_table(tweets_df.sparkSession, folder)
    return _start_upsert_stream(
        hourly_df, table, folder, every, state_partitions or HOURLY_STATE_PARTITIONS
    )


def daily_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_daily_metrics``."""
    schema = (
        "run_id bigint, scored_on date, n_valid bigint, n_invalid bigint,"
        " accuracy double, weighted_f1 double"
    )
    return KeyedTable(
        spark,
        f"{folder}/days",
        schema,
        ["scored_on", "run_id"],
        ["n_valid", "n_invalid"],
    )


def start_daily_metrics(
    scored_df: DataFrame,
    folder: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that tracks accuracy and weighted F1 per run and UTC day from audited predictions.

    Rows whose label or prediction is not a valid class are counted in ``n_invalid``. State grows with
    the number of runs, so ``state_partitions`` defaults to one per core.
    """
    counts_df = scored_df.groupBy(
        "run_id", utc_date("scored_at").alias("scored_on")
    ).agg(
        contingency.contingency_table("label", "prediction").alias("table"),
        count("*").alias("n_rows"),
    )
    confusion_matrix = col("table")
    metrics_df = counts_df.select(
        "run_id",
        "scored_on",
        contingency.grand_total(confusion_matrix).alias("n_valid"),
        (col("n_rows") - contingency.grand_total(confusion_matrix)).alias("n_invalid"),
        contingency.accuracy(confusion_matrix).alias("accuracy"),
        contingency.weighted_f1(confusion_matrix).alias("weighted_f1"),
    )
    spark = scored_df.sparkSession
    n_partitions = state_partitions or spark.sparkContext.defaultParallelism
    return _start_upsert_stream(
        metrics_df, daily_metrics_table(spark, folder), folder, every, n_partitions
    )


def _start_upsert_stream(
    aggregates_df: DataFrame,
    table: KeyedTable,
    folder: str,
    every: str | None,
    state_partitions: int,
) -> StreamingQuery:
    """Upsert each micro-batch's updated aggregates. Counts only increase, so the highest count is the latest row."""
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    with session_setting(
        aggregates_df.sparkSession,
        "spark.sql.shuffle.partitions",
        str(state_partitions),
    ):
        return start(writer, folder, every)
