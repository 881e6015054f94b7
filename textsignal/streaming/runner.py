"""Shared helpers for reading file streams and starting queries that checkpoint to their output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# By default Spark skips files over a week older than the newest one. Raise the limit so late files are always read.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files under ``input_dir`` as a stream. Files must be placed there atomically."""
    return spark.readStream.load(
        input_dir,
        format=file_format,
        schema=schema,
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        **({} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}),
    )


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``<output_dir>/checkpoint``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .start()
    )
