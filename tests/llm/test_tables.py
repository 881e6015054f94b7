"""Tests for the size of the Arrow batches passed to Python UDFs."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, rpad

from textsignal.llm.tables import ARROW_BATCH_BYTES, prepare_for_text_processing
from textsignal.llm.texts import BATCH_BYTES


def test_long_documents_use_small_arrow_batches(spark):
    @arrow_udf("bigint")
    def batch_row_count(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    cores = spark.sparkContext.defaultParallelism
    text = rpad(col("id").cast("string"), BATCH_BYTES // 2, "x").alias("text")
    docs_df = prepare_for_text_processing(
        spark.newSession().range(5 * cores, numPartitions=cores).select(text)
    )
    batch_sizes = [
        size for (size,) in docs_df.select(batch_row_count("text")).collect()
    ]
    assert len(batch_sizes) == 5 * cores and max(batch_sizes) == 2


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES, "16m")
    prepare_for_text_processing(session.range(1))
    assert session.conf.get(ARROW_BATCH_BYTES) == "16m"
