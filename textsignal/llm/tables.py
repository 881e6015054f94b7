"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from textsignal.llm.texts import BATCH_BYTES
from textsignal.sources.tables import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and prepare it for text processing."""
    return prepare_for_text_processing(read_table(spark, data_dir, "documents"))


def prepare_for_text_processing(docs: DataFrame) -> DataFrame:
    """Distribute documents across cores, and lower the session's Arrow batch size unless it is already set.

    Spark's default limit suits short rows. With full documents, batches reach tens of megabytes, and each
    task holds several off-heap copies of a batch. The setting is not restored because evaluation is lazy.
    """
    conf = docs.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES, None) is None:
        conf.set(ARROW_BATCH_BYTES, BATCH_BYTES)
    return spread(docs)
