"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. See each operator for how it handles nulls, empty and long
texts, ties, duplicate rows and empty tables. Columns outside the documents table schema are dropped.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from textsignal.llm.mixing import mix_sources
from textsignal.llm.packing import tokenize_and_chunk, pack_pieces
from textsignal.llm.queries import (
    CONTEXT_TOKENS,
    MIX_CONFIG,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
)
from textsignal.llm.secret_scan import redact_secrets
from textsignal.llm.simhash import drop_near_duplicates
from textsignal.llm.tables import prepare_for_text_processing, read_table
from textsignal.sources.folders import (
    exists,
    new_scratch_path,
    scratch_scope,
    write_table,
    write_table_once,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus's labelled documents and drop the documents it flags."""
    docs = _select_document_columns(docs)
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.keep_clean(docs, TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash group."""
    return drop_near_duplicates(_select_document_columns(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for changed texts. No rows are dropped."""
    return redact_secrets(_select_document_columns(docs), length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the configured source mix. Copies keep the original document ID."""
    return mix_sources(_select_document_columns(docs), **MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a sequence."""
    chunks = tokenize_and_chunk(_select_document_columns(docs), capacity=CONTEXT_TOKENS)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")), CONTEXT_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each intermediate table is deleted as soon as the next is written."""
    return _run_stages(spark, sf_dir, STAGES)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result to ``<output>/<stage name>``.

    A checkpoint only appears once fully written, and stages that have one are skipped. Rerunning an
    interrupted job therefore resumes it, and different input documents require a different ``output``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = posixpath.join(output, name)
        if not exists(spark, path):
            with scratch_scope(spark):
                write_table_once(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    path = new_scratch_path(spark, name)
    with scratch_scope(spark):
        return write_table(
            stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir), path
        )


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return prepare_for_text_processing(docs.select(*DOCUMENT_COLUMNS))
