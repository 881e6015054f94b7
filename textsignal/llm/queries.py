"""Named queries, each applying one operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from textsignal.llm.mixing import plan_mix
from textsignal.llm.packing import tokenize_and_chunk, pack_pieces
from textsignal.llm.quality import fit_quality_model
from textsignal.llm.secret_scan import STRONG_RULES, scan_secrets
from textsignal.llm.sharding import assign_shards, with_load_columns
from textsignal.llm.simhash import find_near_duplicate_groups
from textsignal.llm.tables import read_documents, read_table
from textsignal.llm.texts import null_to_empty, word_count
from textsignal.llm.token_counts import count_tokens, max_prefix_length
from textsignal.llm.top_k import build_index, quantize
from textsignal.llm.toxicity import ToxicityModel, fit_toxicity_model

CONTEXT_TOKENS = 1024
MIX_CONFIG = {"weights": (3, 1, 2), "total_share": 1.5, "max_repeats": 2}
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# (number of folds, index of the fold held out from training)
QUALITY_HOLD_OUT = (5, 0)
TOXICITY_HOLD_OUT = (3, 1)
N_SHARDS = 24
N_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context window, and how many characters fit."""
    return count_tokens(read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(null_to_empty(col("text"))).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(col("prefix_counts"), CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix, along with its source's target."""
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(doc_sizes, size=col("size"), **MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = tokenize_and_chunk(
        read_documents(spark, data_dir), capacity=CONTEXT_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        CONTEXT_TOKENS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, from a model trained without the held-out labels."""
    held_out = is_held_out(*QUALITY_HOLD_OUT)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)
    return _select_predictions(
        model.score(read_documents(spark, data_dir)), held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return _select_predictions(
        model.score(docs), is_held_out(*TOXICITY_HOLD_OUT), TOXICITY_THRESHOLD
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, co-locating identical texts and balancing shards by byte size."""
    checksum = crc32(null_to_empty(col("text")).cast("binary")).alias("text_crc32")
    doc_loads = with_load_columns(read_documents(spark, data_dir)).select(
        "doc_id", "group_key", "size", "n_tokens", checksum
    )
    return assign_shards(doc_loads, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: counts and a digest of the strong rules' full matches, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    strong_kinds = [rule.kind for rule in STRONG_RULES]
    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k neighbours by inner product for every 50th embedding, searching all other embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return build_index(vectors, N_NEIGHBOURS).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), N_NEIGHBOURS
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, excluding the held-out labels."""
    return fit_toxicity_model(docs, labels.filter(~is_held_out(*TOXICITY_HOLD_OUT)))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    n_passages = size("passages").alias("n_passages")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, n_passages
    )
