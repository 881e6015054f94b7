"""Near-duplicate detection with SimHash, using an inverted index over fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. The index keys
fingerprints by (position, byte), and a self-join counts the posting lists that each pair shares. Pairs
that reach the minimum overlap become candidates and are verified by exact Hamming distance.

In a single global index, each posting list would hold 1/256 of the corpus. The index is therefore
partitioned by an anchor: a combination of ``4 - d`` of the four two-byte blocks. Near-duplicates must match
on at least one anchor. A large near-duplicate cluster can still produce an oversized posting list. Its
members are then connected exactly through intermediate bit patterns (midpoints), without enumerating pairs.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    flatten,
    format_string,
    inline,
    lit,
    shiftleft,
    struct,
    transform,
    when,
)

from textsignal.llm.components import find_component_roots
from textsignal.llm.texts import Texts, map_text_batches, text_key
from textsignal.operators.frames import (
    left_join_lookup,
    unique_column_name,
    materialize_narrow,
)
from textsignal.sources.folders import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# For longer posting lists, the self-join would produce more rows per member than the midpoint fallback.
MAX_SELF_JOIN_POSTINGS = 8

N_BITS, N_POSITIONS, N_BLOCKS = 64, 8, 4
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and shingles are not deduplicated. A text
    with fewer than ``shingle_words`` words forms one shingle. A null text or one with no words hashes to zero.
    """

    def compute_fingerprints(texts: Texts) -> pa.Array:
        bits = [
            _majority_bits(_shingle_hashes(text, shingle_words))
            for text in texts.to_arrow().to_pylist()
        ]
        return pa.array(np.packbits(bits, axis=None, bitorder="little").view("<i8"))

    return map_text_batches(text, compute_fingerprints, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance`` (0 to 3), and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have fingerprint
    zero and are matched like any other. Rows with a null id are matched too; a component with only null ids
    has a null ``component_id``. Texts are hashed in full, duplicate rows are preserved, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    fingerprints = docs.select(
        "doc_id", simhash(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    component_ids = _min_per_component(fingerprints, col("doc_id"), max_distance)
    return left_join_lookup(
        fingerprints,
        col("fingerprint"),
        component_ids.withColumnRenamed("least", "component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a digest of the
    text and then by the other columns.
    """
    digest = text_key(
        format_string(
            "%s %s", col("doc_id").cast("string"), F.hex(text_key(col("text")))
        )
    )
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", digest.alias("digest")
    )
    fingerprints = docs.select(
        sort_key.alias("identity"),
        simhash(col("text"), shingle_words).alias("fingerprint"),
    )
    representatives = _min_per_component(
        materialize(fingerprints, "fingerprints"), col("identity"), max_distance
    )

    key_column = unique_column_name("identity", docs)
    rank_column = unique_column_name("copy_no", docs)
    # Spark applies this window limit in each task before the shuffle, so heavily duplicated rows cause no skew.
    row_number = F.row_number().over(
        Window.partitionBy(key_column).orderBy(rank_column)
    )
    keyed_docs = docs.select(
        "*",
        digest.alias(key_column),
        struct("*").dropFields("text").cast("string").alias(rank_column),
    )
    deduplicated = keyed_docs.withColumn(rank_column, row_number).filter(
        col(rank_column) == 1
    )
    representative_keys = representatives.select(
        col("least.digest").alias(key_column)
    ).distinct()
    return deduplicated.join(representative_keys, key_column).drop(
        key_column, rank_column
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_self_join_postings: int = MAX_SELF_JOIN_POSTINGS,
) -> DataFrame:
    """Return edges that connect, directly or transitively, all distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance < N_BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {N_BLOCKS - 1}")
    if max_distance == 0:
        return fingerprints.select(
            "fingerprint", col("fingerprint").alias("other")
        ).filter(lit(False))

    postings = _build_postings(fingerprints, max_distance)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    list_stats = postings.groupBy("anchor", "position", "bytes").agg(
        count("*").alias("length"), varying_bits.alias("varying")
    )
    shared_lists = materialize_narrow(list_stats.filter("length > 1"), "lists")
    shared_postings = materialize_narrow(
        postings.join(shared_lists, ["anchor", "position", "bytes"]), "postings"
    )

    # No pair is missed: it either shares an oversized list, or its overlap count over the other lists is complete.
    is_oversized = col("length") > max_self_join_postings
    self_join_edges = _count_filtered_pairs(
        shared_postings.filter(~is_oversized), max_distance
    )
    return self_join_edges.union(
        _midpoint_edges(shared_postings.filter(is_oversized), max_distance)
    )


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return ``(fingerprint, least)``, where ``least`` is the minimum ``value`` in the connected component."""
    spark = fingerprints.sparkSession
    path = new_scratch_path(spark, "components")
    with scratch_scope(spark):
        distinct_fingerprints = materialize_narrow(
            fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least")),
            "distinct",
        )
        roots = find_component_roots(
            find_fingerprint_edges(
                distinct_fingerprints.select("fingerprint"), max_distance
            )
        )
        members = left_join_lookup(
            distinct_fingerprints, col("fingerprint"), roots
        ).withColumn("root", coalesce("root", "fingerprint"))
        min_by_root = materialize_narrow(
            members.groupBy("root").agg(F.min("least").alias("least")), "least"
        )
        return write_table(
            left_join_lookup(members, col("root"), min_by_root).select(
                "fingerprint", "least"
            ),
            path,
        )


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit one posting per fingerprint, anchor and byte position outside that anchor."""
    mask_structs = []
    for anchor, blocks in enumerate(
        itertools.combinations(range(N_BLOCKS), N_BLOCKS - max_distance)
    ):
        is_anchor_byte = np.isin(
            np.arange(N_POSITIONS) * N_BLOCKS // N_POSITIONS, blocks
        )
        for position in np.flatnonzero(~is_anchor_byte).tolist():
            mask = (
                np.where(is_anchor_byte | (np.arange(N_POSITIONS) == position), 0xFF, 0)
                .astype(np.uint8)
                .view("<i8")
            )
            mask_structs.append(
                struct(lit(anchor), lit(position), lit(mask.item()).cast("long"))
            )
    exploded = fingerprints.select(
        "fingerprint", inline(array(*mask_structs)).alias("anchor", "position", "mask")
    )
    return exploded.withColumn(
        "bytes", col("fingerprint").bitwiseAND(col("mask"))
    ).drop("mask")


def _count_filtered_pairs(postings: DataFrame, max_distance: int) -> DataFrame:
    join_keys = ["anchor", "position", "bytes"]
    other_postings = postings.select(*join_keys, col("fingerprint").alias("other"))
    pairs = postings.join(other_postings, join_keys).filter("fingerprint < other")
    anchor_bytes = (N_BLOCKS - max_distance) * N_POSITIONS // N_BLOCKS
    overlap_counts = pairs.groupBy("anchor", "fingerprint", "other").agg(
        (anchor_bytes + count("*")).alias("equal_bytes")
    )
    candidates = overlap_counts.filter(col("equal_bytes") >= N_POSITIONS - max_distance)
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    return candidates.filter(hamming_distance <= max_distance).select(
        "fingerprint", "other"
    )


def _midpoint_edges(postings: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints that share a midpoint, a bit pattern each reaches within its half of the distance.

    Every fingerprint that reaches a midpoint gets an edge to the smallest fingerprint within
    ``max_distance // 2`` of that midpoint. Only bits that vary within a fingerprint's posting lists are
    flipped, since the other members of those lists match it on all remaining bits.
    """
    hub_radius = max_distance // 2
    members = postings.groupBy("fingerprint").agg(bit_or("varying").alias("varying"))
    bit_masks = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(N_BITS)))
    flip_masks = array_append(
        F.filter(bit_masks, lambda bit: bit.bitwiseAND(col("varying")) != 0), 0
    )

    def expand_by_one_bit(patterns: Column, _: int) -> Column:
        flipped = transform(
            patterns,
            lambda pattern: transform(flip_masks, lambda bit: pattern.bitwiseXOR(bit)),
        )
        return array_distinct(flatten(flipped))

    patterns = functools.reduce(
        expand_by_one_bit, range(max_distance - hub_radius), array("fingerprint")
    )
    midpoints = members.select("fingerprint", explode(patterns).alias("midpoint"))
    is_hub_candidate = (
        bit_count(col("fingerprint").bitwiseXOR(col("midpoint"))) <= hub_radius
    )
    hub = F.min(when(is_hub_candidate, col("fingerprint"))).over(
        Window.partitionBy("midpoint")
    )
    return midpoints.select("fingerprint", hub.alias("other")).filter(
        "fingerprint != other"
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )


def _majority_bits(hashes: np.ndarray) -> np.ndarray:
    bytes_by_position = hashes.view(np.uint8).reshape(-1, N_POSITIONS).T
    bit_counts = (
        np.stack([np.bincount(column, minlength=256) for column in bytes_by_position])
        @ _BYTE_TO_BITS
    )
    return 2 * bit_counts > len(hashes)
