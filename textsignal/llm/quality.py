"""A document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, and only the bag is labelled. Every passage is encoded, gated attention
learns which passages determine the label, and the weighted mean of the encodings is scored. The attention
weights also show which parts of a document drive its score.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from textsignal.defaults import SEED
from textsignal.llm import attention
from textsignal.llm.attention import Bags, ForwardPass
from textsignal.llm.labelled import sample_labelled_documents
from textsignal.llm.texts import (
    Texts,
    as_lists,
    map_text_batches,
    lengths_to_offsets,
    expand_ranges,
    find_true_runs,
)
from textsignal.operators.frames import expand_struct
from textsignal.sources.folders import scratch_scope
from textsignal.sources.tables import spread

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_BYTES = 24 << 20

WORD_BUCKETS = 128
LENGTH_BUCKETS = 16
# Word n-gram sizes used for the repetition features.
REPEAT_NGRAM_SIZES = (1, 2, 4)
N_FEATURES = 256 + WORD_BUCKETS + LENGTH_BUCKETS + 2 * len(REPEAT_NGRAM_SIZES) + 1
# Whole texts are encoded in groups of about this size so that the hash tables fit in the CPU cache.
GROUP_BYTES = 256 << 10

# An odd multiplier that spreads hash values over 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCORE_SCHEMA = "struct<score: double, passages: array<struct<start: bigint, end: bigint, attention: double>>>"


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with about 14,000 parameters."""

    weights: dict[str, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, and ``passages`` with their attention weights.

        The score depends only on the full text, so identical texts get the same score. Passages are code point
        ranges; a null or empty text has one empty passage. No shuffle is needed. Duplicate rows are each
        scored, empty input yields empty output, and existing columns with the same names are overwritten.
        """

        def score_batch(texts: Texts) -> pa.Array:
            bags, byte_offsets = encode_passages(texts)
            result = ForwardPass(self.weights, bags)
            char_offsets = np.searchsorted(texts.characters()[1], byte_offsets)
            doc_starts = bags.spread(char_offsets[bags.offsets[:-1]])
            columns = [
                char_offsets[:-1] - doc_starts,
                char_offsets[1:] - doc_starts,
                result.attention,
            ]
            passages = as_lists(
                bags.offsets,
                pa.StructArray.from_arrays(columns, ["start", "end", "attention"]),
            )
            return pa.StructArray.from_arrays(
                [result.scores.round(9), passages], ["score", "passages"]
            )

        return expand_struct(
            docs, map_text_batches(col("text"), score_batch, _SCORE_SCHEMA)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = SEED,
) -> QualityModel:
    """Train on the documents labelled 1 (good) or 0 in ``labels``, joined on ``doc_id``.

    Executors encode a sample of at most ``max_documents`` full texts and ``max_bytes`` bytes, and the network
    is fitted on the driver. Invalid labels are dropped (see ``sample_labelled_documents``). Unless both classes
    are present, the model predicts the smoothed label mean for every text, which is 0.5 if there are no labels.
    """

    def serialize_features(texts: Texts) -> pa.Array:
        bags, _ = encode_passages(texts)
        return Texts(
            bags.features.view(np.uint8).ravel(),
            bags.offsets * bags.features.strides[0],
        ).to_arrow()

    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_documents(docs, labels, label, max_documents)
        hash_order_window = Window.orderBy(xxhash64("doc_id"), "doc_id")
        sizes = sample.select("doc_id", octet_length("text").alias("n_bytes"))
        within_budget = sizes.withColumn(
            "n_bytes", F.sum("n_bytes").over(hash_order_window)
        ).where(col("n_bytes") <= max_bytes)
        features = map_text_batches(col("text"), serialize_features, "binary").alias(
            "features"
        )
        train_docs = spread(sample).join(
            broadcast(within_budget), "doc_id", "left_semi"
        )
        table = (
            train_docs.select("doc_id", "label", features).toArrow().sort_by("doc_id")
        )

    serialized = Texts.from_arrow(table["features"].combine_chunks())
    feature_matrix = serialized.data.view(np.float16).reshape(-1, N_FEATURES)
    bags = Bags(
        feature_matrix, serialized.offsets // (N_FEATURES * feature_matrix.itemsize)
    )
    return QualityModel(attention.fit(bags, table["label"].to_numpy(), seed))


def encode_passages(texts: Texts) -> tuple[Bags, np.ndarray]:
    """Split texts evenly into passages of at most ``PASSAGE_WORDS`` words; return their features and byte offsets.

    The features are the relative frequencies of byte values, hashed words and word lengths, the fractions of
    word n-grams repeated within the passage and within its document, and the passage length.
    """
    group_bounds = [
        0,
        *np.flatnonzero(np.diff(texts.offsets[:-1] // GROUP_BYTES)) + 1,
        len(texts),
    ]
    groups = [
        _encode_group(Texts.from_arrow(texts.to_arrow()[start:end]))
        for start, end in pairwise(group_bounds)
    ]
    features = np.vstack([bags.features for bags, _ in groups])
    n_passages = np.concatenate([np.diff(bags.offsets) for bags, _ in groups])
    n_bytes = np.concatenate([np.diff(byte_offsets) for _, byte_offsets in groups])
    return Bags(features, lengths_to_offsets(n_passages)), lengths_to_offsets(n_bytes)


def _encode_group(texts: Texts) -> tuple[Bags, np.ndarray]:
    data = texts.data
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), texts.offsets
    )
    n_words = np.diff(np.searchsorted(starts, texts.offsets))
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    bag_offsets = lengths_to_offsets(n_passages)
    total_passages = bag_offsets[-1]

    text_idx = np.repeat(np.arange(len(texts)), n_words)
    word_idx = expand_ranges(np.zeros_like(n_words), n_words)
    passage_idx = (
        bag_offsets[text_idx] + word_idx * n_passages[text_idx] // n_words[text_idx]
    )
    words_per_passage = np.bincount(passage_idx, minlength=total_passages)
    byte_offsets = np.append(starts, len(data))[lengths_to_offsets(words_per_passage)]
    byte_offsets[bag_offsets] = texts.offsets

    def sqrt_frequencies(
        passages: np.ndarray, values: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            passages * n_buckets + values, minlength=total_passages * n_buckets
        ).reshape(total_passages, n_buckets)
        return np.sqrt(
            counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
        ).astype(np.float16)

    word_hashes = _word_hashes(texts.cut(starts, ends))
    columns = [
        sqrt_frequencies(
            np.repeat(np.arange(total_passages), np.diff(byte_offsets)), data, 256
        ),
        sqrt_frequencies(
            passage_idx,
            (word_hashes >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS,
            WORD_BUCKETS,
        ),
        sqrt_frequencies(
            passage_idx, np.minimum(ends - starts, LENGTH_BUCKETS) - 1, LENGTH_BUCKETS
        ),
        np.sqrt(words_per_passage[:, None] / PASSAGE_WORDS),
    ]
    ngram_hashes = np.zeros_like(word_hashes)
    for ngram_size in range(1, max(REPEAT_NGRAM_SIZES) + 1):
        ngram_hashes = (
            np.roll(ngram_hashes, 1) * (word_idx > 0) * _HASH_MULTIPLIER + word_hashes
        )
        if ngram_size in REPEAT_NGRAM_SIZES:
            columns += [
                sqrt_frequencies(passage_idx, _is_repeat(ngram_hashes, scope), 2)[:, 1:]
                for scope in (passage_idx, text_idx)
            ]
    return Bags(np.hstack(columns, dtype=np.float16), bag_offsets), byte_offsets


def _word_hashes(words: Texts) -> np.ndarray:
    unique_words, inverse_idx = words.distinct()
    lengths = np.diff(unique_words.offsets)
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
    terms = powers[expand_ranges(np.zeros_like(lengths), lengths)] * unique_words.data
    return np.add.reduceat(terms, unique_words.offsets[:-1])[inverse_idx]


def _is_repeat(hashes: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that duplicate an earlier hash in the same scope."""
    return (
        pd.Series(hashes + scopes.astype(np.uint64), copy=False).duplicated().to_numpy()
    )
