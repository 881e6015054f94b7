"""Vectorized character trigram counting for cleaned text, using Arrow buffers.

A text has about one trigram per character, and Spark allocates a string object for each. Cleaned text
is ASCII, so this module reads a trigram as three adjacent bytes of the batch's buffer. Results match
``terms.hashed_counts(terms.char_ngrams(text), width)``, which accepts any text, at a tenth of the cost.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import char, col, concat_ws, floor, when

from textsignal.functions.terms import hash_bucket
from textsignal.functions.vectors import CountMatrix, Vectors

# A trigram is encoded as a three-digit integer in this base, with the first character least significant.
# Each digit is the ASCII value plus one, reserving zero as padding for texts under three characters.
_BASE = 129
_NUM_CODES = _BASE**3


def trigram_vectors(cleaned: Column, width: int) -> Vectors:
    """Return hashed trigram count vectors for cleaned text."""
    bucket_lookup = _build_bucket_lookup(width)

    def read_batch(texts: pa.Array) -> CountMatrix:
        trigrams_per_text, codes = _extract_trigrams(texts)
        return CountMatrix.tally(trigrams_per_text, bucket_lookup.take(codes), width)

    return Vectors(cleaned, width, read_batch)


def count_trigram_codes(cleaned: pa.Array) -> CountMatrix:
    """Count a batch's trigrams without hashing, using each trigram's code as its bucket index."""
    return CountMatrix.tally(*_extract_trigrams(cleaned), _NUM_CODES)


def decode_trigram(code: Column) -> Column:
    """Decode an integer trigram code to its string."""
    digits = (floor(code / _BASE**position) % _BASE for position in range(3))
    return concat_ws("", *(when(digit > 0, char(digit - 1)) for digit in digits))


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of trigrams per text and a flat array of all trigram codes."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    chars = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    if chars.max(initial=0) > 127:
        raise ValueError("trigram counting takes cleaned text, which is ASCII")
    lengths = np.diff(offsets)
    ends = offsets[1:] - offsets[0]

    digits = [chars + 1]
    for _ in range(2):
        shifted = np.roll(digits[-1], -1)
        shifted[ends[lengths > 0] - 1] = 0
        digits.append(shifted)
    is_trigram_start = digits[2] > 0
    is_trigram_start[(ends - lengths)[lengths > 0]] = True
    codes = sum(
        digit[is_trigram_start].astype(np.int32) * _BASE**position
        for position, digit in enumerate(digits)
    )
    return np.maximum(lengths - 2, lengths > 0), codes


@functools.cache
def _build_bucket_lookup(width: int) -> np.ndarray:
    """Precompute the bucket of every possible trigram in Spark. The table has a fixed size of about 2M entries."""
    codes_df = SparkSession.active().range(_NUM_CODES)
    buckets = (
        codes_df.select(hash_bucket(decode_trigram(col("id")), width))
        .toArrow()
        .column(0)
    )
    return buckets.to_numpy().astype(np.min_scalar_type(-width))
