"""Compact document fingerprints using one-permutation MinHash, built from native Spark expressions only.

Each shingle is hashed once. The high bits of a hash select its bin, and each bin keeps its minimum.
Empty bins are filled by optimal densification (Shrivastava, 2017): each one probes the bins in its own
random order and copies the first non-empty one. Only the low bits of each bin are stored (b-bit
MinHash), and the similarity estimate corrects for the resulting collisions (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from textsignal.functions.lambdas import evaluate_once
from textsignal.llm.texts import WORD_PATTERN, null_to_empty

SHINGLE_WORDS = 5
_SINGLE_PROBES = 8


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the sorted hashes of a text's lowercase word shingles. Short or empty texts yield one shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(lit(0), size(words) - shingle_words))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + i) for i in range(shingle_words))
            ),
        )

    return sort_array(
        evaluate_once(
            regexp_extract_all(lower(null_to_empty(text)), lit(WORD_PATTERN), 0),
            hash_shingles,
        )
    )


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. The default uses 64 bytes and estimates Jaccard similarity to within about 0.05."""

    n_bins: int = 128
    bits_per_bin: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.n_bins < 64
            or self.n_bins.bit_count() != 1
            or self.bits_per_bin not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "n_bins must be a power of two from 64, and bits_per_bin one up to 16"
            )

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column. Duplicate rows are kept, and empty input yields empty output."""
        return docs.withColumn("fingerprint", self.fingerprint(col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text, packed into an array of 64-bit integers.

        Texts with the same shingles have the same fingerprint, as do null, empty and whitespace-only texts.
        """
        minima = evaluate_once(shingle_hashes(text, self.shingle_words), self._minima)
        return evaluate_once(
            minima,
            lambda mins: evaluate_once(
                self._by_bin(mins), lambda bins: self._pack(bins, mins)
            ),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles from their fingerprints; null if either is null."""

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff = left_word.bitwiseXOR(right_word)
            for step in range(self.bits_per_bin.bit_length() - 1):
                diff = diff.bitwiseOR(shiftrightunsigned(diff, 1 << step))
            low_bit_mask = sum(1 << bit for bit in range(0, 64, self.bits_per_bin))
            return bit_count(
                diff if self.bits_per_bin == 1 else diff.bitwiseAND(low_bit_mask)
            )

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        # Bins of unrelated texts differ only with this probability, since their low bits can collide.
        mismatch_prob = 1 - 2.0**-self.bits_per_bin
        return evaluate_once(
            1 - n_mismatches / (self.n_bins * mismatch_prob),
            lambda sim: when(sim < 0, 0.0).otherwise(sim),
        )

    def _bin(self, hash_value: Column) -> Column:
        """Return the bin index of a hash. Bin indices follow the sort order of the hashes."""
        return (
            shiftright(hash_value, 65 - self.n_bins.bit_length()).cast("int")
            + self.n_bins // 2
        )

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each non-empty bin. The hashes are sorted, so it is the bin's first."""
        shift = 65 - self.n_bins.bit_length()
        return F.filter(
            hashes,
            lambda h, i: (i == 0)
            | (shiftright(h.bitwiseXOR(hashes[i - 1]), shift) != 0),
        )

    def _by_bin(self, minima: Column) -> Column:
        """Place each minimum at its bin index, padding the empty bins before it with nulls."""

        def pad_empty_bins(hash_value: Column, i: Column) -> Column:
            n_empty = self._bin(hash_value) - coalesce(
                self._bin(get(minima, i - 1)) + 1, lit(0)
            )
            return concat(
                array_repeat(lit(None).cast("long"), n_empty), array(hash_value)
            )

        return flatten(transform(minima, pad_empty_bins))

    def _pack(self, bins: Column, minima: Column) -> Column:
        def densify(bin_idx: Column) -> Column:
            bin_mask = self.n_bins - 1
            probes = [
                xxhash64(bin_idx, lit(-attempt))
                for attempt in range(1, _SINGLE_PROBES + 1)
            ]
            # Further probing would end at a uniformly random non-empty bin, so sample one directly.
            priorities = transform(minima, lambda h: xxhash64(bin_idx, self._bin(h)))
            fallback = evaluate_once(
                priorities,
                lambda keys: minima[array_position(keys, array_min(keys)) - 1],
            )
            return coalesce(
                *(
                    get(bins, probe.bitwiseAND(bin_mask).cast("int"))
                    for probe in probes
                ),
                fallback
            )

        def get_low_bits(bin_idx: Column) -> Column:
            # Rehash so that bins filled from the same source bin do not all collide together.
            value = coalesce(get(bins, bin_idx), xxhash64(densify(bin_idx), bin_idx))
            return value.bitwiseAND((1 << self.bits_per_bin) - 1)

        def append_bin(acc: Column, bin_idx: Column) -> Column:
            return shiftleft(acc, self.bits_per_bin).bitwiseOR(get_low_bits(bin_idx))

        def pack_word(first_bin: Column) -> Column:
            return aggregate(
                sequence(first_bin, first_bin + (bins_per_word - 1)),
                lit(0).cast("long"),
                append_bin,
            )

        bins_per_word = 64 // self.bits_per_bin
        return transform(lit(list(range(0, self.n_bins, bins_per_word))), pack_word)


def as_hex(fingerprint: Column) -> Column:
    """Format a packed fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
