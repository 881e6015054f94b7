"""Tests for one-permutation MinHash fingerprints, checked against exact Jaccard similarity."""

import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    assert_preserves_other_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from textsignal.llm.minhash import MinHash, as_hex, shingle_hashes
from textsignal.operators.execution import create_small_dataframe


def shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def jaccard(*texts):
    left, right = map(shingles, texts)
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(256, 1), MinHash(64, 16)], ids=str
)
@pytest.mark.parametrize("n_words", [3, 12, 500])
def test_jaccard_estimate_is_unbiased(spark, minhash, n_words):
    # For short texts, nearly all bins are empty and get filled by densification.
    pairs = []
    for i in range(110):
        words = generate_text(i, n_words).split()
        n_shared = n_words * (i % 11) // 10
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[:n_shared]
                    + generate_text(i + 500, n_words - n_shared).split()
                ),
            )
        )
    fingerprints = [minhash.fingerprint(col(name)) for name in ("one", "other")]
    rows = (
        create_small_dataframe(spark, pairs, "one string, other string")
        .select("*", minhash.likeness(*fingerprints))
        .collect()
    )
    errors = [estimate - jaccard(left, right) for left, right, estimate in rows]
    assert abs(statistics.mean(errors)) < 0.03 and max(map(abs, errors)) < 0.22
    assert all(estimate == 1 for left, right, estimate in rows if left == right)


def test_non_empty_bin_stores_low_bits_of_min_hash(spark):
    text = lit(generate_text(0, 200))
    hashes, hex_digits = (
        spark.range(1)
        .select(shingle_hashes(text), as_hex(MinHash().fingerprint(text)))
        .first()
    )
    min_hash_by_bin = {
        (value + 2**63) >> 57: value for value in sorted(hashes, reverse=True)
    }
    assert len(hashes) == 196 and len(hex_digits) == 128 and len(min_hash_by_bin) < 128
    assert all(
        int(hex_digits[bin_index], 16) == value & 15
        for bin_index, value in min_hash_by_bin.items()
    )


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    fingerprinted_df = MinHash().with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_documents()))
    )
    rows = fingerprinted_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_documents())
    pairs = {((row.text or "").strip(), tuple(row.fingerprint)) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert_preserves_other_columns(fingerprinted_df, {"fingerprint"})
    assert (
        "Python" not in fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert MinHash().with_fingerprints(create_documents_df(spark, [])).collect() == []


def test_similarity_to_null_fingerprint_is_null(spark):
    minhash = MinHash()
    null_fingerprint = lit(None).cast("array<bigint>")
    assert (
        spark.range(1)
        .select(minhash.likeness(minhash.fingerprint(lit("a")), null_fingerprint))
        .first()[0]
        is None
    )


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        MinHash(n_bins=100)
