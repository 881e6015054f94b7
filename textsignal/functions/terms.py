"""Tokenization into terms (words or character n-grams), feature hashing and term counts.

These expressions evaluate their argument more than once. Pass a named column, not an expensive expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    pmod,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from textsignal.functions.lambdas import evaluate_once


def words(text: Column) -> Column:
    """Split text on single spaces into the tokens used as model input.

    Leading and inner empty tokens are kept; trailing ones are dropped. An empty string yields one
    empty token, and a string of only spaces yields none.
    """
    trimmed = rtrim(text)
    return when((trimmed == "") & (text != ""), array()).otherwise(split(trimmed, " "))


def non_empty_words(text: Column) -> Column:
    """Split text on spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")


def char_ngrams(text: Column, n: int = 3) -> Column:
    """Extract overlapping character n-grams, including spaces and without padding.

    Text shorter than ``n`` is returned as a single n-gram, and an empty string yields none. A single
    lookahead scan runs in linear time, whereas a ``substring`` per position rescans from the start.
    """
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{n}}}|\A.+))."), 1)


def hash_bucket(term: Column, width: int | Column) -> Column:
    """Hash a term to one of ``width`` buckets.

    Persisted models depend on this hash. ``pyspark.ml.feature.HashingTF`` mixes a term's trailing
    bytes differently and produces different buckets.
    """
    return pmod(F.hash(term), lit(width))


def hashed_counts(terms: Column, width: int) -> Column:
    """Count terms per bucket, returning a struct of sorted ``bucket_nos`` and raw term frequencies ``tfs``."""
    bucket_counts = value_counts(
        transform(terms, lambda term: hash_bucket(term, width))
    )
    return bucket_counts.cast("struct<bucket_nos: array<int>, tfs: array<int>>")


def value_counts(items: Column) -> Column:
    """Return a struct of an array's distinct ``items``, in ascending order, and their ``counts``."""
    return evaluate_once(sort_array(items), _run_lengths)


def _run_lengths(ordered: Column) -> Column:
    run_ends = array_compact(
        transform(
            ordered,
            lambda value, i: when(~value.eqNullSafe(get(ordered, i + 1)), i + 1),
        )
    )
    return struct(
        array_distinct(ordered).alias("items"),
        evaluate_once(run_ends, _adjacent_differences).alias("counts"),
    )


def _adjacent_differences(ends: Column) -> Column:
    return transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))
