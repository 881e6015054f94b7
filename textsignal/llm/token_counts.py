"""Exact token counts for every prefix of a text, and truncation to a token budget.

The counts are computed in one pass by the dynamic programming algorithm in ``byte_bpe``. Once they are
stored with the documents, truncation and budget queries are array lookups that need no tokenizer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from textsignal.llm.byte_bpe import load_vocabulary
from textsignal.llm.texts import Texts, as_lists, map_text_batches, null_to_empty


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``prefix_counts`` and ``n_tokens`` to every document, without a shuffle.

    Element ``i`` (1-based) of ``prefix_counts`` is the token count of the first ``i`` code points encoded
    on their own. Counts are not monotonic: completing a word can reduce the count. BOS and EOS tokens
    are not counted, and a special token string inside a text counts as one token.

    Null and empty texts have an empty array and zero tokens. Texts are never truncated, duplicate rows are
    each counted, and empty input returns an empty DataFrame. Existing columns with these names are overwritten.
    """
    vocabulary = load_vocabulary(vocabulary_path)

    def compute_prefix_counts(texts: Texts):
        counts, offsets = vocabulary.prefix_counts(texts)
        return as_lists(offsets, counts)

    docs_with_counts = docs.withColumn(
        "prefix_counts",
        map_text_batches(col("text"), compute_prefix_counts, "array<int>"),
    )
    counts = col("prefix_counts")
    return docs_with_counts.withColumn(
        "n_tokens", count_prefix_tokens(counts, size(counts))
    )


def count_prefix_tokens(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    prefix_length = least(lit(n_chars), size(prefix_counts)).cast("int")
    return coalesce(get(prefix_counts, prefix_length - 1), lit(0)).cast("long")


def max_prefix_length(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix that has at most ``budget`` tokens."""
    n_chars = size(prefix_counts)
    lengths_within_budget = transform(
        prefix_counts, lambda count, index: when(count <= budget, index + 1)
    )
    full_text_fits = count_prefix_tokens(prefix_counts, n_chars) <= budget
    return (
        when(full_text_fits, n_chars)
        .otherwise(coalesce(array_max(lengths_within_budget), lit(0)))
        .cast("long")
    )


def truncate_to_budget(
    text: Column, prefix_counts: Column, budget: Column | int
) -> Column:
    """Truncate a text to its longest prefix that has at most ``budget`` tokens."""
    return left(null_to_empty(text), max_prefix_length(prefix_counts, budget))
