"""Tests for token ids and prefix token counts against the reference tokenizer library."""

import os
import sys
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tests.llm.corpora import (
    assert_preserves_other_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from textsignal.llm import queries
from textsignal.llm.byte_bpe import load_vocabulary
from textsignal.llm.tables import read_table
from textsignal.llm.texts import BATCH_BYTES, Texts
from textsignal.llm.token_counts import (
    count_tokens,
    count_prefix_tokens,
    truncate_to_budget,
)

TEXT_FRAGMENTS = (
    *(
        "a",
        "aa",
        "the",
        "ing",
        "l",
        "r",
        "e",
        "ve",
        "é",
        "日本",
        "😀",
        "1",
        "23",
        ".",
        "!",
        "-",
        "\0",
    ),
    *(" ", "  ", "\n", "\n\n", "\r\n", "\t", "\x1c", "\x85", " ", "　"),
    *("'", "'s", "'ll", "'re", "<|endoftext|>", "<|", "|>"),
)
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=20
)


def apply_per_text(method, texts):
    values, offsets = method(Texts.from_arrow(pa.array(texts, pa.string())))
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def prefixes(text):
    return [text[:end] for end in range(1, len(text) + 1)]


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=8), st.sampled_from(["", generate_text(0, 90)]))
def test_token_ids_and_prefix_counts_match_library(library_ids, texts, filler_text):
    # Many distinct words trigger the encoder's vectorised path; with few, it uses the scalar loop.
    batch = [*texts, filler_text]
    assert apply_per_text(load_vocabulary().encode, batch) == library_ids(batch)
    for text, counts in zip(
        texts, apply_per_text(load_vocabulary().prefix_counts, batch)
    ):
        assert counts == [len(ids) for ids in library_ids(prefixes(text))]


def test_tokenization_matches_library_across_unicode_planes(library_ids):
    characters = [
        chr(code_point)
        for code_point in (*range(0x3100), *range(0xE000, sys.maxunicode, 53))
    ]
    texts = [f"a{character}'s 1{character}  {character}." for character in characters]
    assert apply_per_text(load_vocabulary().encode, texts) == library_ids(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_edge_case_rows_without_truncation(spark, library_ids):
    rows = [
        *make_edge_case_documents(),
        (9, "long " * (BATCH_BYTES // 4)),
        (10, "after the long one"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows, partitions=1))
    )
    ids_per_doc = library_ids([text for _, text in rows])
    expected = [
        (doc_id, len(text or ""), len(ids))
        for (doc_id, text), ids in zip(rows, ids_per_doc)
    ]
    assert Counter(
        counts_df.select("doc_id", size("prefix_counts"), "n_tokens").collect()
    ) == Counter(expected)
    assert_preserves_other_columns(counts_df, {"prefix_counts", "n_tokens"})
    assert count_tokens(create_documents_df(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_ids):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT cast(x'61FF62' AS string) AS text")
    assert count_tokens(malformed_df).select("n_tokens").first()[0] == len(
        library_ids(["a�b"])[0]
    )


@pytest.mark.parametrize("budget", [0, 1, 3, 1000])
def test_truncation_and_prefix_lookup_match_library(spark, library_ids, budget):
    texts = ["international understanding", "we'll  go\n\nnow", "😀😀😀", "", None]
    counts_df = count_tokens(create_documents_df(spark, list(enumerate(texts))))
    counts = col("prefix_counts")
    result_columns = truncate_to_budget(
        col("text"), counts, budget
    ), count_prefix_tokens(counts, budget)
    for text, truncated, n_tokens in counts_df.select(
        "text", *result_columns
    ).collect():
        candidates = ["", *prefixes(text or "")]
        assert (
            truncated
            == [
                prefix
                for prefix, ids in zip(candidates, library_ids(candidates))
                if len(ids) <= budget
            ][-1]
        )
        assert n_tokens == len(library_ids([(text or "")[:budget]])[0])


def test_query_counts_tokens_in_documents_table(spark, small_tables, library_ids):
    docs = read_table(spark, small_tables, "documents").collect()
    expected = [
        (doc.doc_id, len(doc.text.encode()), len(ids), len(ids) > 1024)
        for doc, ids in zip(docs, library_ids([doc.text for doc in docs]))
    ]
    assert sorted(
        row[:4] for row in queries.token_counts(spark, small_tables).collect()
    ) == sorted(expected)
