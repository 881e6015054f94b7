"""Tests for secret span detection, checked against Python regexes and a brute-force pairwise comparison.

All credentials in this file are fake test data.
"""

import hashlib
import random
import re
from collections import Counter

import regex
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_preserves_other_columns,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)
from textsignal.llm import queries
from textsignal.llm.secret_scan import (
    RULES,
    SECRET,
    STRONG_RULES,
    redact_secrets,
    scan_secrets,
)

ACCESS_ID = "AKIA" + "MADEUP01" * 2
REFERENCE_STRONG_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
TEXT_FRAGMENTS = (
    *(
        "password",
        "Token",
        "API_KEY",
        "ſecret",
        "secret=",
        "user=",
        "login: ",
        "host=",
        "pwd=",
        "db://",
        "@",
    ),
    *("=", ":", " ", " ", '"', "\n", "\n\n", "\n \r\n", "😀", "é", "bob", "x" * 25),
    *("0123abcd", "0123456789abcdef", "AKIA", "ABCDEFG", ACCESS_ID, "Ab1/" * 10),
)


def generate_random_texts():
    rng = random.Random(9)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(1500)
    ]


def reference_strong_spans(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), rank, kind, match.end(group))
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_STRONG_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def reference_all_spans(text, max_gap):
    *rules, blank_line_rule = RULES
    paragraph_breaks = [
        match.start() for match in regex.finditer(blank_line_rule.pattern, text)
    ]
    candidates = sorted(
        (match.start(rule.group), rank, match.end(rule.group))
        for rank, rule in enumerate(rules)
        for match in regex.finditer(rule.pattern, text, regex.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )

    def is_linked(start, rank, end):
        same_paragraph = [
            span
            for span in candidates
            if sum(pos < span[0] for pos in paragraph_breaks)
            == sum(pos < start for pos in paragraph_breaks)
        ]
        role = RULES[rank].role
        if any(
            RULES[r].role == role and r < rank and s <= start and e >= end
            for s, r, e in same_paragraph
        ):
            return False
        complements = [
            (s, e)
            for s, r, e in same_paragraph
            if (RULES[r].role == SECRET) != (role == SECRET)
        ]
        return any(0 <= max(s - end, start - e) <= max_gap for s, e in complements)

    return [
        (RULES[r].kind, s, e)
        for s, r, e in candidates
        if r < len(STRONG_RULES) or is_linked(s, r, e)
    ]


def collect_findings(spark, texts):
    rows = (
        scan_secrets(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.spans] for row in rows
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "password=hunter2": [],
        "user=bob host=db.example": [],
        "user=bob\n\npassword=hunter2": [],
        "user=bob" + " " * 200 + "password=hunter2": [],
        "user=bob\npassword=hunter2": [("user", "bob"), ("password", "hunter2")],
        "pg://bob:pw1@db.test:5432/x": [
            ("url_user", "bob"),
            ("url_password", "pw1"),
            ("url_host", "db.test:5432"),
        ],
        "Ab1/" * 10: [],
        f"{ACCESS_ID} {'Ab1/' * 10}": [("access", ACCESS_ID), ("opaque", "Ab1/" * 10)],
        "user=bob token=abcdefghijkl": [("user", "bob"), ("assign", "abcdefghijkl")],
    }
    assert collect_findings(spark, cases) == list(cases.values())


def test_interval_join_matches_pairwise_reference(spark):
    rows = scan_secrets(
        create_documents_df(spark, list(enumerate(generate_random_texts()))), max_gap=20
    ).collect()
    assert all(
        list(map(tuple, row.spans)) == reference_all_spans(row.text, 20) for row in rows
    )
    assert {span.kind for row in rows for span in row.spans} >= {
        "assign",
        "access",
        "hex",
        "password",
        "user",
        "host",
    }


def test_redaction_replaces_merged_spans_and_preserves_other_text(spark):
    many_secrets_text = "é user=bob pwd=hunter2 " * 20_000
    docs = create_documents_df(
        spark, list(enumerate([*generate_random_texts(), many_secrets_text]))
    ).withColumn("n_chars", lit(-1))
    redacted = {
        row.doc_id: row
        for row in redact_secrets(
            docs, placeholder="§", length_column="n_chars"
        ).collect()
    }
    for row in scan_secrets(docs).collect():
        secret_positions = {
            pos for _, start, end in row.spans for pos in range(start, end)
        }
        expected = re.sub(
            "§+",
            "§",
            "".join(
                "§" if pos in secret_positions else char
                for pos, char in enumerate(row.text)
            ),
        )
        assert redacted[row.doc_id][1:] == (
            expected,
            len(expected) if secret_positions else -1,
        )
    assert redacted[1500].text == "é user=§ pwd=§ " * 20_000


def test_scans_and_redacts_edge_case_rows_independently(spark):
    rows = [
        *make_edge_case_documents(),
        (6, ACCESS_ID),
        (6, ACCESS_ID),
        (None, "0" * 100_000),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scanned_df = scan_secrets(docs)
    actual = Counter(
        (row.doc_id, *map(tuple, row.spans)) for row in scanned_df.collect()
    )
    assert actual == Counter(
        (doc_id, *reference_strong_spans(text)) for doc_id, text in rows
    )
    assert_preserves_other_columns(scanned_df, {"spans"})
    redacted_df = redact_secrets(docs)
    assert Counter(
        row[:2] for row in redacted_df.collect() if row.text != "[REDACTED]"
    ) == Counter(make_edge_case_documents())
    assert_preserves_other_columns(redacted_df, set())
    assert scan_secrets(create_documents_df(spark, [])).collect() == []


def test_query_counts_and_hashes_strong_spans(spark, tmp_path):
    texts = [None, "token=secret = abcdefghijklmn", *generate_random_texts()]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    rows = queries.secret_spans(spark, corpus_dir).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        spans = reference_strong_spans(text, whole_matches=True)
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(kind == span_kind for span_kind, _, _ in spans)
            for kind in REFERENCE_STRONG_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_STRONG_RULES
        ] == serialized


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, '😀 Token = "0123456789abcdef" user=bob')]
    )
    digest = hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()
    assert queries.secret_spans(spark, corpus_dir).collect() == [
        (1, 1, 0, 1, digest, "assign:2:27,hex:11:27,user:34:37")
    ]
