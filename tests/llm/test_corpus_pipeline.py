"""Tests for the corpus pipeline, from documents to packed sequences, on a corpus with known cases."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from textsignal.llm import queries
from textsignal.llm.tables import read_table
from textsignal.sources.folders import write_table

# The toxic words and the password are fake test data.
CLEAN_DOCS = [(100 + i, generate_text(100 + i, 60)) for i in range(150)]
TOXIC_DOCS = [
    (
        300 + i,
        f"{generate_text(300 + i, 30)} grzzle snarfwit {generate_text(400 + i, 30)}",
    )
    for i in range(40)
]
DUPLICATE_DOCS = [
    (500 + i, CLEAN_DOCS[0][1].replace(" ", " " * (1 + i % 2))) for i in range(20)
]
DOC_WITH_SECRET = (600, f"{generate_text(600, 20)} password=not-a-real-password")
DOCUMENTS = [
    (doc_id, text, None, ["a", "b", None][i % 3], text and len(text) or None)
    for i, (doc_id, text) in enumerate(
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            DOC_WITH_SECRET,
            *make_edge_case_documents(),
        ]
    )
]
LABELS = [
    (doc_id, 1 - toxic, toxic)
    for toxic, rows in enumerate([CLEAN_DOCS, TOXIC_DOCS])
    for doc_id, _ in rows[:-5]
]


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, library_ids, scratch_purposes
):
    corpus_dir = write_corpus(tmp_path, documents=DOCUMENTS, labels=LABELS)
    docs = source_df = read_table(spark, corpus_dir, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = write_table(
            stage(spark, with_conflicting_columns(docs), corpus_dir),
            str(tmp_path / name),
        )
        results.append(docs.collect())
    non_toxic, deduplicated, redacted, mixed, packed = results

    assert Counter(map(tuple, non_toxic)) == Counter(
        row for row in DOCUMENTS if row[:2] not in TOXIC_DOCS
    )
    assert sorted(
        row.doc_id for row in deduplicated if 100 <= (row.doc_id or 0) <= 600
    ) == [*dict(CLEAN_DOCS), 600]
    (changed_row,) = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated)
    assert changed_row.text.endswith(
        "password=[REDACTED]"
    ) and changed_row.n_chars == len(changed_row.text)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2

    token_counts = Counter()
    for row, ids in zip(mixed, library_ids([row.text for row in mixed])):
        token_counts[row.doc_id] += len(ids) + 1
    for chunk in packed:
        token_counts[chunk.doc_id] -= len(chunk.token_ids) // 4
    assert set(token_counts.values()) == {0}

    scratch_before = Counter(scratch_purposes())
    assert Counter(
        row[:5] for row in corpus_pipeline.run(spark, corpus_dir).collect()
    ) == Counter(r[:5] for r in packed)
    assert Counter(scratch_purposes()) - scratch_before == Counter(["best_fit_packing"])


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, tmp_path, scratch_purposes, monkeypatch
):
    scratch_snapshots = []

    def stage(spark, docs, sf_dir):
        scratch_snapshots.append(scratch_purposes())
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, stage) for name in ("first", "second", "third")],
    )
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=CLEAN_DOCS)
    ).count() == len(CLEAN_DOCS)
    assert [*scratch_snapshots, scratch_purposes()] == [
        [],
        ["first"],
        ["second"],
        ["third"],
    ]


def test_interrupted_job_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(tmp_path, documents=CLEAN_DOCS)
    output = tmp_path / "output"
    started_stages = []

    def run_filters(**conditions):
        def make_filter_stage(name):
            def stage(spark, docs, sf_dir):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
        )
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_with_checkpoints(
                spark, corpus_dir, str(output)
            ).collect()
        )

    with pytest.raises(Exception, match="stopped here"):
        run_filters(
            even="doc_id % 2 = 0",
            low="assert_true(doc_id < 110, 'stopped here') IS NULL",
        )
    assert not (output / "low").exists()
    assert run_filters(even="doc_id % 2 = 0", low="doc_id < 110") == [
        100,
        102,
        104,
        106,
        108,
    ]
    assert run_filters(even="doc_id % 2 = 0", low="doc_id < 110", none="false") == []
    assert started_stages == ["even", "low", "low", "none"]


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 3, 1)],
)
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, tmp_path_factory, query, n_folds, fold
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold

    def collect_scores(**tables):
        return Counter(
            query(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
            ).collect()
        )

    flipped_labels = [
        (row[0], row[2], row[1]) if is_held_out(row[0]) else row for row in LABELS
    ]
    baseline = collect_scores(documents=DOCUMENTS, labels=LABELS)
    assert baseline == collect_scores(
        documents=[row[:2] for row in reversed(DOCUMENTS)], labels=flipped_labels
    )
    assert baseline.total() == len(DOCUMENTS) and all(
        row.held_out == is_held_out(row.doc_id) for row in baseline
    )
