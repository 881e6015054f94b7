"""Small test tables of edge-case rows. All posts, accounts and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from textsignal.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

START = datetime(2024, 3, 4, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "a",
    "Ok",
    "123 !!!",
    " lead  twice trail  ",
    "tab\there\nnew\x0bline\rend",
    "\x01 control \x02:) \x00",
    "RT @Kelo: Café #Fun... :)",
    "rt rt rt go a.rt.b ért rté",
    "see https://x.example/@bob#frag and awww.so",
    "#a#b #@x #!! #Fun, #fun",
    "So GOOD:)see #Fun :-(",
    ":( :( xD xd <3 ;-) :,( EMO_POS",
    "İSTANBUL ΟΔΟΣ Σ K 日本語 😢",
    "us$5 $5 v2.0 a_b _x good.",
    'quote " backslash \\    ',
    "long words again " * 700,
]

TWEET_LINES = [
    '{"id": 1700004000061735104, "tweets": "RT @Kelo: Caf\\u00e9 :)"}',
    "",
    " \t",
    '  {"tweets": "", "id": "17", "user": {"tweets": 5}}  ',
    '{"id": 2.5, "tweets": 2024, "Reach": 1}',
    '{"id": 9223372036854775808, "tweets": true, "Reach": 1.5}',
    '{"id": 3, "tweets": null, "media": []}',
    '{"id": 4, "Tweets": "wrong case", "media": "x"}',
    "{}",
    '{"id": 5, "tweets": "cut',
    '{"tweets": "a"} trailing',
    '{"tweets": "a",}',
    "{'tweets': 'a'}",
    '[{"tweets": "a"}]',
    "null",
]

CORPUS_LINES = [
    '{"tweets": "good day", "label_b": 2, "label_a": 0}',
    '{"label_a": 1, "label_b": 1, "tweets": "", "verified": true}',
    '{"label_a": 3, "label_b": 1, "tweets": "bad label"}',
    '{"label_a": "1", "label_b": 1, "tweets": "quoted"}',
    '{"label_a": 1.0, "label_b": 7, "tweets": "fraction"}',
    '{"label_a": 1, "label_b": 1, "tweets": 5}',
    '{"label_a": null, "label_b": "x", "tweets": "null"}',
    '{"label_a": 1, "tweets": "absent"}',
    '{"A_cut": 1, "label_a"',
    "",
]


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the given table's schema."""
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows for every table, covering nulls, invalid labels, ties, duplicate keys and duplicate rows."""
    choice = random.Random(7).choice
    labels = [0, 0, 1, 1, 2, 2, None, -1, 3]
    authors = [None, 1, 1, 2, 3]
    topics = [None, "", "x", "X", " x"]
    hours = [-0.5, 0, 0.5, 1, 2, 23.99, 24, 50]
    creation_times = [
        None,
        datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
        *map(at, hours),
    ]
    raw = [
        (
            choice(range(25)),
            choice(authors),
            choice(topics),
            choice(creation_times),
            at(choice(hours)),
            text,
        )
        for text in EDGE_CASE_TEXTS * 3
    ]
    corpus = [
        (choice(range(40)), choice(labels), choice(labels), text)
        for text in EDGE_CASE_TEXTS * 3
    ]
    clustered = [
        (choice(range(9)), choice(labels), text)
        for text in [*EDGE_CASE_TEXTS, "never seen", "a unseen"]
    ]
    run_ids = [-70, 1, 2, 63, 64, 2**40]
    scored = [
        (
            choice(range(30)),
            choice(run_ids),
            choice(labels),
            choice(labels),
            at(choice(hours)),
        )
        for _ in range(400)
    ]
    small_run_rows = [
        (1, 7, 1, 1, at(0)),
        (1, 8, 0, 2, at(0)),
        (2, 8, 0, 1, at(0)),
        (1, 9, None, 0, at(0)),
    ]
    return {
        "raw_tweets": raw + raw[8:12] * 3,
        "labeled_tweets": corpus + corpus[8:12] * 3,
        "clustered_tweets": clustered * 2,
        "scored_tweets": scored + scored[:20] + small_run_rows,
        "tweet_lines": _enumerate_lines(
            {"a.json": TWEET_LINES, "b c+%.json": TWEET_LINES[::-1], "d.json": ["17"]}
        ),
        "corpus_lines": _enumerate_lines(
            {
                "a.json": CORPUS_LINES,
                "shifted.json": [*CORPUS_LINES, '{"Batch": null}'],
                "short.json": ['{"a": 1, "b": 1}'],
                "broken.json": ["upstream timed out"],
            }
        ),
        "cluster_centres": [
            (name, cluster_no, bucket_no, choice([1, 2, 3]) / 32)
            for name in ("trigram", "word")
            for cluster_no in (0, 2)
            for bucket_no in range(cluster_no // 2, 2000, 14)
        ],
        "class_weights": [
            (name, class_no, bucket_no, choice([-2, -0.5, 0.25, 1, 3]))
            for name in ("label_a", "label_b")
            for class_no in range(3)
            for bucket_no in range(class_no, 10_000, 2)
        ],
    }


def _enumerate_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
