"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textsignal.llm.tables import SCHEMAS
from textsignal.operators.execution import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "or", "ni", "bu", "pel", "do")
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row_no",
    "ROW_NO_",
    "link",
    "box",
    "row",
    "identity",
    "copy_no",
    "fingerprint",
    "Score",
    "passages",
    "size",
    "copies",
    "target",
    "shard",
    "slot",
    "spans",
    "text_key",
    "n_tokens",
    "prefix_counts",
    "label",
    "weight",
    "count",
    "rank",
    "rank_no",
    "item",
    "offset",
    "dotted.name",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, duplicate rows and IDs, extreme IDs and very long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two words ÉTÉ"),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (6, generate_text(7, 40)),
        (None, generate_text(8, 30)),
        (None, generate_text(8, 30)),
        (None, None),
        (-(2**63), "日本語 😀 a\0b <|endoftext|> it's"),
        (2**63 - 1, generate_text(6, 40)),
        (7, generate_text(9, 30_000)),
        (8, "z" * 50_000),
    ]


def create_documents_df(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' output and intermediate columns."""
    return df.select(
        "*", *(lit("kept").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_other_columns(
    result: DataFrame, replaced_columns: set[str]
) -> None:
    """Assert that each conflicting column appears once and is unchanged, unless it is in ``replaced_columns``."""
    names = [name.lower() for name in result.columns]
    assert len(names) == len(set(names))
    row = result.first()
    assert all(
        row[name] == "kept"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced_columns
    )
    assert all(row[name] != "kept" for name in replaced_columns)


def write_corpus(folder, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet, leaving omitted tables empty. Requires an active Spark session."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
