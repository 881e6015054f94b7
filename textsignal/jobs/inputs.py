"""Shared input loading and validation for jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textsignal.functions.cleaning import clean_text
from textsignal.jobs.intake import read_by_position
from textsignal.operators.json_records import (
    CORPUS_POSITIONS,
    TEST_CORPUS_POSITIONS,
    FieldPositions,
)
from textsignal.operators.validation import find_rejected_rows, filter_valid_rows
from textsignal.sources.folders import write_table
from textsignal.sources.json_lines import read_json_table, require_fields
from textsignal.sources.tables import spread

_DEFAULT_POSITIONS = {
    "labeled_tweets": CORPUS_POSITIONS,
    "clustered_tweets": TEST_CORPUS_POSITIONS,
}


@dataclass(frozen=True)
class ByPosition:
    """A JSON Lines corpus with unknown field names; see ``read_by_position``.

    Fields are sorted by name. Unless overridden by ``positions``, the labels come first, followed by the text.
    """

    path: str
    positions: FieldPositions | None = None


# A DataFrame, the path of a JSON Lines file or directory with the table's schema, or a path read by position.
Source = DataFrame | str | ByPosition


def load_valid_rows(
    spark: SparkSession,
    source: Source,
    table_name: str,
    label_cols: Sequence[str] = (),
    rejects: str | None = None,
    check_range: bool = True,
) -> DataFrame:
    """Return ``tweet_id``, the label columns and ``tweets`` for the rows that pass validation.

    ``table_name`` identifies the schema of ``source``; ids are optional. If ``rejects`` is set, invalid
    rows are written with their rejection reasons to a new table at ``<rejects>/<table_name>``, and lines
    rejected by a positional read go to ``<rejects>/<table_name>_lines``. Raises if the source is a path
    and none of its rows has the required fields.
    """
    required_cols = [*label_cols, "tweets"]
    if isinstance(source, ByPosition):
        positions = source.positions or _DEFAULT_POSITIONS[table_name]
        quarantine_path = rejects and f"{rejects}/{table_name}_lines"
        source = read_by_position(
            spark,
            source.path,
            {name: positions[name] for name in required_cols},
            quarantine_path,
        )
    elif isinstance(source, str):
        records_df = read_json_table(spark, source, table_name)
        require_fields(records_df, required_cols, source)
        source = spread(records_df)
    if "tweet_id" not in source.columns:
        source = source.withColumn("tweet_id", lit(None).cast("bigint"))
    if rejects is not None:
        write_table(
            find_rejected_rows(source, label_cols, check_range),
            f"{rejects}/{table_name}",
        )
    return filter_valid_rows(source, label_cols, check_range).select(
        "tweet_id", *label_cols, "tweets"
    )


def load_cleaned_tweets(
    spark: SparkSession, tweets: Source, rejects: str | None = None
) -> DataFrame:
    """Return ``tweet_id`` and the cleaned ``tweets`` column for raw tweets that have text."""
    valid_df = load_valid_rows(spark, tweets, "raw_tweets", rejects=rejects)
    return valid_df.withColumn("tweets", clean_text(col("tweets")))


def load_labelled_corpus(
    spark: SparkSession,
    corpus: Source,
    label_col: str = "label_a",
    rejects: str | None = None,
) -> DataFrame:
    """Return the corpus rows with text and a valid class in ``label_col``, which is renamed to ``label``."""
    valid_df = load_valid_rows(spark, corpus, "labeled_tweets", [label_col], rejects)
    return valid_df.withColumnRenamed(label_col, "label")
