"""Jobs that ingest JSON Lines files with strict validation and quarantine rejected lines with a reason.

Each ``ingest`` job reads a file or directory, writes accepted records to a new table at ``output_path`` and
all other non-blank lines to a new table at ``quarantine_path``. It returns the ``file_name``, ``line_no``
and ``status`` of every line, plus the parsed values of accepted lines.

Spark ignores files and directories whose names start with ``_`` or ``.``. Each is reported as one row with
status ``skipped_file`` and no line number. See ``add_file_names`` for ``join_parts``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textsignal.operators.json_records import (
    CORPUS_POSITIONS,
    FieldPositions,
    select_accepted_records,
    validate_corpus_lines,
    check_tweet_lines,
    infer_corpus_layouts,
    select_quarantined_lines,
)
from textsignal.sources.folders import materialize, require_paths_absent, write_table
from textsignal.sources.json_lines import read_lines, list_skipped_files


def ingest_tweets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    join_parts: bool = False,
) -> DataFrame:
    """Ingest raw tweets using their declared fields, ``id`` and ``tweets``."""
    require_paths_absent(spark, output_path, quarantine_path)
    return _write_output_and_quarantine(
        validate_tweet_files(spark, input_path, join_parts),
        output_path,
        quarantine_path,
    )


def ingest_corpus(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    join_parts: bool = False,
) -> DataFrame:
    """Ingest a corpus whose first three fields, sorted by name, are two labels and the text."""
    require_paths_absent(spark, output_path, quarantine_path)
    return _write_output_and_quarantine(
        validate_corpus_files(spark, input_path, join_parts=join_parts),
        output_path,
        quarantine_path,
    )


def read_by_position(
    spark: SparkSession,
    input_path: str,
    positions: FieldPositions,
    quarantine_path: str | None = None,
    join_parts: bool = False,
) -> DataFrame:
    """Return a corpus's accepted records, sorting each file's fields by name and selecting them by position.

    Rejected lines are written to a new table at ``quarantine_path``, if set. Raises if all lines are rejected.
    """
    validated_df = validate_corpus_files(spark, input_path, positions, join_parts)
    accepted_df = select_accepted_records(validated_df)
    rejected_df = select_quarantined_lines(validated_df)
    if quarantine_path is not None:
        rejected_df = write_table(rejected_df, quarantine_path)
    if accepted_df.isEmpty() and not rejected_df.isEmpty():
        raise ValueError(
            f"no line of {input_path} has usable fields at the positions {dict(positions)}"
        )
    return accepted_df


def validate_tweet_files(
    spark: SparkSession, input_path: str, join_parts: bool = False
) -> DataFrame:
    """Validate the lines of raw tweet files and assign line numbers."""
    return _union_skipped_files(
        read_lines(spark, input_path, check_tweet_lines, join_parts), input_path
    )


def validate_corpus_files(
    spark: SparkSession,
    input_path: str,
    positions: FieldPositions = CORPUS_POSITIONS,
    join_parts: bool = False,
) -> DataFrame:
    """Infer each corpus file's layout in one pass, then validate and number its lines in a second pass."""

    def validate_lines(lines_df: DataFrame) -> DataFrame:
        # Materialize the layouts so Spark knows their size and only broadcasts them if under the threshold.
        return validate_corpus_lines(
            lines_df,
            materialize(infer_corpus_layouts(lines_df, positions), "layouts"),
            positions,
        )

    return _union_skipped_files(
        read_lines(spark, input_path, validate_lines, join_parts), input_path
    )


def _union_skipped_files(validated_df: DataFrame, input_path: str) -> DataFrame:
    skipped_df = list_skipped_files(validated_df.sparkSession, input_path).withColumn(
        "status", lit("skipped_file")
    )
    return validated_df.unionByName(skipped_df, allowMissingColumns=True)


def _write_output_and_quarantine(
    validated_df: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    write_table(select_accepted_records(validated_df), output_path)
    write_table(select_quarantined_lines(validated_df), quarantine_path)
    return validated_df.drop("line_text")
