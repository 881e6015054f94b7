"""Strict validation of JSON Lines input with columns ``file_name``, ``line_no`` and ``line_text``.

Every line keeps its row and gets a ``status``, so nothing is dropped silently.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_entries,
    map_keys,
    row_number,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from textsignal.defaults import CLASSES
from textsignal.functions.json_fields import (
    parse_fields_python,
    parse_fields_native,
    cast_field_value,
)
from textsignal.operators.ranking import top_n_per_group

# Schema of a raw tweet.
TWEET_FIELDS = StructType(
    [StructField("id", LongType()), StructField("tweets", StringType())]
)
# Maps each column to its index among a corpus file's sorted field names. All except ``tweets`` are labels.
FieldPositions = Mapping[str, int]
CORPUS_POSITIONS = {"label_a": 0, "label_b": 1, "tweets": 2}
TEST_CORPUS_POSITIONS = {"label": 0, "tweets": 1}


def with_json_fields(
    lines: DataFrame, values_of: Collection[str] | None = None
) -> DataFrame:
    """Add ``fields``, which is null unless the line is a single JSON object. Only edge cases fall back to Python.

    If ``values_of`` is set, only those fields are guaranteed to have their values populated.
    """
    parsed = lines.withColumn(
        "fields", parse_fields_native(col("line_text"), values_of)
    )
    unparsed_text = when(isnull("fields"), col("line_text"))
    return parsed.withColumn(
        "fields", coalesce("fields", parse_fields_python(unparsed_text))
    )


def check_tweet_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (blank, malformed, no_text or accepted), ``tweet_id`` and ``tweets``.

    An ID that is not a 64-bit integer becomes null and does not cause the line to be rejected.
    """
    parsed = with_json_fields(lines, TWEET_FIELDS.names)
    values = {name: col("fields")[name] for name in TWEET_FIELDS.names}
    status = (
        _syntax_status().when(isnull(values["tweets"]), "no_text").otherwise("accepted")
    )
    return _with_status_and_fields(
        parsed, status, values, TWEET_FIELDS
    ).withColumnRenamed("id", "tweet_id")


def infer_corpus_layouts(
    lines: DataFrame, positions: FieldPositions = CORPUS_POSITIONS
) -> DataFrame:
    """Return each file's first field ``names`` in code point order, inferred from its well-formed lines."""
    names = with_json_fields(lines, values_of=()).select(
        "file_name", explode(map_keys("fields")).alias("name")
    )
    first_names = top_n_per_group(
        names.distinct(), ["file_name"], ["name"], limit=max(positions.values()) + 1
    )
    return first_names.groupBy("file_name").agg(
        sort_array(collect_list("name")).alias("names")
    )


def validate_corpus_lines(
    lines: DataFrame, layouts: DataFrame, positions: FieldPositions = CORPUS_POSITIONS
) -> DataFrame:
    """Add ``status`` and the columns in ``positions``, resolved using the output of ``infer_corpus_layouts``.

    The status is the first match among blank, malformed, missing, bad_type, bad_label and
    accepted.
    """
    parsed = with_json_fields(lines.join(layouts, "file_name", "left"))
    values = {
        name: col("fields")[get("names", position)]
        for name, position in positions.items()
    }
    labels = [value for name, value in values.items() if name != "tweets"]
    is_missing = [isnull(value) for value in values.values()]
    has_bad_type = [
        values["tweets"]["kind"] != "string",
        *(label["kind"] != "integer" for label in labels),
    ]
    is_valid_label = [
        label["text"].try_cast("bigint").isin(*CLASSES) for label in labels
    ]
    status = (
        _syntax_status()
        .when(reduce(or_, is_missing), "missing")
        .when(reduce(or_, has_bad_type), "bad_type")
        .when(reduce(and_, is_valid_label, lit(True)), "accepted")
        .otherwise("bad_label")
    )
    schema_fields = [
        StructField(name, StringType() if name == "tweets" else LongType())
        for name in positions
    ]
    return _with_status_and_fields(
        parsed, status, values, StructType(schema_fields)
    ).drop("names")


def select_accepted_records(validated: DataFrame) -> DataFrame:
    """Return the source location and parsed values of each accepted line."""
    return validated.filter(col("status") == "accepted").drop("status", "line_text")


def select_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected non-blank lines with their source location, text and ``reason``."""
    rejected = validated.filter(~col("status").isin("accepted", "blank"))
    sanitized_text = make_valid_utf8("line_text").alias("line_text")
    return rejected.select(
        "file_name", "line_no", sanitized_text, col("status").alias("reason")
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer each file's top-level fields, with their position in name order, type and line counts.

    Type inference ignores nulls. Integers mixed with other numbers widen to ``double``, and any other
    mix falls back to ``string``.
    """
    kind = col("value.kind")
    value_type = (
        when(isnotnull(cast_field_value(col("value"), LongType())), "bigint")
        .when(kind.isin("integer", "fraction"), "double")
        .otherwise(kind)
    )
    by_type = (
        with_json_fields(lines)
        .select("file_name", explode(map_entries("fields")).alias("field"))
        .select("file_name", col("field.key").alias("field_name"), "field.value")
        .groupBy("file_name", "field_name", value_type.alias("type"))
        .count()
    )
    by_field = by_type.groupBy("file_name", "field_name").agg(
        sort_array(collect_set("type")).alias("types"),
        F.sum("count").alias("n_present"),
        F.sum(when(isnotnull("type"), col("count")).otherwise(0)).alias("n_filled"),
    )
    field_type = (
        when(size("types") == 1, get("types", 0))
        .when(col("types") == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    field_pos = (
        row_number().over(Window.partitionBy("file_name").orderBy("field_name")) - 1
    )
    return by_field.select(
        "file_name",
        "field_name",
        field_pos.alias("field_pos"),
        field_type.alias("field_type"),
        "n_present",
        "n_filled",
    )


def is_blank() -> Column:
    """Return whether ``line_text`` is empty or contains only spaces and tabs."""
    return col("line_text").rlike(r"\A[ \t]*+\z")


def _syntax_status() -> Column:
    return when(isnull("fields"), when(is_blank(), "blank").otherwise("malformed"))


def _with_status_and_fields(
    parsed: DataFrame, status: Column, values: dict[str, Column], schema: StructType
) -> DataFrame:
    """Add ``status`` and the schema's fields. Accepted lines get a null ``line_text``; others get null fields."""
    is_accepted = col("status") == "accepted"
    output_cols = {
        field.name: when(
            is_accepted, cast_field_value(values[field.name], field.dataType)
        )
        for field in schema
    }
    output_cols["line_text"] = when(~is_accepted, col("line_text"))
    return parsed.withColumn("status", status).withColumns(output_cols).drop("fields")
