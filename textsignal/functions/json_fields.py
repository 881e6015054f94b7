"""Strict parsing of the top-level fields of a JSON line.

Spark's JSON parser ignores text after the first value, normalizes numbers and parses ``"17"`` and ``17``
to the same string. That is fine for trusted files, but ingestion must distinguish these cases. A regex fast
path validates and splits typical lines in the JVM, and Python's ``json`` module is the fallback for the rest.

Both parsers return a map from field name to value. Each value is a struct of ``kind`` (string, integer,
fraction, boolean, array or struct) and ``text`` (the decoded string, or the raw JSON for any other kind).
JSON null maps to a null value. For duplicate names, the last occurrence is kept.
"""

import json
import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    concat,
    from_json,
    is_valid_utf8,
    lit,
    ltrim,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from textsignal.functions.lambdas import evaluate_once

FIELDS_TYPE = MapType(
    StringType(),
    StructType([StructField("kind", StringType()), StructField("text", StringType())]),
)
_ARROW_FIELDS_TYPE = pa.map_(
    pa.string(), pa.struct([("kind", pa.string()), ("text", pa.string())])
)

# Lines that exceed these nesting or size limits are not eligible for the fast path.
FAST_PATH_MAX_DEPTH = 3
FAST_PATH_MAX_BYTES = 1 << 20

# The JSON grammar as non-backtracking Java regexes, excluding escapes of lone surrogates.
_SPACE = r"[ \t\r\n]*+"
# Java matches a character class faster when it lists its characters instead of using a range.
_UNESCAPED_CHARS = (
    r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(ord(" "))) + "]*+"
)
_ESCAPE = r'\\(?:["\\/bfnrt]|u(?i:(?!d[89a-f])[0-9a-f]{4}|d[89ab][0-9a-f]{2}\\(?-i:u)d[c-f][0-9a-f]{2}))'
_STRING = f'"{_UNESCAPED_CHARS}(?:{_ESCAPE}{_UNESCAPED_CHARS})*+"'
_SCALAR = rf"{_STRING}|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"

_SEPARATOR = re.compile(r"\s*[{:,]\s*")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]+|\\.)*"?|[\[\]{}]')
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class _IntegerLiteral(str):
    """The raw text of a JSON number with no fraction or exponent."""


class _FloatLiteral(str):
    """The raw text of a JSON number with a fraction or exponent."""


_KINDS = {
    str: "string",
    _IntegerLiteral: "integer",
    _FloatLiteral: "fraction",
    bool: "boolean",
    list: "array",
    dict: "struct",
}


def parse_fields_native(
    line: Column, selected_fields: Collection[str] | None = None
) -> Column:
    """Parse a line's fields using only built-in expressions. Returns null if the fast path does not apply.

    The line must be a single well-formed object whose field names are unique, contain no escapes and are directly
    followed by a colon. If ``selected_fields`` is set, other fields are validated and included with null values.
    """
    member_pattern = f'{_SPACE}"({_UNESCAPED_CHARS}": *+{_value_pattern(FAST_PATH_MAX_DEPTH)}){_SPACE}'
    # Matches are contiguous. The closing brace yields an empty capture, confirming that the whole line matched.
    pattern = rf"\G(?:(?:\A{_SPACE}\{{|(?!\A),){member_pattern}|(?!\A)\}}{_SPACE}\z)"

    def parse_value(name: Column, member: Column) -> Column:
        decoded = evaluate_once(
            ltrim(substr(member.cast("binary"), octet_length(name) + 3).cast("string")),
            _decode_value,
        )
        return (
            decoded
            if selected_fields is None
            else when(name.isin(*selected_fields), decoded)
        )

    def parse_members(members: Column) -> Column:
        def build_field_map(names: Column) -> Column:
            has_unique_names = size(array_distinct(names)) == size(names)
            values = transform(names, lambda name, i: parse_value(name, members[i]))
            return when(has_unique_names, map_from_arrays(names, values))

        names = transform(
            array_remove(members, ""), lambda member: substring_index(member, '"', 1)
        )
        return when(
            try_element_at(members, lit(-1)) == "",
            evaluate_once(names, build_field_map),
        )

    is_eligible = (octet_length(line) <= FAST_PATH_MAX_BYTES) & is_valid_utf8(line)
    return when(
        is_eligible,
        evaluate_once(regexp_extract_all(line, lit(pattern), 1), parse_members),
    )


def parse_fields_python(line: Column) -> Column:
    """Parse a line's fields, or return null unless it is exactly one JSON object. Null lines skip Python parsing."""

    @arrow_udf(FIELDS_TYPE)
    def decode_fields(lines: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=_IntegerLiteral,
            parse_float=_FloatLiteral,
            parse_constant=_reject_constant,
        )
        decoded = pa.array(
            [
                _parse_fields(decoder, raw_line)
                for raw_line in lines.drop_null().to_pylist()
            ],
            _ARROW_FIELDS_TYPE,
        )
        is_not_null = lines.is_valid().to_numpy(zero_copy_only=False)
        return decoded.take(pa.array(np.cumsum(is_not_null) - 1, mask=~is_not_null))

    return decode_fields(line.cast("binary"))


def cast_field_value(value: Column, data_type: DataType) -> Column:
    """Cast a field value to ``data_type``, returning null if it is incompatible.

    Integer types accept only unquoted integers. The string type accepts any value.
    """
    converted = value["text"].try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(value["kind"] == "integer", converted)
    return converted


def _value_pattern(depth: int) -> str:
    if depth == 0:
        return f"(?:{_SCALAR})"
    item_pattern = (
        rf"{_value_pattern(depth - 1)}{_SPACE}(?:,{_SPACE}(?![\]}}])|(?=[\]}}]))"
    )
    return rf"(?:{_SCALAR}|\[{_SPACE}(?:{item_pattern})*+\]|\{{{_SPACE}(?:{_STRING}{_SPACE}:{_SPACE}{item_pattern})*+\}})"


def _decode_value(written: Column) -> Column:
    def build_value(kind: str, text: Column = written) -> Column:
        return struct(lit(kind).alias("kind"), text.alias("text"))

    unescaped = from_json(concat(lit("["), written, lit("]")), "array<string>")[0]
    text = when(written.contains("\\"), unescaped).otherwise(replace(written, lit('"')))
    return (
        when(written.startswith('"'), build_value("string", text))
        .when(written.startswith("["), build_value("array"))
        .when(written.startswith("{"), build_value("struct"))
        .when(written.isin("true", "false"), build_value("boolean"))
        .when(
            written.contains(".") | written.contains("e") | written.contains("E"),
            build_value("fraction"),
        )
        .when(written != "null", build_value("integer"))
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_fields(decoder: json.JSONDecoder, raw_line: bytes) -> list | None:
    try:
        line = raw_line.decode()
        shallow_line = _validate_and_blank_nested(decoder, line)
        if not isinstance(decoder.decode(shallow_line), dict):
            return None
    except ValueError:
        return None
    end, fields = 0, {}
    while (separator := _SEPARATOR.match(shallow_line, end)) and shallow_line[
        separator.end()
    ] == '"':
        name, end = decoder.raw_decode(shallow_line, separator.end())
        start = _SEPARATOR.match(shallow_line, end).end()
        value, end = decoder.raw_decode(shallow_line, start)
        text = (
            _replace_lone_surrogates(value)
            if isinstance(value, str)
            else line[start:end]
        )
        fields[_replace_lone_surrogates(name)] = (
            None if value is None else (_KINDS[type(value)], text)
        )
    return list(fields.items())


def _validate_and_blank_nested(decoder: json.JSONDecoder, line: str) -> str:
    """Validate each nested array and object separately, and return the line with their contents replaced by spaces.

    This avoids deep recursion in the decoder, so any nesting depth is supported.
    """
    stack: list[tuple[int, list[str]]] = [(0, [])]
    cursor = 0
    for match in _STRING_OR_BRACKET.finditer(line):
        if match[0] in ("[", "{"):
            stack[-1][1].append(line[cursor : match.start()])
            stack.append((cursor := match.start(), []))
        elif match[0] in ("]", "}") and len(stack) > 2:
            start, fragments = stack.pop()
            decoder.decode("".join([*fragments, line[cursor : match.end()]]))
            cursor = match.end()
            stack[-1][1].append(
                line[start].ljust(cursor - start - 1 if len(stack) == 2 else 1)
                + match[0]
            )
    if len(stack) > 2:
        raise ValueError("an array or object is not closed")
    return (
        "".join(fragment for _, fragments in stack for fragment in fragments)
        + line[cursor:]
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD, since JSON can escape them but UTF-8 cannot encode them."""
    return text if text.isascii() else _LONE_SURROGATE.sub("�", text)
