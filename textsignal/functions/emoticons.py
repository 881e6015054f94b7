"""Emoticon detection and tagging.

These functions take raw text, because cleaning removes the punctuation and uppercase letters that
emoticons consist of.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, regexp_replace, replace, when

from textsignal.functions.cleaning import clean_lowercased, lowercase

# Replacement tags and emoticon patterns (Java regular expressions), in the order they are applied.
POSITIVE_TAG = "EMO_POS"
NEGATIVE_TAG = "EMO_NEG"
POSITIVE_PATTERNS = {
    "smile": r":[\s'-]?\)|\([\s-]?:",
    "laugh": r":[\s-]?D|[xX]-?D",
    "love": r"<3|:\*",
    "wink": r";-?[)D]|\(-?;",
}
NEGATIVE_PATTERNS = {
    "sad": r":[\s-]?\(|\)[\s-]?:",
    "cry": r""":[,'"]\(""",
}

# Every emoticon contains one of these characters. Most tweets have none and can skip all six patterns.
_PREFILTER_PATTERN = r"[()D<*]"

# Cleaning treats these three control characters identically, so two can be reserved as emoticon sentinels.
_POSITIVE_MARK = "\x01"
_NEGATIVE_MARK = "\x02"
_STAND_IN = "\x03"


def tag_positive_emoticons(text: Column, tag: str = POSITIVE_TAG) -> Column:
    """Replace smile, laugh, heart, kiss and wink emoticons with ``tag``, even inside words and URLs."""
    return _replace_patterns(text, POSITIVE_PATTERNS, tag)


def tag_negative_emoticons(text: Column, tag: str = NEGATIVE_TAG) -> Column:
    """Replace sad and crying emoticons with ``tag``, even inside words and URLs."""
    return _replace_patterns(text, NEGATIVE_PATTERNS, tag)


def tag_emoticons(
    text: Column, positive: str = POSITIVE_TAG, negative: str = NEGATIVE_TAG
) -> Column:
    """Replace positive emoticons, then negative ones, leaving the rest of the text unchanged."""
    tagged = tag_negative_emoticons(tag_positive_emoticons(text, positive), negative)
    return when(text.rlike(_PREFILTER_PATTERN), tagged).otherwise(text)


def count_added_tags(raw_text: Column, tagged_text: Column, tag: str) -> Column:
    """Count the emoticons replaced with ``tag``, excluding literal occurrences of it in the raw text."""

    def count_tag_bytes(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(tag)))

    return (
        (count_tag_bytes(tagged_text) - count_tag_bytes(raw_text)) / len(tag.encode())
    ).cast("int")


def clean_keeping_emoticons(text: Column) -> Column:
    """Clean a raw tweet, preserving each emoticon as a separate tag token.

    ``So GOOD:)see #Fun :-(`` becomes ``so good EMO_POS see fun EMO_NEG``. Emoticons are encoded as
    sentinel characters during lowercasing to distinguish them from literal tags in the raw text.
    """
    for sentinel in (_POSITIVE_MARK, _NEGATIVE_MARK):
        text = replace(text, lit(sentinel), lit(_STAND_IN))
    text = lowercase(tag_emoticons(text, _POSITIVE_MARK, _NEGATIVE_MARK))
    for sentinel, tag in (
        (_POSITIVE_MARK, POSITIVE_TAG),
        (_NEGATIVE_MARK, NEGATIVE_TAG),
    ):
        text = replace(text, lit(sentinel), lit(f" {tag} "))
    return clean_lowercased(text)


def _replace_patterns(text: Column, patterns: dict[str, str], tag: str) -> Column:
    for pattern in patterns.values():
        text = regexp_replace(text, pattern, tag)
    return text
