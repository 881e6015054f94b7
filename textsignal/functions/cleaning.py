"""Tweet text cleaning: nine rules, each implemented with built-in string expressions.

``CLEANING_STEPS`` is the reference definition. The jobs use ``clean_text``, which produces the same
result in fewer passes over the text. Every rule returns null for null input.
"""

from collections.abc import Callable, Iterable
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from textsignal.functions.terms import words

# Java regular expressions (\s and \S are ASCII only) and replacement placeholders used by the rules.
# Patterns start with a literal and character classes list their characters explicitly, because Java
# matches those forms fastest.
MENTION = r"@\S+"
LINK = r"(?:www\.|https?://)\S+"
HASHTAG = r"#(\S+)"
# Java lookbehind is only code-point aware if the pattern contains a character above U+FFFF (here, a letter).
RETWEET_MARKER = "rt(?<![\\p{L}\\p{Nd}_\U00010000]rt)(?![\\p{L}\\p{Nd}_])"
DOT_RUN = r"\.\.\.*"
WHITESPACE_RUN = r"\s+"
TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
PUNCTUATION = f"[^{ascii_letters}{digits}_ .$]"
WORD_LIKE = f"[{ascii_letters}](?>[{ascii_letters}{digits}_.]*)"
MENTION_PLACEHOLDER = "USER_MENTION"
LINK_PLACEHOLDER = "LINK"

TextRule = Callable[[Column], Column]


def lowercase(text: Column) -> Column:
    """Lowercase using full Unicode case mapping. Runs first so that placeholders stay uppercase."""
    return lower(text)


def mask_mentions(text: Column) -> Column:
    """Replace ``@`` and the following non-whitespace characters with ``USER_MENTION``, even mid-word."""
    return regexp_replace(text, MENTION, MENTION_PLACEHOLDER)


def mask_urls(text: Column) -> Column:
    """Replace URLs starting with ``www.``, ``http://`` or ``https://`` with ``LINK``, up to the next whitespace."""
    return regexp_replace(text, LINK, LINK_PLACEHOLDER)


def unwrap_hashtags(text: Column) -> Column:
    """Replace ``#tag`` with ``'tag'``."""
    return regexp_replace(text, HASHTAG, "'$1'")


def drop_retweet_marker(text: Column) -> Column:
    """Remove ``rt`` unless it is adjacent to a Unicode letter, digit or underscore."""
    return regexp_replace(text, RETWEET_MARKER, "")


def collapse_dots(text: Column) -> Column:
    """Replace two or more consecutive dots with a single space."""
    return regexp_replace(text, DOT_RUN, " ")


def normalize_whitespace(text: Column) -> Column:
    """Trim spaces and control characters, then collapse consecutive whitespace to a single space."""
    return regexp_replace(btrim(text, lit(TRIM_CHARS)), WHITESPACE_RUN, " ")


def strip_punctuation(text: Column) -> Column:
    """Remove everything except ASCII letters, digits, underscores, spaces, dots and dollar signs."""
    return regexp_replace(text, PUNCTUATION, "")


def filter_tokens(tokens: Column) -> Column:
    """Keep tokens that consist of an ASCII letter followed by letters, digits, dots or underscores."""
    return F.filter(tokens, lambda token: token.rlike(rf"\A{WORD_LIKE}\z"))


def join_tokens(tokens: Column) -> Column:
    """Join tokens with single spaces."""
    return array_join(tokens, " ")


def keep_word_like(text: Column) -> Column:
    """Remove the tokens that ``filter_tokens`` rejects, such as numbers and prices, from a text."""
    return join_tokens(filter_tokens(words(text)))


MASKING_STEPS = (lowercase, mask_mentions, mask_urls)
MARKUP_STEPS = (
    *MASKING_STEPS,
    unwrap_hashtags,
    drop_retweet_marker,
    collapse_dots,
    normalize_whitespace,
)
CLEANING_STEPS = (*MARKUP_STEPS, strip_punctuation, keep_word_like)


def apply_steps(text: Column, steps: Iterable[TextRule]) -> Column:
    """Apply the cleaning rules in sequence."""
    for step in steps:
        text = step(text)
    return text


def clean_text(text: Column) -> Column:
    """Normalize a raw tweet to space-separated ASCII words and placeholders. The result may be empty.

    ``RT @Kelo: Café #Fun... :)`` becomes ``USER_MENTION caf fun``.
    """
    return clean_lowercased(lowercase(text))


def clean_lowercased(text: Column) -> Column:
    """Apply the equivalent of ``CLEANING_STEPS`` to already lowercased text, at about half the cost.

    Hashtag unwrapping and trimming are skipped because they only affect characters that the
    punctuation rule removes. Invalid tokens are removed in place along with their leading space,
    which also collapses repeated spaces and avoids building an array.
    """
    masked = drop_retweet_marker(mask_urls(mask_mentions(text)))
    dot_run_or_whitespace = r"[.\t\n\x0b\f\r](?:(?<!\.)|\.+)"
    stripped = strip_punctuation(regexp_replace(masked, dot_run_or_whitespace, " "))
    invalid_token_pattern = rf" (?!{WORD_LIKE}(?!\$))[^ ]*"
    return ltrim(regexp_replace(concat(lit(" "), stripped), invalid_token_pattern, ""))


def hashtags(text: Column) -> Column:
    """Extract a raw tweet's distinct hashtags, lowercased and restricted to ASCII word characters.

    Mentions and URLs are masked first, so a ``#`` inside them is not treated as a hashtag.
    """
    raw_tags = regexp_extract_all(apply_steps(text, MASKING_STEPS), lit(HASHTAG), 1)
    tags = transform(raw_tags, lambda tag: regexp_replace(tag, r"\W", ""))
    return array_distinct(array_remove(tags, ""))
