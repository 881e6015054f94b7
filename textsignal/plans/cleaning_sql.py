"""DuckDB SQL for the text cleaning queries."""

from textsignal.plans.views_sql import (
    CLEANED_CTE,
    CLEANING_STEPS,
    HASHTAG_PATTERN,
    LINK,
    MENTION_PATTERN,
    apply_cleaning_steps,
    replace_all,
)

# Emoticon regexes in DuckDB syntax, in the order they are applied.
POSITIVE_EMOTICON_PATTERNS = (
    r":[\s\v''-]?\)|\([\s\v-]?:",
    r":[\s\v-]?D|[xX]-?D",
    r"<3|:\*",
    r";-?[)D]|\(-?;",
)
NEGATIVE_EMOTICON_PATTERNS = (r":[\s\v-]?\(|\)[\s\v-]?:", r""":[,''"]\(""")


def replace_emoticons(text: str, patterns: tuple[str, ...], tag: str) -> str:
    """Build a SQL expression that replaces emoticons matching the given patterns with a tag."""
    for pattern in patterns:
        text = replace_all(text, pattern, tag)
    return text


def _tag_emoticons(text: str) -> str:
    return replace_emoticons(
        replace_emoticons(text, POSITIVE_EMOTICON_PATTERNS, "EMO_POS"),
        NEGATIVE_EMOTICON_PATTERNS,
        "EMO_NEG",
    )


def _count_matches(text: str, pattern: str) -> str:
    return f"len(regexp_extract_all({text}, '{pattern}'))::INT"


# Escape literal tags in the input by lowercasing their prefix, so every remaining tag comes from an emoticon.
ESCAPED_TAGGED_TEXT = _tag_emoticons("replace(tweets, 'EMO_', 'emo_')")

CLEANED_TWEETS = f"WITH {CLEANED_CTE} SELECT tweet_id, text AS cleaned FROM cleaned"

NORMALIZED_MARKUP = f"""
SELECT tweet_id, {apply_cleaning_steps("tweets", 7)} AS normalized,
    {_count_matches(apply_cleaning_steps("tweets", 1), MENTION_PATTERN)} AS n_mentions,
    {_count_matches(apply_cleaning_steps("tweets", 2), LINK)} AS n_links,
    {_count_matches(apply_cleaning_steps("tweets", 3), HASHTAG_PATTERN)} AS n_hashtags
FROM raw_tweets"""

TAGGED_EMOTICONS = f"""
SELECT tweet_id, {_tag_emoticons("tweets")} AS tagged,
    {_count_matches(ESCAPED_TAGGED_TEXT, "EMO_POS")} AS n_positive, {_count_matches(ESCAPED_TAGGED_TEXT, "EMO_NEG")} AS n_negative
FROM raw_tweets WHERE tweets IS NOT NULL"""

CLEANED_WITH_EMOTICONS = f"""
WITH tagged AS (SELECT tweet_id, {ESCAPED_TAGGED_TEXT} AS text FROM raw_tweets WHERE tweets IS NOT NULL),
cut AS (
    SELECT tweet_id, regexp_extract_all(text, 'EMO_POS|EMO_NEG') AS tags,
        [{apply_cleaning_steps("piece")} FOR piece IN regexp_split_to_array(text, 'EMO_POS|EMO_NEG')] AS pieces
    FROM tagged),
woven AS (SELECT tweet_id, flatten(list_transform(pieces, lambda piece, i: [piece, tags[i]])) AS parts FROM cut)
SELECT tweet_id, coalesce(array_to_string([part FOR part IN parts IF part <> ''], ' '), '') AS cleaned
FROM woven"""

_TEXTS_BY_STEP = ", ".join(
    f"{step(f'text_{i}')} AS text_{i + 1}" for i, step in enumerate(CLEANING_STEPS)
)

RULE_EFFECTS = f"""
WITH steps AS (SELECT tweets AS text_0, {_TEXTS_BY_STEP} FROM raw_tweets WHERE tweets IS NOT NULL),
texts AS (SELECT list_value(*COLUMNS(*)) AS texts FROM steps)
SELECT step_no::INT AS step_no,
    count(*) FILTER (texts[step_no] <> texts[step_no + 1]) AS n_changed,
    count(*) FILTER (texts[step_no] <> '' AND texts[step_no + 1] = '') AS n_emptied,
    coalesce(sum(len(texts[step_no])), 0)::BIGINT AS chars_in,
    coalesce(sum(len(texts[step_no + 1])), 0)::BIGINT AS chars_out
FROM range(1, 10) numbers(step_no) LEFT JOIN texts ON true GROUP BY ALL"""
