"""DuckDB SQL for the rule preview queries."""

from textsignal.plans.cleaning_sql import (
    NEGATIVE_EMOTICON_PATTERNS,
    POSITIVE_EMOTICON_PATTERNS,
    replace_emoticons,
)
from textsignal.plans.views_sql import (
    CLEANING_STEPS,
    apply_cleaning_steps,
    trigrams,
    filter_word_like,
    words,
)


def _preview_rule(input_expr: str, output_expr: str) -> str:
    return f"""
    SELECT tweet_id, met AS input, {output_expr} AS output
    FROM (SELECT tweet_id, {input_expr} AS met FROM raw_tweets WHERE tweets IS NOT NULL)"""


def _preview_step(step_no: int) -> str:
    return _preview_rule(
        apply_cleaning_steps("tweets", step_no - 1), CLEANING_STEPS[step_no - 1]("met")
    )


_TOKENS = words(apply_cleaning_steps("tweets", 8))

LOWERCASED = _preview_step(1)
MASKED_MENTIONS = _preview_step(2)
MASKED_LINKS = _preview_step(3)
UNWRAPPED_HASHTAGS = _preview_step(4)
WITHOUT_RETWEET_MARKERS = _preview_step(5)
COLLAPSED_DOTS = _preview_step(6)
NORMALIZED_WHITESPACE = _preview_step(7)
WITHOUT_PUNCTUATION = _preview_step(8)
WORD_LIKE_TOKENS = _preview_rule(_TOKENS, filter_word_like("met"))
JOINED_TOKENS = _preview_rule(
    filter_word_like(_TOKENS), "coalesce(array_to_string(met, ' '), '')"
)
TRIGRAM_LISTS = _preview_rule(apply_cleaning_steps("tweets"), trigrams("met"))
POSITIVE_TAGS = _preview_rule(
    "tweets", replace_emoticons("met", POSITIVE_EMOTICON_PATTERNS, "EMO_POS")
)
NEGATIVE_TAGS = _preview_rule(
    replace_emoticons("tweets", POSITIVE_EMOTICON_PATTERNS, "EMO_POS"),
    replace_emoticons("met", NEGATIVE_EMOTICON_PATTERNS, "EMO_NEG"),
)
