"""DuckDB SQL equivalents of the vocabulary queries."""

from textsignal.plans.views_sql import (
    CLEANED_CTE,
    CORPUS_CTE,
    hash_bucket,
    with_term_hash,
    trigrams,
    words,
)

CORPUS_WORDS = f"""
WITH split AS (SELECT tweet_id, {words("tweets")} AS words FROM labeled_tweets WHERE tweets IS NOT NULL)
SELECT tweet_id, (generate_subscripts(words, 1) - 1)::INT AS word_pos, unnest(words) AS word FROM split"""

WORD_COUNTS_BY_LABEL = f"""
WITH {CORPUS_CTE},
uses AS (SELECT row_no, label_a, unnest({words("tweets")}) AS word FROM corpus WHERE label_a BETWEEN 0 AND 2)
SELECT label_a, word, count(*) AS n_uses, count(DISTINCT row_no) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY label_a) AS share
FROM uses GROUP BY label_a, word"""

TRIGRAM_FREQUENCIES = f"""
WITH {CLEANED_CTE}
SELECT trigram, count(*) AS n_uses, count(DISTINCT row_no) AS n_rows
FROM (SELECT row_no, unnest({trigrams("text")}) AS trigram FROM cleaned) GROUP BY ALL"""

HASHED_VOCABULARY = with_term_hash(
    f"""SELECT term, count(*) AS uses
    FROM (SELECT unnest({words("tweets")}) AS term FROM labeled_tweets WHERE tweets IS NOT NULL) GROUP BY ALL"""
)

HASH_COLLISIONS = f"""
SELECT width, {hash_bucket("width")} AS bucket_no, count(*) AS n_words, sum(uses)::BIGINT AS n_uses,
    first(term ORDER BY uses DESC, term) AS top_word, max(uses) AS top_uses
FROM {HASHED_VOCABULARY}, (VALUES (2000), (10000)) widths(width) GROUP BY ALL"""

OUT_OF_VOCABULARY_STATS = f"""
WITH known AS (
    SELECT unnest({words("tweets")}) AS word FROM labeled_tweets
    WHERE tweets IS NOT NULL AND label_a BETWEEN 0 AND 2),
uses AS (
    SELECT label, unnest({words("tweets")}) AS word FROM clustered_tweets
    WHERE tweets IS NOT NULL AND label BETWEEN 0 AND 2)
SELECT label, count(*) AS n_uses, count(DISTINCT word) AS n_words, count(*) FILTER (unseen) AS unseen_uses,
    count(DISTINCT word) FILTER (unseen) AS unseen_words, unseen_uses / n_uses AS unseen_share
FROM (SELECT *, word NOT IN (SELECT word FROM known) AS unseen FROM uses) GROUP BY label"""

FREQUENT_WORDS = f"""
WITH {CLEANED_CTE}
SELECT word, count(*) AS n_uses, (sum(count(*)) OVER ())::BIGINT AS total_uses
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM cleaned WHERE text <> '')
GROUP BY word QUALIFY n_uses * 1000 >= total_uses"""

# Exact distinct counts for the values that the HyperLogLog sketches estimate.
EXACT_VOCABULARY_SIZES = f"""
WITH {CLEANED_CTE}
SELECT grouping(topic) = 1 AS is_total, topic, count(*) AS n_rows,
    list_unique(flatten(list([word FOR word IN string_split(text, ' ') IF word <> '']))) AS n_words,
    list_unique(flatten(list({trigrams("text")}))) AS n_trigrams
FROM cleaned GROUP BY ROLLUP (topic)"""
