"""DuckDB SQL for the feature extraction queries."""

from textsignal.plans.views_sql import (
    CLEANED_CTE,
    CORPUS_CTE,
    term_counts,
    trigrams,
    words,
)


def _sparse_vectors(counts_sql: str) -> str:
    return f"""(
    SELECT row_no, list(bucket_no ORDER BY bucket_no) AS buckets, list(tf::INT ORDER BY bucket_no) AS counts
    FROM {counts_sql} GROUP BY ALL)"""


HASHED_WORD_COUNTS = f"""
WITH {CORPUS_CTE}
SELECT tweet_id, bucket_no, tf FROM corpus JOIN {term_counts("corpus", words("tweets"), 10000)} USING (row_no)"""

TRIGRAM_VECTORS = f"""
WITH {CLEANED_CTE}
SELECT tweet_id, coalesce(buckets, []) AS bucket_nos, coalesce(counts, []) AS tfs
FROM cleaned LEFT JOIN {_sparse_vectors(term_counts("cleaned", trigrams("text"), 2000))} USING (row_no)"""

LABELLED_WORD_VECTORS = f"""
WITH {CORPUS_CTE}
SELECT tweet_id, label_a::DOUBLE AS label, coalesce(buckets, []) AS bucket_nos, coalesce(counts, []) AS tfs
FROM corpus LEFT JOIN {_sparse_vectors(term_counts("corpus", words("tweets"), 2000))} USING (row_no)
WHERE label_a BETWEEN 0 AND 2"""
