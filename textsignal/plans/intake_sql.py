"""DuckDB SQL for the ingestion and export queries."""

from textsignal.plans.views_sql import apply_cleaning_steps, is_json_object, utc_date

TEXTS = "SELECT tweets FROM raw_tweets"

FIRST_LABELS_AND_TEXTS = "SELECT label_a AS label, tweets FROM labeled_tweets"

VALID_TWEETS = "SELECT tweet_id, tweets FROM raw_tweets WHERE tweets IS NOT NULL"

VALID_TWEET_COUNT = "SELECT count(tweets) AS n_rows FROM raw_tweets"

LABELLED_TEXTS = """
SELECT tweets, label_a AS label FROM labeled_tweets WHERE tweets IS NOT NULL AND label_a IS NOT NULL"""

ROW_VALIDATION_ERRORS = """
WITH texts AS (
    SELECT 'raw_tweets' AS source, tweet_id, tweets FROM raw_tweets
    UNION ALL SELECT 'labeled_tweets', tweet_id, tweets FROM labeled_tweets
    UNION ALL SELECT 'clustered_tweets', tweet_id, tweets FROM clustered_tweets),
classes AS (
    SELECT 'labeled_tweets' AS source, tweet_id, 'label_a' AS column_name, label_a AS label FROM labeled_tweets
    UNION ALL SELECT 'labeled_tweets', tweet_id, 'label_b', label_b FROM labeled_tweets
    UNION ALL SELECT 'clustered_tweets', tweet_id, 'label', label FROM clustered_tweets)
SELECT source, tweet_id, column_name, if(label IS NULL, 'null_label', 'bad_label') AS reason, label AS bad_value
FROM classes WHERE label IS NULL OR label NOT BETWEEN 0 AND 2
UNION ALL SELECT source, tweet_id, 'tweets', 'null_text', NULL FROM texts WHERE tweets IS NULL"""

DAILY_INTAKE = f"""
SELECT {utc_date("collected_at")} AS collected_on, count(*) AS n_rows, count(DISTINCT tweet_id) AS n_ids,
    count(*) FILTER (text IS NULL) AS n_null, count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (text <> '') AS n_kept
FROM (SELECT *, if(tweets IS NULL, NULL, {apply_cleaning_steps("tweets")}) AS text FROM raw_tweets) GROUP BY ALL"""

JSON_FIELDS_BY_FILE = f"""
WITH lines AS (
    SELECT 'tweet_lines' AS source, * FROM tweet_lines UNION ALL SELECT 'corpus_lines', * FROM corpus_lines),
objects AS MATERIALIZED (SELECT * FROM lines WHERE {is_json_object("line_text")}),
fields AS (
    SELECT source, file_name, key AS field_name,
        CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN if(try_cast(value AS BIGINT) IS NULL, 'double', 'bigint')
            WHEN type = 'VARCHAR' THEN 'string' WHEN type = 'OBJECT' THEN 'struct'
            ELSE nullif(lower(type), 'null') END AS kind
    FROM objects, json_each(line_text))
SELECT source, file_name, field_name,
    (row_number() OVER (PARTITION BY source, file_name ORDER BY field_name) - 1)::INT AS field_pos,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS field_type,
    count(*) AS n_present, count(kind) AS n_filled
FROM fields GROUP BY source, file_name, field_name"""
