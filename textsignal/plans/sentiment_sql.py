"""DuckDB SQL equivalents of the sentiment aggregation queries."""

from textsignal.plans.cleaning_sql import ESCAPED_TAGGED_TEXT
from textsignal.plans.views_sql import (
    ASSIGNED_CTE,
    HASHTAG_PATTERN,
    PREDICTED_CTE,
    PREDICTION_COUNTS,
    apply_cleaning_steps,
    replace_all,
    scored,
    utc_date,
)

_MAJORITY_CLASS = "(list_position([pred_0, pred_1, pred_2], greatest(pred_0, pred_1, pred_2)) - 1)::INT AS main_class"

DAILY_SENTIMENT_BY_TOPIC = f"""
WITH {PREDICTED_CTE}
SELECT {utc_date("created_at")} AS posted_on, topic, count(*) AS n_rows, {PREDICTION_COUNTS}, {_MAJORITY_CLASS}
FROM predicted GROUP BY posted_on, topic"""

SENTIMENT_BY_HASHTAG = f"""
WITH {PREDICTED_CTE},
runs AS (
    SELECT row_no, prediction, unnest(regexp_extract_all({apply_cleaning_steps("tweets", 3)}, '{HASHTAG_PATTERN}', 1)) AS run
    FROM predicted),
tags AS (SELECT DISTINCT row_no, prediction, {replace_all("run", "[^A-Za-z0-9_]", "")} AS hashtag FROM runs)
SELECT hashtag, count(*) AS n_rows, {PREDICTION_COUNTS} FROM tags WHERE hashtag <> '' GROUP BY ALL"""

SENTIMENT_BY_AUTHOR = f"""
WITH {PREDICTED_CTE},
authors AS (
    SELECT author_id, count(*) AS n_rows, count(DISTINCT text) AS n_texts, {PREDICTION_COUNTS}, {_MAJORITY_CLASS}
    FROM predicted WHERE author_id IS NOT NULL GROUP BY author_id),
classes AS (SELECT prediction AS main_class, count(author_id) AS size FROM predicted GROUP BY ALL)
SELECT authors.*, greatest(pred_0, pred_1, pred_2) / size AS share_of_class
FROM authors JOIN classes USING (main_class)"""

EMOTICONS_BY_CLASS = f"""
WITH {PREDICTED_CTE},
tagged AS (SELECT row_no, prediction, {ESCAPED_TAGGED_TEXT} AS tagged FROM predicted),
kinds AS (
    SELECT row_no, prediction,
        CASE WHEN contains(tagged, 'EMO_POS') THEN if(contains(tagged, 'EMO_NEG'), 'both', 'positive')
            ELSE if(contains(tagged, 'EMO_NEG'), 'negative', 'none') END AS emoticons
    FROM tagged)
SELECT emoticons, prediction, count(row_no) AS n_rows,
    n_rows / nullif(sum(n_rows) OVER (PARTITION BY emoticons), 0) AS share
FROM (VALUES ('none'), ('positive'), ('negative'), ('both')) names(emoticons)
CROSS JOIN (VALUES (0), (1), (2)) classes(prediction)
LEFT JOIN kinds USING (emoticons, prediction) GROUP BY emoticons, prediction"""

CLASSES_BY_CLUSTER = f"""
WITH {ASSIGNED_CTE}
SELECT cluster_no, prediction, count(row_no) AS n_rows,
    n_rows / nullif(sum(n_rows) OVER (PARTITION BY cluster_no), 0) AS share
FROM (VALUES (0), (1), (2)) clusters(cluster_no) CROSS JOIN (VALUES (0), (1), (2)) classes(prediction)
LEFT JOIN {scored("assigned", "text", "label_a")} USING (cluster_no, prediction) GROUP BY cluster_no, prediction"""
