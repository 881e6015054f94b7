"""DuckDB SQL equivalents of the scoring and model evaluation queries."""

from textsignal.plans.run_metrics_sql import alignment_report, classification_report
from textsignal.plans.views_sql import (
    CORPUS_CTE,
    PREDICTED_CTE,
    hash_bucket,
    with_term_hash,
    scored,
    words,
)
from textsignal.plans.vocabulary_sql import HASHED_VOCABULARY

_SCORED_CORPUS_CTE = f"""{CORPUS_CTE}, scored AS MATERIALIZED (
    SELECT 'label_a' AS model_name, label_a AS label, * FROM {scored("corpus", "tweets", "label_a")}
    UNION ALL SELECT 'label_b', label_b, * FROM {scored("corpus", "tweets", "label_b")})"""

_MODELS_AND_CLASSES = """(VALUES ('label_a'), ('label_b')) models(model_name)
    CROSS JOIN (VALUES (0), (1), (2)) classes(class_no)"""

_MARGIN = "scores[class_no + 1] - greatest(scores[(class_no + 1) % 3 + 1], scores[(class_no + 2) % 3 + 1])"

CORPUS_PREDICTIONS = f"""
WITH {_SCORED_CORPUS_CTE}
SELECT model_name, tweet_id, label, prediction, scores[1] AS score_0, scores[2] AS score_1, scores[3] AS score_2
FROM scored"""

TWEET_PREDICTIONS = (
    f"WITH {PREDICTED_CTE} SELECT tweet_id, prediction, probability FROM predicted"
)

_HASHED_WORD_OCCURRENCES = with_term_hash(
    f"SELECT row_no, prediction, runner_up, unnest({words('text')}) AS term FROM compared"
)

EXPLAINED_PREDICTIONS = f"""
WITH {PREDICTED_CTE},
compared AS MATERIALIZED (
    SELECT predicted.*, class_no AS runner_up FROM predicted, (VALUES (0), (1), (2)) classes(class_no)
    WHERE class_no <> prediction
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY scores[class_no + 1] DESC, class_no) = 1),
pulls AS (
    SELECT row_no, term, sum(weight * ((class_no = prediction)::INT - (class_no = runner_up)::INT)) AS pull
    FROM {_HASHED_WORD_OCCURRENCES} JOIN class_weights ON bucket_no = {hash_bucket(10000)} AND model_name = 'label_a'
    GROUP BY ALL),
lists AS (
    SELECT row_no, list(term ORDER BY pull DESC, term) AS terms, list(pull ORDER BY pull DESC) AS pulls
    FROM pulls WHERE pull <> 0 GROUP BY ALL)
SELECT tweet_id, prediction, runner_up, scores[prediction + 1] - scores[runner_up + 1] AS margin,
    coalesce(terms, []) AS words, coalesce(pulls, []) AS contributions
FROM compared LEFT JOIN lists USING (row_no)"""

MODEL_REPORTS = f"""
WITH {_SCORED_CORPUS_CTE},
known AS (SELECT * FROM scored WHERE label BETWEEN 0 AND 2),
losses AS (
    SELECT model_name, coalesce(label::VARCHAR, 'all') AS scope,
        avg(list_max(scores) - ln(probability) - scores[label + 1]) AS log_loss
    FROM known GROUP BY model_name, ROLLUP (label))
SELECT * FROM ({classification_report("known", "model_name")}) JOIN losses USING (model_name, scope)"""

ROC_AUC_SCORES = f"""
WITH {_SCORED_CORPUS_CTE},
margins AS (
    SELECT model_name, class_no, label = class_no AS positive, {_MARGIN} AS margin
    FROM {_MODELS_AND_CLASSES} LEFT JOIN (SELECT * FROM scored WHERE label BETWEEN 0 AND 2) USING (model_name)),
ranked AS (
    SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2 AS middle_rank
    FROM margins WINDOW ordered AS (PARTITION BY model_name, class_no ORDER BY margin))
SELECT model_name, class_no, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
    (sum(middle_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name, class_no"""

CALIBRATION_BINS = f"""
WITH {_SCORED_CORPUS_CTE}
SELECT model_name, least(floor(probability * 10), 9)::INT AS band, count(*) AS n_rows,
    avg(probability) AS mean_probability, count(*) FILTER (prediction = label) / n_rows AS accuracy
FROM scored WHERE label BETWEEN 0 AND 2 GROUP BY model_name, band"""

CLUSTERS_ALIGNED_WITH_CLASSES = f"""
WITH clustered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, label AS cluster_no, tweets FROM clustered_tweets WHERE tweets IS NOT NULL)
SELECT * FROM {alignment_report(scored("clustered", "tweets", "label_a"), "prediction", "INT")}"""

INFLUENTIAL_WORDS = f"""
WITH weights AS (
    SELECT model_name, bucket_no,
        [sum(if(class_no = 0, weight, 0)), sum(if(class_no = 1, weight, 0)), sum(if(class_no = 2, weight, 0))] AS scores
    FROM class_weights GROUP BY ALL),
margins AS (
    SELECT model_name, class_no, term AS word, uses AS n_uses, {_MARGIN} AS margin, margin * uses AS influence
    FROM {_MODELS_AND_CLASSES} JOIN weights USING (model_name) JOIN {HASHED_VOCABULARY} ON bucket_no = {hash_bucket(10000)})
SELECT model_name, class_no,
    (row_number() OVER (PARTITION BY model_name, class_no ORDER BY influence DESC, word))::INT AS rank_no,
    word, n_uses, margin, influence
FROM margins WHERE margin > 0 QUALIFY rank_no <= 20"""
