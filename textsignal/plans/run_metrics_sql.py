"""DuckDB SQL for the evaluation metric queries."""

VALID_PREDICTIONS = "(SELECT * FROM scored_tweets WHERE label BETWEEN 0 AND 2 AND prediction BETWEEN 0 AND 2)"


def classification_report(relation: str, group_col: str) -> str:
    """Build SQL for a classification report over valid (label, prediction) pairs, grouped by ``group_col``."""
    return f"""
    WITH pairs AS MATERIALIZED (SELECT * FROM {relation}),
    truths AS (
        SELECT {group_col}, label, count(*) AS support, count(*) FILTER (prediction = label) AS tp,
            count(*) FILTER (prediction = 0) AS pred_0, count(*) FILTER (prediction = 1) AS pred_1,
            count(*) FILTER (prediction = 2) AS pred_2, sum(count(*)) OVER (PARTITION BY {group_col}) AS total
        FROM pairs GROUP BY {group_col}, label),
    errors AS (
        SELECT {group_col}, prediction AS label, count(*) AS n FROM pairs WHERE prediction <> pairs.label GROUP BY ALL),
    classes AS (
        SELECT *, coalesce(n, 0) AS fp, if(tp + fp = 0, 0, tp / (tp + fp)) AS "precision", tp / support AS recall,
            fp / nullif(total - support, 0) AS fpr, 2 * tp / (support + tp + fp) AS f1
        FROM truths LEFT JOIN errors USING ({group_col}, label))
    SELECT {group_col}, label::VARCHAR AS scope, support, pred_0, pred_1, pred_2, "precision", recall, fpr, f1,
        NULL::DOUBLE AS accuracy
    FROM classes
    UNION ALL
    SELECT {group_col}, 'all', sum(support)::BIGINT, sum(pred_0)::BIGINT, sum(pred_1)::BIGINT, sum(pred_2)::BIGINT,
        sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
        sum(fpr * support) / sum(support), sum(f1 * support) / sum(support), sum(tp) / sum(support)
    FROM classes GROUP BY {group_col}"""


def alignment_report(relation: str, label_col: str, label_type: str) -> str:
    """Build SQL that cross-tabulates ``cluster_no`` against ``label_col`` and flags the best one-to-one mapping."""
    return f"""(
    WITH cells AS (
        SELECT cluster_no::INT AS cluster_no, {label_col}::{label_type} AS {label_col}, count(row_no) AS n_rows
        FROM range(3) clusters(cluster_no) CROSS JOIN range(3) classes({label_col})
        LEFT JOIN {relation} USING (cluster_no, {label_col}) GROUP BY ALL),
    best AS (
        SELECT [a, b, 3 - a - b] AS renaming, sum(n_rows) AS n_matched
        FROM range(3) firsts(a), range(3) seconds(b), cells
        WHERE a <> b AND {label_col} = [a, b, 3 - a - b][cluster_no + 1]
        GROUP BY ALL ORDER BY n_matched DESC, renaming LIMIT 1)
    SELECT cells.*, {label_col} = renaming[cluster_no + 1] AS matched,
        n_matched / nullif(sum(n_rows) OVER (), 0) AS aligned_accuracy
    FROM cells, best)"""


CLASSIFICATION_REPORTS = classification_report(VALID_PREDICTIONS, "run_id")


def _metric_by_label(metric: str) -> str:
    return f"""SELECT run_id, scope::BIGINT AS label, "{metric}" FROM ({CLASSIFICATION_REPORTS}) WHERE scope <> 'all'"""


def _overall_metric(metric: str, alias: str) -> str:
    return f"""SELECT run_id, "{metric}" AS {alias} FROM ({CLASSIFICATION_REPORTS}) WHERE scope = 'all'"""


ACCURACY = _overall_metric("accuracy", "accuracy")
TRUE_CLASSES = f"SELECT DISTINCT run_id, label FROM {VALID_PREDICTIONS}"
PRECISION_BY_LABEL = _metric_by_label("precision")
RECALL_BY_LABEL = _metric_by_label("recall")
FPR_BY_LABEL = _metric_by_label("fpr")
F1_BY_LABEL = _metric_by_label("f1")
WEIGHTED_PRECISION = _overall_metric("precision", "weighted_precision")
WEIGHTED_RECALL = _overall_metric("recall", "weighted_recall")
WEIGHTED_FPR = _overall_metric("fpr", "weighted_fpr")
WEIGHTED_F1 = _overall_metric("f1", "weighted_f1")

CONFUSION_COUNTS = f"""
SELECT run_id, label, prediction, count(tweet_id) AS n_rows
FROM (SELECT DISTINCT run_id FROM {VALID_PREDICTIONS}) CROSS JOIN range(3) truths(label) CROSS JOIN range(3) guesses(prediction)
LEFT JOIN {VALID_PREDICTIONS} USING (run_id, label, prediction) GROUP BY ALL"""

PAIRED_OUTCOMES = f"""
WITH verdicts AS (
    SELECT tweet_id, run_id, label = prediction AS hit FROM {VALID_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY run_id, tweet_id ORDER BY scored_at DESC, prediction, label) = 1)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a, count(*) FILTER (b.hit AND NOT a.hit) AS only_b,
    count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
    (only_a - only_b) ** 2 / nullif(only_a + only_b, 0) AS mcnemar
FROM verdicts a JOIN verdicts b ON a.tweet_id = b.tweet_id AND a.run_id < b.run_id GROUP BY run_a, run_b"""

ACCURACY_BY_TOPIC = f"""
WITH topics AS (
    SELECT tweet_id, first(topic ORDER BY collected_at, topic) AS topic
    FROM raw_tweets WHERE raw_tweets.topic IS NOT NULL GROUP BY tweet_id)
SELECT run_id, topic, count(*) AS n_rows, count(*) FILTER (label = prediction) AS n_correct,
    n_correct / n_rows AS accuracy
FROM {VALID_PREDICTIONS} LEFT JOIN topics USING (tweet_id) GROUP BY run_id, topic"""

LABEL_KAPPAS = """
WITH pairs AS (SELECT * FROM labeled_tweets WHERE label_a BETWEEN 0 AND 2 AND label_b BETWEEN 0 AND 2),
classes AS (
    SELECT class_no, count(*) FILTER (label_a = class_no) AS n_a, count(*) FILTER (label_b = class_no) AS n_b,
        count(*) FILTER (label_a = class_no AND label_b = class_no) AS n_both, nullif(count(tweet_id), 0) AS n
    FROM range(3) numbers(class_no) LEFT JOIN pairs ON true GROUP BY ALL),
scopes AS (
    SELECT class_no::VARCHAR AS scope, n_a, n_b, n_both, (n - n_a - n_b + 2 * n_both) / n AS observed,
        n_a / n * (n_b / n) + (1 - n_a / n) * (1 - n_b / n) AS chance
    FROM classes
    UNION ALL
    SELECT 'all', sum(n_a)::BIGINT, sum(n_b)::BIGINT, sum(n_both)::BIGINT, sum(n_both / n), sum(n_a / n * (n_b / n))
    FROM classes)
SELECT scope, n_a, n_b, n_both, (observed - chance) / nullif(1 - chance, 0) AS kappa FROM scopes"""
