"""DuckDB SQL for the cluster analysis queries."""

from textsignal.plans.run_metrics_sql import alignment_report
from textsignal.plans.views_sql import (
    ASSIGNED_CTE,
    CORPUS_CTE,
    nearest,
    utc_date,
    words,
)

_WORD_CLUSTERS_CTE = f"{CORPUS_CTE}, assigned AS MATERIALIZED {nearest('corpus', words('tweets'), 'word')}"

CLUSTER_PROFILES = f"""
WITH {ASSIGNED_CTE}
SELECT cluster_no, count(*) AS n_rows, count(DISTINCT author_id) AS n_authors, sum(sq_distance) AS cost,
    max(sq_distance) AS max_sq_distance, avg(len(text)) AS mean_length
FROM assigned GROUP BY ALL"""

DAILY_DRIFT = f"""
WITH {ASSIGNED_CTE}
SELECT {utc_date("collected_at")} AS collected_on, cluster_no, count(*) AS n_rows,
    avg(sq_distance) AS mean_sq_distance, n_rows / sum(n_rows) OVER (PARTITION BY collected_on) AS share
FROM assigned GROUP BY collected_on, cluster_no"""

OVER_REPRESENTED_WORDS = f"""
WITH {ASSIGNED_CTE},
sizes AS (SELECT cluster_no, count(*) AS size, sum(count(*)) OVER () AS total FROM assigned GROUP BY cluster_no),
counts AS (
    SELECT cluster_no, word, count(*) AS n_rows, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS n_rows_all
    FROM (SELECT cluster_no, unnest(list_distinct(string_split(text, ' '))) AS word FROM assigned WHERE text <> '')
    GROUP BY cluster_no, word)
SELECT cluster_no, (row_number() OVER (PARTITION BY cluster_no ORDER BY excess DESC, word))::INT AS rank_no,
    word, n_rows, n_rows_all, excess
FROM (SELECT *, n_rows / size - n_rows_all / total AS excess FROM counts JOIN sizes USING (cluster_no))
QUALIFY rank_no <= 20"""

EXEMPLARS = f"""
WITH {ASSIGNED_CTE},
texts AS (
    SELECT cluster_no, text, sq_distance, count(*) AS n_rows, min(tweet_id) AS tweet_id
    FROM assigned WHERE text <> '' GROUP BY ALL)
SELECT cluster_no, kind,
    (row_number() OVER (PARTITION BY cluster_no, kind ORDER BY direction * sq_distance, text))::INT AS rank_no,
    text AS cleaned, sq_distance, n_rows, tweet_id
FROM texts, (VALUES ('nearest', 1), ('farthest', -1)) kinds(kind, direction) QUALIFY rank_no <= 10"""

LABEL_ALIGNMENT = f"WITH {_WORD_CLUSTERS_CTE} SELECT * FROM {alignment_report('assigned', 'label_a', 'BIGINT')}"

LABEL_AGREEMENT_SCORES = f"""
WITH {_WORD_CLUSTERS_CTE},
cells AS (
    SELECT label_name, count(*)::DOUBLE AS n, sum(n) OVER (PARTITION BY label_name) AS total,
        sum(n) OVER (PARTITION BY label_name, cluster_no) AS in_cluster,
        sum(n) OVER (PARTITION BY label_name, label) AS in_class,
        row_number() OVER (PARTITION BY label_name, cluster_no ORDER BY n DESC) = 1 AS is_largest
    FROM (UNPIVOT assigned ON label_a, label_b INTO NAME label_name VALUE label)
    WHERE label BETWEEN 0 AND 2 GROUP BY label_name, cluster_no, label),
sums AS (
    SELECT label_name, total, sum(n) FILTER (is_largest) AS largest, sum(n * (n - 1)) AS cell_pairs,
        sum(n * (in_cluster - 1)) AS cluster_pairs, sum(n * (in_class - 1)) AS class_pairs,
        cluster_pairs * class_pairs / nullif(total * (total - 1), 0) AS by_chance,
        sum(n * ln(n * total / (in_cluster * in_class))) AS information,
        sum(n * (ln(total / in_cluster) + ln(total / in_class))) / 2 AS entropy
    FROM cells GROUP BY label_name, total)
SELECT label_name, total::BIGINT AS n_rows, largest / total AS purity,
    (cell_pairs - by_chance) / nullif((cluster_pairs + class_pairs) / 2 - by_chance, 0) AS adjusted_rand,
    information / nullif(entropy, 0) AS nmi
FROM sums"""
