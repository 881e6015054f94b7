"""DuckDB SQL for the queries that assign tweets to stored cluster centres."""

from textsignal.plans.views_sql import ASSIGNED_CTE

NEAREST_CENTRES = (
    f"WITH {ASSIGNED_CTE} SELECT tweet_id, cluster_no, sq_distance FROM assigned"
)

LATEST_CLUSTER_LABELS = f"""
WITH {ASSIGNED_CTE}
SELECT tweet_id, collected_at, text AS tweets, cluster_no AS label FROM assigned
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC, assigned.tweets DESC) = 1"""
