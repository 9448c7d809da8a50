"""DuckDB batch query that reproduces the final result of the catalog stream."""

from tonegrove.plans.inputs_sql import CLUSTERED_CTE

CLUSTER_LISTS_WITH_SIZES = f"""
WITH {CLUSTERED_CTE}
SELECT cluster_id, rank, track_id, n_tracks
FROM lists
JOIN (SELECT cluster_id, count(*) AS n_tracks FROM clustered GROUP BY 1) USING (cluster_id)"""
