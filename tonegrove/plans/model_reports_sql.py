"""DuckDB reference queries for the model reports. Silhouettes use all pairwise track distances."""

from tonegrove.plans.inputs_sql import CLUSTERED_CTE, refit_ctes, top_ten_sql

_SILHOUETTES_CTE = f"""{CLUSTERED_CTE},
mean_distances AS (
    SELECT a.track_id, a.cluster_id, b.cluster_id AS other,
           avg(list_distance(a.scaled, b.scaled) ** 2) AS d
    FROM clustered a JOIN clustered b ON a.track_id <> b.track_id
    GROUP BY ALL),
sides AS (
    SELECT track_id, min(d) FILTER (other = cluster_id) AS a,
           min(d) FILTER (other <> cluster_id) AS b,
           first(other ORDER BY d, other) FILTER (other <> cluster_id) AS next_cluster_id
    FROM mean_distances GROUP BY track_id),
silhouettes AS (
    SELECT track_id, cluster_id, next_cluster_id, sq_distance,
           IF(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM clustered LEFT JOIN sides USING (track_id))"""

CLUSTER_PROFILES = f"""
WITH {CLUSTERED_CTE}
SELECT cluster_id, count(track_id) AS n_tracks, coalesce(sum(sq_distance), 0) AS wssse,
       sqrt(max(sq_distance)) AS radius,
       first(track_id ORDER BY sq_distance, track_id) AS typical_track_id
FROM all_clusters LEFT JOIN clustered USING (cluster_id)
GROUP BY cluster_id"""

CLUSTERING_SCORES = f"""
WITH {_SILHOUETTES_CTE}
SELECT count(*) AS n_tracks, count(DISTINCT cluster_id)::INTEGER AS n_clusters,
       avg(silhouette) AS silhouette, coalesce(sum(sq_distance), 0) AS wssse
FROM silhouettes"""

TRACK_SILHOUETTES = f"""
WITH {_SILHOUETTES_CTE}
SELECT track_id, cluster_id, next_cluster_id, silhouette FROM silhouettes"""

CLUSTER_MIGRATION = f"""
WITH {CLUSTERED_CTE}, {refit_ctes("fit")},
listed_twice AS (SELECT track_id FROM lists INTERSECT SELECT track_id FROM ({top_ten_sql("fit")}))
SELECT clustered.cluster_id AS old_cluster_id, fit.cluster_id AS new_cluster_id,
       count(*) AS n_tracks,
       count(*) / sum(count(*)) OVER (PARTITION BY clustered.cluster_id) AS share_of_old,
       count(listed_twice.track_id)::INTEGER AS n_list_kept
FROM clustered JOIN fit USING (track_id) LEFT JOIN listed_twice USING (track_id)
GROUP BY 1, 2"""
