"""DuckDB reference queries for the play history jobs that have exact results."""

from tonegrove.plans.inputs_sql import CLUSTERED_CTE, SONG_TRACK_ID

_PLAYS_CTE = f"""{CLUSTERED_CTE},
plays AS (
    SELECT seq, acted_at, email, track_id, cluster_id
    FROM (SELECT DISTINCT *, {SONG_TRACK_ID} AS track_id FROM library_actions
          WHERE kind = 'play' AND email <> '')
    JOIN clustered USING (track_id))"""

POPULAR_TRACKS = f"""
WITH {_PLAYS_CTE}
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id
                          ORDER BY n_emails DESC, n_plays DESC, track_id)::INTEGER AS rank,
       track_id, n_emails, n_plays
FROM (SELECT cluster_id, track_id, count(DISTINCT email) AS n_emails, count(*) AS n_plays
      FROM plays GROUP BY 1, 2)
QUALIFY rank <= 10"""

HIT_RATES = f"""
WITH {_PLAYS_CTE},
history AS (SELECT DISTINCT email, track_id, cluster_id FROM plays WHERE acted_at < '2024-04-15'),
targets AS (SELECT email, track_id FROM plays EXCEPT SELECT email, track_id FROM history),
judged AS (SELECT email FROM history INTERSECT SELECT email FROM targets),
method_lists AS (
    SELECT 'lowest_ids' AS method, cluster_id, track_id FROM lists
    UNION ALL
    SELECT 'most_heard', cluster_id, track_id
    FROM (SELECT cluster_id, track_id, count(email) AS n
          FROM clustered LEFT JOIN history USING (cluster_id, track_id) GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, track_id) <= 10),
offered AS (
    SELECT method, email, targets.track_id IS NOT NULL AS hit
    FROM (SELECT DISTINCT email, cluster_id FROM history JOIN judged USING (email))
    JOIN method_lists USING (cluster_id)
    ANTI JOIN history USING (email, track_id)
    LEFT JOIN targets USING (email, track_id))
SELECT method, n_emails, count(email) AS n_recommended, count(*) FILTER (hit) AS n_hits,
       count(DISTINCT email) FILTER (hit) / nullif(n_emails, 0) AS hit_rate
FROM (SELECT unnest(['lowest_ids', 'most_heard']) AS method, count(*) AS n_emails FROM judged)
LEFT JOIN offered USING (method)
GROUP BY 1, 2"""
