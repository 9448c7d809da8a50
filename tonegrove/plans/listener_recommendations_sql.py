"""DuckDB SQL equivalents of the listener recommendation jobs."""

from tonegrove.plans.inputs_sql import (
    CATALOG_CTE,
    CLUSTERED_CTE,
    FILE_NAME,
    FILE_TRACK_ID,
    LISTENERS_CTE,
    RECOMMENDED_CTE,
    SONG_TRACK_ID,
    TOKEN_TRACK_ID,
    refit_ctes,
    top_ten_sql,
)
from tonegrove.plans.listener_store_sql import REPLAYED_STORE_CTE

_OWNED_CTE = f"{LISTENERS_CTE}, owned AS (SELECT DISTINCT email, {TOKEN_TRACK_ID} AS track_id FROM entries)"

LIBRARY_SEEDS = f"""
WITH {LISTENERS_CTE}
SELECT email, {TOKEN_TRACK_ID} AS track_id, count(*) AS n_entries, min(pos) AS first_pos
FROM entries WHERE track_id IS NOT NULL GROUP BY 1, 2"""

RESOLVED_SONGS = f"""
WITH {CATALOG_CTE}, {LISTENERS_CTE},
songs AS (
    SELECT song, {SONG_TRACK_ID} AS track_id, count(*) AS n_entries,
           count(DISTINCT email) AS n_listeners
    FROM entries WHERE song IS NOT NULL GROUP BY song)
SELECT song,
       CASE WHEN {FILE_TRACK_ID} IS NOT NULL THEN 'file' WHEN track_id IS NOT NULL THEN 'token'
            ELSE 'none' END AS style,
       track_id, doc_id IS NOT NULL AS in_catalog, n_entries, n_listeners
FROM songs LEFT JOIN catalog USING (track_id)"""

LISTENER_CANDIDATES = f"""
WITH {CLUSTERED_CTE}, {_OWNED_CTE}
SELECT email, lists.track_id, cluster_id, count(*) AS n_seeds,
       bool_or(lists.track_id = owned.track_id) AS owned
FROM owned JOIN clustered USING (track_id) JOIN lists USING (cluster_id)
GROUP BY 1, 2, 3"""

LISTENER_RECOMMENDATIONS = (
    f"WITH {CLUSTERED_CTE}, {_OWNED_CTE}, {RECOMMENDED_CTE} SELECT * FROM recommended"
)

RETRAINED_RECOMMENDATIONS = f"""
WITH {CATALOG_CTE}, {refit_ctes("clustered")}, lists AS ({top_ten_sql("clustered")}), {_OWNED_CTE}, {RECOMMENDED_CTE}
SELECT *, {FILE_NAME} AS file_name FROM recommended"""

DOCUMENTS_WITH_RECOMMENDATIONS = f"""
SELECT doc_id, email, name, birthday, music, genres,
       IF(doc_id = min(doc_id) OVER (PARTITION BY email), coalesce(files, []), recommendations)
           AS recommendations
FROM listeners LEFT JOIN (
    SELECT email, list(file_name ORDER BY track_id) AS files
    FROM ({RETRAINED_RECOMMENDATIONS}) GROUP BY email) USING (email)"""

ANSWERED_PAGE_REQUESTS = f"""
WITH {CLUSTERED_CTE}, {REPLAYED_STORE_CTE},
requests AS (
    SELECT DISTINCT seq, asked.email,
           CASE WHEN coalesce(asked.email, '') = '' THEN 'signed_out'
                WHEN everyone.email IS NULL OR since >= seq THEN 'unknown' ELSE 'ok' END AS status
    FROM genre_changes asked LEFT JOIN everyone ON asked.email = everyone.email),
songs AS MATERIALIZED (SELECT email, seq AS since, {TOKEN_TRACK_ID} AS track_id FROM replayed),
owned AS (
    SELECT DISTINCT seq, track_id FROM requests JOIN songs USING (email)
    WHERE since IS NULL OR since < seq),
answers AS (
    SELECT seq, list(track_id ORDER BY track_id) AS track_ids
    FROM (SELECT DISTINCT seq, cluster_id FROM owned JOIN clustered USING (track_id))
    JOIN lists USING (cluster_id) ANTI JOIN owned USING (seq, track_id) GROUP BY seq)
SELECT seq, email, status, IF(status = 'ok', coalesce(track_ids, []), NULL) AS track_ids
FROM requests LEFT JOIN answers USING (seq)"""

RECOMMENDATION_COVERAGE = f"""
WITH {CLUSTERED_CTE}, {_OWNED_CTE}, {RECOMMENDED_CTE},
sizes AS (
    SELECT cluster_id, count(track_id) AS n_tracks
    FROM all_clusters LEFT JOIN clustered USING (cluster_id) GROUP BY 1)
SELECT cluster_id, n_tracks, count(track_id) AS n_recommendations,
       count(DISTINCT email) AS n_listeners, count(DISTINCT track_id) AS n_tracks_recommended,
       n_tracks_recommended / nullif(n_tracks, 0) AS coverage
FROM sizes LEFT JOIN recommended USING (cluster_id) GROUP BY 1, 2"""

GENRE_AFFINITY = f"""
WITH {CLUSTERED_CTE}, {LISTENERS_CTE},
holdings AS (
    SELECT email, cluster_id
    FROM (SELECT DISTINCT email, {SONG_TRACK_ID} AS track_id FROM entries)
    JOIN clustered USING (track_id)),
overall AS (
    SELECT cluster_id, count(*) / sum(count(*)) OVER () AS overall_share FROM holdings GROUP BY 1),
declared AS (SELECT DISTINCT email, unnest(genres) AS genre FROM people)
SELECT genre, cluster_id, count(DISTINCT email) AS n_listeners, count(*) AS n_holdings,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share, share / overall_share AS lift
FROM holdings JOIN declared USING (email) JOIN overall USING (cluster_id)
WHERE genre IN ('Rock', 'Pop', 'Jazz', 'Classical')
GROUP BY genre, cluster_id, overall_share"""
