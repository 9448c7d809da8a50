"""DuckDB batch queries that reproduce the final results of the activity streams."""

from tonegrove.plans.inputs_sql import CLUSTERED_CTE, SONG_TRACK_ID

MESSAGES = f"""
records AS (
    SELECT DISTINCT *, TRY(decode(msg_key)) AS email, TRY(decode(msg_value)) AS song
    FROM play_messages),
plays AS (
    SELECT *, {SONG_TRACK_ID} AS track_id FROM records WHERE email IS NOT NULL AND song IS NOT NULL),
latest AS (
    SELECT email, song, msg_partition, msg_offset FROM plays
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY msg_offset DESC, msg_partition DESC) = 1)
"""

PUBLISHED_PLAYS = """
SELECT DISTINCT seq, encode(email) AS msg_key, encode(song) AS msg_value
FROM library_actions WHERE kind = 'play' AND email <> '' AND song IS NOT NULL"""

DECODED_RECORDS = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset,
       CASE WHEN msg_key IS NULL THEN 'null_key' WHEN email IS NULL THEN 'bad_key'
            WHEN msg_value IS NULL THEN 'null_value' WHEN song IS NULL THEN 'bad_value'
            ELSE 'ok' END AS status,
       IF(status = 'ok', email, NULL) AS email, IF(status = 'ok', song, NULL) AS song, sent_at
FROM records"""

LATEST_PLAYS = f"WITH {MESSAGES} SELECT * FROM latest"

ANSWERED_PLAYS = f"""
WITH {CLUSTERED_CTE}, {MESSAGES}
SELECT msg_partition, msg_offset, email, track_id AS seed_id, track_ids
FROM plays JOIN clustered USING (track_id)
JOIN (SELECT cluster_id, list(track_id ORDER BY rank) AS track_ids FROM lists GROUP BY 1)
USING (cluster_id)"""

HOURLY_PLAY_COUNTS = f"""
WITH {CLUSTERED_CTE}, {MESSAGES}
SELECT date_trunc('hour', sent_at) AS hour_start, coalesce(cluster_id, -1) AS cluster_id,
       count(*) AS n_plays, count(DISTINCT email) AS n_emails
FROM plays LEFT JOIN clustered USING (track_id)
GROUP BY 1, 2"""
