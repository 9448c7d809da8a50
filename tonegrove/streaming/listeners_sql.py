"""DuckDB batch queries that reproduce the final results of the listener streams."""

from tonegrove.plans.inputs_sql import (
    CLUSTERED_CTE,
    FILE_NAME,
    LISTENERS_CTE,
    RECOMMENDED_CTE,
    SONG_TRACK_ID,
)
from tonegrove.plans.listener_store_sql import VALIDATED_SIGNUPS_CTE, REPLAYED_LIBRARIES
from tonegrove.streaming.activity_sql import MESSAGES

CREATED_LISTENERS = f"WITH {VALIDATED_SIGNUPS_CTE} SELECT * FROM accepted"

LAST_SONG_RECOMMENDATIONS = f"""
WITH {LISTENERS_CTE}, {MESSAGES}
SELECT email, IF(song IS NULL, recommendations, [song]) AS recommendations,
       song IS NOT NULL AS updated
FROM people LEFT JOIN latest USING (email)"""

LIVE_RECOMMENDATIONS = f"""
WITH {CLUSTERED_CTE}, {LISTENERS_CTE}, {MESSAGES},
owned AS (
    SELECT email, track_id FROM plays WHERE email IN (SELECT email FROM people)
    UNION SELECT email, {SONG_TRACK_ID} FROM entries WHERE email IN (SELECT email FROM plays)),
{RECOMMENDED_CTE}
SELECT email, track_id, {FILE_NAME} AS file_name FROM recommended"""

SONG_COPIES = f"""
SELECT email, song, count(*) AS copies, first(seq ORDER BY pos) AS first_seq
FROM ({REPLAYED_LIBRARIES}) WHERE song IS NOT NULL GROUP BY 1, 2"""
