"""DuckDB batch query that reproduces the final result of the listener service."""

from tonegrove.plans.listener_store_sql import REPLAYED_STORE_CTE

SERVED_LISTENER_FIELDS = f"""
WITH {REPLAYED_STORE_CTE},
last_plays AS (
    SELECT email, [arg_max(song, seq)] AS played FROM counted
    WHERE kind = 'play' AND email <> '' AND song IS NOT NULL GROUP BY email),
fields AS (
    SELECT email, 'name' AS field, [name] AS texts FROM everyone
    UNION ALL SELECT email, 'birthday', [birthday] FROM everyone
    UNION ALL SELECT email, 'genres', coalesce(sent, genres)
        FROM everyone LEFT JOIN latest USING (email)
    UNION ALL SELECT email, 'recommendations', coalesce(played, recommendations)
        FROM people FULL JOIN last_plays USING (email))
SELECT email, field, generate_subscripts(texts, 1) - 1 AS pos, unnest(texts) AS value FROM fields
UNION ALL SELECT email, 'music', pos, song FROM replayed"""
