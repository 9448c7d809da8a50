"""DuckDB reference queries for the listener store jobs."""

from tonegrove.plans.inputs_sql import LISTENERS_CTE

VALIDATED_SIGNUPS_CTE = r"""
forms AS (
    SELECT DISTINCT seq, email, name, birthday,
           CASE WHEN name || email || birthday || password IS NULL THEN 'missing_field'
                WHEN NOT regexp_matches(email, '^[^@]+@[^@]+\.[^@]+') THEN 'bad_email'
                WHEN length(password) < 8 THEN 'short_password' END AS fault
    FROM signups),
judged AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN email IN (SELECT email FROM listeners) THEN 'email_taken'
                WHEN seq > min(seq) OVER (PARTITION BY email, fault) THEN 'email_taken'
                ELSE 'accepted' END AS status
    FROM forms),
accepted AS (SELECT email, seq, name, birthday FROM judged WHERE status = 'accepted')"""

ALL_LISTENERS_CTE = f"""{LISTENERS_CTE}, {VALIDATED_SIGNUPS_CTE},
everyone AS (
    SELECT email, name, birthday, NULL::BIGINT AS since, coalesce(music, []) AS music,
           coalesce(genres, []) AS genres
    FROM people
    UNION ALL SELECT email, name, birthday, seq, [], [] FROM accepted)"""


def _libraries_sql(actions_sql: str) -> str:
    return f"""
    SELECT email, row_number() OVER (PARTITION BY email ORDER BY pos NULLS LAST, seq) - 1 AS pos,
           song, origin, seq
    FROM (SELECT *
          FROM (SELECT email, pos, song, 'stored' AS origin, NULL::BIGINT AS seq FROM entries
                UNION ALL
                SELECT DISTINCT email, NULL, song, kind, seq FROM {actions_sql}
                AND email <> '' AND song IS NOT NULL)
          QUALIFY origin <> 'play'
               OR row_number() OVER (PARTITION BY email, song ORDER BY pos NULLS LAST, seq) = 1)"""


_REGISTERED_LISTENER_ACTIONS = "library_actions JOIN people USING (email) WHERE kind IN"

LISTENER_DOCUMENTS = """
SELECT doc_id, email, name, birthday, music, genres, recommendations FROM listeners"""

ACTIVE_PROFILES = f"""
WITH {LISTENERS_CTE}
SELECT email, name, birthday FROM people
WHERE email <> '' AND email IN (SELECT email FROM library_actions)"""

STORED_LIBRARIES = f"WITH {LISTENERS_CTE} SELECT * FROM entries"

UNREGISTERED_EMAILS = """
SELECT email, count(*) FILTER (kind = 'play') AS n_plays, count(*) FILTER (kind = 'add') AS n_adds,
       count(*) FILTER (kind IS NULL) AS n_genre_changes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT email, seq, kind FROM library_actions UNION SELECT email, seq, NULL FROM genre_changes)
WHERE email <> '' AND email NOT IN (SELECT email FROM listeners)
GROUP BY email"""

SIGNUP_STATUSES = f"WITH {VALIDATED_SIGNUPS_CTE} SELECT seq, email, status FROM judged"

REGISTERED_LISTENERS = f"""
WITH {ALL_LISTENERS_CTE}
SELECT email, name, birthday, since IS NOT NULL AS is_new, len(music) AS n_songs,
       len(genres)::INTEGER AS n_genres
FROM everyone"""

CURRENT_GENRES = f"""
WITH {LISTENERS_CTE},
latest AS (
    SELECT email, max(seq) AS seq, arg_max(genres, seq) AS sent FROM genre_changes GROUP BY 1)
SELECT email, coalesce(sent, genres) AS genres, seq FROM people LEFT JOIN latest USING (email)"""

LIBRARIES_AFTER_ADDITIONS = f"""
WITH {LISTENERS_CTE}
SELECT * EXCLUDE (origin) FROM ({_libraries_sql(f"{_REGISTERED_LISTENER_ACTIONS} ('add')")})"""

LIBRARIES_AFTER_PLAYS = f"""
WITH {LISTENERS_CTE}
SELECT * EXCLUDE (origin) FROM ({_libraries_sql(f"{_REGISTERED_LISTENER_ACTIONS} ('play')")})"""

REPLAYED_LIBRARIES = f"""WITH {LISTENERS_CTE} {_libraries_sql(f"{_REGISTERED_LISTENER_ACTIONS} ('play', 'add')")}"""

REPLAYED_STORE_CTE = f"""{ALL_LISTENERS_CTE},
counted AS (
    SELECT * FROM library_actions JOIN everyone USING (email) WHERE since IS NULL OR seq > since),
replayed AS ({_libraries_sql("counted WHERE kind IN ('play', 'add')")}),
latest AS (
    SELECT email, arg_max(genre_changes.genres, seq) AS sent
    FROM genre_changes JOIN everyone USING (email)
    WHERE email <> '' AND (since IS NULL OR seq > since) GROUP BY 1)"""

REPLAYED_LISTENERS = f"""
WITH {REPLAYED_STORE_CTE},
ends AS (
    SELECT email, count(*) AS n_songs, last(song ORDER BY pos) AS last_song
    FROM replayed GROUP BY 1)
SELECT email, name, birthday, since IS NOT NULL AS is_new, coalesce(sent, genres) AS genres,
       coalesce(n_songs, 0) AS n_songs, last_song
FROM everyone LEFT JOIN ends USING (email) LEFT JOIN latest USING (email)"""
