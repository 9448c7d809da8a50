"""DuckDB reference queries for the corpus jobs."""

_TRACKS_CTE = r"""
tracks AS (
    SELECT *, regexp_extract(path, '([^/]*)\.mp3$', 1) AS track_id
    FROM audio_files WHERE ends_with(path, '.mp3'))"""

AUDIO_TRACKS = f"""
WITH {_TRACKS_CTE}
SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, track_id,
       octet_length(content) AS n_bytes
FROM tracks"""

FOLDER_ENTRIES = """
SELECT coalesce(array_to_string(pieces[1:depth - 1], '/'), '') AS folder, name,
       bool_or(depth < len(pieces)) AS is_folder
FROM (SELECT pieces, unnest(pieces) AS name, generate_subscripts(pieces, 1) AS depth
      FROM (SELECT string_split(path, '/') AS pieces FROM audio_files))
GROUP BY 1, 2"""

SAMPLED_TRACKS = f"""
WITH {_TRACKS_CTE}
SELECT path, track_id, size_bytes FROM tracks
WHERE ('0x' || left(md5('1:' || track_id), 8))::BIGINT < 0.1 * 4294967296"""

AUDIO_FEATURE_RECONCILIATION = f"""
WITH {_TRACKS_CTE},
sides AS (
    SELECT track_id, true AS is_file FROM tracks
    UNION ALL SELECT track_id, false FROM feature_docs WHERE track_id IS NOT NULL)
SELECT regexp_replace(track_id, '^0*([0-9]+)$', '\\1') AS track_id,
       count(*) FILTER (is_file) AS n_files, count(*) FILTER (NOT is_file) AS n_docs,
       CASE WHEN n_docs = 0 THEN 'no_features' WHEN n_files = 0 THEN 'no_audio'
            ELSE 'both' END AS status
FROM sides GROUP BY 1"""
