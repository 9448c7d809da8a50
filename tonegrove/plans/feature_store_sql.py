"""DuckDB SQL equivalents of the feature store jobs."""

from tonegrove.plans.inputs_sql import (
    CATALOG_CTE,
    IS_NUMERIC_TRACK_ID,
    is_valid_vector_sql,
)

_FIELD_PATTERN = '("[^"]*"|[^",]*)'
_NUMBER_PATTERN = (
    r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)"
)


def _parse_lines_sql(folder: str, line_pattern: str, id_group: int) -> str:
    return f"""
    SELECT line_id, line, well_formed, track_id,
           list_bool_and(list_transform(pieces, lambda p: regexp_full_match(p, '{_NUMBER_PATTERN}')))
               AS parses,
           list_transform(pieces, lambda p: TRY_CAST(p AS DOUBLE)) AS v
    FROM (SELECT line_id, line, regexp_matches(line, '{line_pattern}') AS well_formed,
                 trim(regexp_extract(line, '{line_pattern}', {id_group}), '"') AS track_id,
                 trim(trim(regexp_extract(line, '{line_pattern}', {id_group + 1}), '"'), '[]') AS body,
                 list_transform(string_split(body, ','), lambda p: trim(p, ' ')) AS pieces
          FROM feature_csv_lines WHERE starts_with(file_name, '{folder}/'))"""


EXPORT_LINES = f"""
SELECT line_id,
       CASE WHEN NOT well_formed THEN 'bad_line' WHEN NOT {IS_NUMERIC_TRACK_ID} THEN 'bad_track'
            WHEN NOT parses THEN 'bad_vector' ELSE 'ok' END AS status,
       IF(status = 'ok', TRY_CAST(track_id AS BIGINT), NULL) AS track_id,
       IF(status = 'ok',
          list_transform(v, lambda x: coalesce(TRY_CAST(x AS FLOAT), sign(x) * 'inf'::FLOAT)),
          NULL) AS features
FROM ({_parse_lines_sql("export", f"^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$", 2)})
WHERE line NOT IN ('', '_id,track_id,audio features')"""

_ACCEPTED_LINES_CTE = f"""
accepted AS (
    SELECT * FROM ({_parse_lines_sql("batch", f"^{_FIELD_PATTERN},{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?$", 1)})
    WHERE well_formed AND track_id <> '' AND parses)"""

DOCUMENT_STATUSES = f"""
WITH {CATALOG_CTE},
numbered AS (SELECT *, IF({IS_NUMERIC_TRACK_ID}, TRY_CAST(track_id AS BIGINT), NULL) AS n FROM feature_docs)
SELECT d.doc_id,
       CASE WHEN n IS NULL THEN 'bad_track' WHEN audio_features IS NULL THEN 'no_vector'
            WHEN len(audio_features) <> 10 THEN 'wrong_length'
            WHEN NOT {is_valid_vector_sql("audio_features", 10)} THEN 'not_finite'
            WHEN d.doc_id <> c.doc_id THEN 'duplicate' ELSE 'ok' END AS status,
       n AS track_id, c.doc_id AS kept_doc_id
FROM numbered d LEFT JOIN catalog c ON c.track_id = n"""

EXPORTED_DOCUMENTS = """
SELECT doc_id, nullif(track_id, '') AS track_id, audio_features FROM feature_docs"""

BATCH_RECORDS = (
    "SELECT nullif(track_id, '') AS track_id, audio_features FROM feature_docs"
)

# The store generates the ids of appended documents, so they are null here.
APPENDED_STORE = f"""
WITH {_ACCEPTED_LINES_CTE}
SELECT doc_id, NULL::BIGINT AS line_id, track_id, audio_features FROM feature_docs
UNION ALL SELECT NULL, line_id, track_id, v FROM accepted"""

MERGED_STORE = f"""
WITH {CATALOG_CTE}, {_ACCEPTED_LINES_CTE},
changes AS (
    SELECT track_id::BIGINT AS track_id, max(line_id) AS line_id, arg_max(v, line_id) AS v
    FROM accepted WHERE {IS_NUMERIC_TRACK_ID} AND {is_valid_vector_sql("v", 10)} GROUP BY 1)
SELECT track_id,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome,
       line_id, coalesce(changes.v, catalog.v) AS audio_features
FROM catalog FULL JOIN changes USING (track_id)"""
