"""Shared DuckDB CTEs for the catalog, clusters and listeners."""

# Patterns for Unicode whitespace and the track id formats used in songs and requests.
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_TOKEN_PATTERN = f"^[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]+([+-]?[0-9]{{1,18}})(?:[{_WHITESPACE_CHARS}]|$)"
TOKEN_TRACK_ID = f"TRY_CAST(regexp_extract(song, '{_TOKEN_PATTERN}', 1) AS BIGINT)"
FILE_TRACK_ID = r"TRY_CAST(regexp_extract(song, '^([0-9]{1,18})\.mp3$', 1) AS BIGINT)"
SONG_TRACK_ID = f"coalesce({FILE_TRACK_ID}, {TOKEN_TRACK_ID})"
IS_NUMERIC_TRACK_ID = "coalesce(regexp_full_match(track_id, '[0-9]{1,18}'), false)"
FILE_NAME = "printf('%06d.mp3', track_id)"


def is_valid_vector_sql(vector: str, n_dims: int) -> str:
    """Build a SQL predicate checking that a vector has exactly `n_dims` values, all finite."""
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"(len({vector}) = {n_dims} AND {finite_count} = {n_dims})"


def sq_distance(left: str, right: str) -> str:
    """Build a SQL expression for the squared Euclidean distance between two vectors."""
    return f"list_sum(list_transform({left}, lambda x, i: (x - {right}[i]) * (x - {right}[i])))"


def assign_clusters_sql(points: str) -> str:
    """Build a query assigning each row of `points` to its nearest center.

    `points` must have `scaled` and `centers` columns.
    """
    return f"""
    SELECT * EXCLUDE (centers),
           (list_position(distances, list_min(distances)) - 1)::INTEGER AS cluster_id,
           list_min(distances) AS sq_distance
    FROM (SELECT *, list_transform(centers, lambda c: {sq_distance("c", "scaled")}) AS distances
          FROM {points})"""


def top_ten_sql(clustered: str) -> str:
    """Build a query selecting the ten lowest track ids in each cluster."""
    return f"""
    SELECT cluster_id, track_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY track_id)::INTEGER AS rank
    FROM {clustered} QUALIFY rank <= 10"""


def refit_ctes(name: str, k: int = 10, training: str = "catalog") -> str:
    """Build CTEs that fit deterministic k-means on `training` and cluster `catalog` as `name`."""
    ctes = [
        f"""{name}_range AS (
            SELECT list(lo ORDER BY dim) AS lo, list(hi ORDER BY dim) AS hi
            FROM (SELECT dim, min(x) AS lo, max(x) AS hi
                  FROM (SELECT unnest(v) AS x, generate_subscripts(v, 1) AS dim FROM {training})
                  GROUP BY dim))""",
        f"""{name}_all AS MATERIALIZED (
            SELECT track_id, list_transform(v, lambda x, i:
                CASE WHEN hi[i] > lo[i] THEN (x - lo[i]) / (hi[i] - lo[i]) ELSE 0.5 END) AS scaled
            FROM catalog, {name}_range WHERE lo IS NOT NULL)""",
        f"""{name}_points AS MATERIALIZED (
            SELECT * FROM {name}_all WHERE track_id IN (SELECT track_id FROM {training}))""",
        f"""{name}_0 AS MATERIALIZED (
            SELECT row_number() OVER (ORDER BY track_id) - 1 AS cluster_id, scaled AS center,
                   1.0::DOUBLE AS moved
            FROM {name}_points ORDER BY track_id LIMIT {k})""",
    ]

    def with_centers(points: str, iteration: int) -> str:
        return f"{points}, (SELECT list(center ORDER BY cluster_id) AS centers FROM {name}_{iteration})"

    for iteration in range(20):
        ctes.append(f"""{name}_{iteration + 1} AS MATERIALIZED (
            SELECT cluster_id, coalesce(mean, center) AS center,
                   coalesce(sqrt({sq_distance("mean", "old.center")}), 0) AS moved
            FROM {name}_{iteration} AS old LEFT JOIN (
                SELECT cluster_id, list(x ORDER BY dim) AS mean
                FROM (SELECT cluster_id, dim, IF(min(x) = max(x), min(x), avg(x)) AS x
                      FROM (SELECT cluster_id, unnest(scaled) AS x,
                                   generate_subscripts(scaled, 1) AS dim
                            FROM ({assign_clusters_sql(with_centers(f"{name}_points", iteration))})
                            WHERE (SELECT max(moved) FROM {name}_{iteration}) > 1e-4)
                      GROUP BY cluster_id, dim)
                GROUP BY cluster_id) USING (cluster_id))""")
    ctes.append(
        f"{name} AS MATERIALIZED ({assign_clusters_sql(with_centers(f'{name}_all', 20))})"
    )
    return ",\n".join(ctes)


CATALOG_CTE = f"""
catalog AS (
    SELECT track_id::BIGINT AS track_id, min(doc_id) AS doc_id, arg_min(audio_features, doc_id) AS v
    FROM feature_docs WHERE {IS_NUMERIC_TRACK_ID} AND {is_valid_vector_sql("audio_features", 10)}
    GROUP BY 1)"""

SAVED_SCALING = "list_transform(v, lambda x, i: (x - lo[i]) / (hi[i] - lo[i]))"

CLUSTERED_CTE = f"""{CATALOG_CTE},
scaled_catalog AS (
    SELECT track_id, doc_id, {SAVED_SCALING} AS scaled, centers FROM catalog, saved_model),
clustered AS MATERIALIZED ({assign_clusters_sql("scaled_catalog")}),
lists AS ({top_ten_sql("clustered")}),
all_clusters AS (SELECT unnest(range(len(centers)))::INTEGER AS cluster_id FROM saved_model)"""

LISTENERS_CTE = """
people AS (
    SELECT * FROM listeners QUALIFY row_number() OVER (PARTITION BY email ORDER BY doc_id) = 1),
entries AS (
    SELECT email, generate_subscripts(music, 1) - 1 AS pos, unnest(music) AS song FROM people)"""

# Requires the `owned` (email, track_id), `clustered` and `lists` CTEs.
RECOMMENDED_CTE = """
recommended AS (
    SELECT email, track_id, cluster_id
    FROM (SELECT DISTINCT email, cluster_id FROM owned JOIN clustered USING (track_id))
    JOIN lists USING (cluster_id)
    ANTI JOIN owned USING (email, track_id))"""
