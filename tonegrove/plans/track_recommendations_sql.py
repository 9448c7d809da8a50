"""DuckDB reference queries for the track recommendation jobs. Neighbour search is brute force."""

from tonegrove.plans.inputs_sql import (
    CLUSTERED_CTE,
    FILE_NAME,
    refit_ctes,
    sq_distance,
    top_ten_sql,
    is_valid_vector_sql,
)

_REQUESTS_CTE = f"""{CLUSTERED_CTE},
requests AS (
    SELECT DISTINCT request_id,
           TRY_CAST(regexp_extract(track_id, '^ *([+-]?[0-9]{{1,18}}) *$', 1) AS BIGINT) AS track_id
    FROM track_requests),
seeds AS (SELECT * FROM clustered WHERE track_id IN (SELECT track_id FROM requests))"""


def _neighbours_sql(join_condition: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY sq_distance, track_id)::INTEGER
                  AS rank
    FROM (SELECT s.track_id AS seed_id, t.track_id, t.cluster_id,
                 {sq_distance("s.scaled", "t.scaled")} AS sq_distance
          FROM seeds s JOIN clustered t ON s.track_id <> t.track_id AND {join_condition})
    QUALIFY rank <= 10"""


REQUESTED_VECTORS = f"""
WITH {_REQUESTS_CTE}
SELECT track_id, (generate_subscripts(scaled, 1) - 1)::INTEGER AS dim, unnest(scaled) AS scaled,
       n_requests
FROM clustered
JOIN (SELECT track_id, count(*) AS n_requests FROM requests GROUP BY 1) USING (track_id)"""

CLUSTER_LISTS = f"""
WITH {CLUSTERED_CTE}
SELECT cluster_id, rank, track_id, {FILE_NAME} AS file_name FROM lists"""

ANSWERED_REQUESTS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, rank, requests.track_id AS seed_id, cluster_id, lists.track_id
FROM requests JOIN clustered USING (track_id) JOIN lists USING (cluster_id)"""

ITEM_RECOMMENDATIONS = f"""
WITH catalog AS (
    SELECT vec_id AS track_id, embedding::DOUBLE[] AS v
    FROM embeddings WHERE {is_valid_vector_sql("embedding", 64)}),
{refit_ctes("fit")}
SELECT fit.track_id AS seed_id, rank, cluster_id, lists.track_id
FROM fit JOIN ({top_ten_sql("fit")}) AS lists USING (cluster_id)"""

NEAREST_IN_CLUSTER = f"""
WITH {_REQUESTS_CTE}
SELECT seed_id, rank, track_id, sq_distance FROM ({_neighbours_sql("s.cluster_id = t.cluster_id")})"""

RECALL_BY_PROBES = f"""
WITH {_REQUESTS_CTE},
probe_order AS (
    SELECT seed_id, cluster_id,
           row_number() OVER (PARTITION BY seed_id ORDER BY d, cluster_id) AS probe
    FROM (SELECT track_id AS seed_id, generate_subscripts(distances, 1) - 1 AS cluster_id,
                 unnest(distances) AS d
          FROM seeds)),
pairs AS (SELECT probe FROM ({_neighbours_sql("true")}) JOIN probe_order USING (seed_id, cluster_id))
SELECT n_probes, (SELECT count(*) FROM seeds) AS n_seeds, count(probe) AS n_neighbours,
       count(*) FILTER (probe <= n_probes) AS n_found, n_found / nullif(n_neighbours, 0) AS recall
FROM (VALUES (1), (2), (3)) AS probes(n_probes) LEFT JOIN pairs ON true
GROUP BY n_probes"""
