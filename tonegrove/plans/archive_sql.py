"""DuckDB reference queries for the archive jobs that do not require eigenvectors."""

from tonegrove.plans.inputs_sql import is_valid_vector_sql

_BATCHES_CTE = f"""
batches AS (
    SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // 1000 AS batch_id
    FROM raw_features WHERE {is_valid_vector_sql("features", 15)}),
cells AS (
    SELECT row_id, track_id, batch_id, (generate_subscripts(features, 1) - 1)::INTEGER AS dim,
           unnest(features) AS x
    FROM batches),
overall AS (
    SELECT dim, avg(x) AS mean, IF(min(x) < max(x), stddev_pop(x), NULL) AS deviation
    FROM cells GROUP BY dim)"""

Z_SCORES = f"""
WITH {_BATCHES_CTE}
SELECT row_id, dim, track_id, coalesce((x - mean) / deviation, 0) AS z
FROM cells JOIN overall USING (dim)"""

BATCH_MEMBERS = f"WITH {_BATCHES_CTE} SELECT row_id, track_id, batch_id FROM batches"

BATCH_DRIFT = f"""
WITH {_BATCHES_CTE}
SELECT batch_id, dim, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       (avg(x) - mean) / deviation AS mean_shift, stddev_pop(x) / deviation AS spread_ratio
FROM cells JOIN overall USING (dim)
GROUP BY batch_id, dim, mean, deviation"""
