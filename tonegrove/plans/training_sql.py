"""DuckDB reference queries for the training jobs that do not use random initialization."""

from tonegrove.plans.feature_store_sql import EXPORT_LINES
from tonegrove.plans.inputs_sql import (
    CATALOG_CTE,
    CLUSTERED_CTE,
    SAVED_SCALING,
    assign_clusters_sql,
    refit_ctes,
    is_valid_vector_sql,
)

UNIT_SCALED = f"""
WITH {CATALOG_CTE},
cells AS (
    SELECT track_id, (generate_subscripts(v, 1) - 1)::INTEGER AS dim, unnest(v) AS x FROM catalog)
SELECT track_id, dim,
       coalesce((x - min(x) OVER d) / nullif(max(x) OVER d - min(x) OVER d, 0), 0.5) AS scaled
FROM cells WINDOW d AS (PARTITION BY dim)"""

REPRODUCIBLE_CLUSTERS = f"""
WITH {CATALOG_CTE}, {refit_ctes("fit")}
SELECT track_id, cluster_id, sq_distance FROM fit"""

SAMPLE_TRAINED_CLUSTERS = f"""
WITH {CATALOG_CTE},
drawn AS (
    SELECT * FROM catalog
    WHERE ('0x' || left(md5(printf('1:%06d', track_id)), 8))::BIGINT < 0.1 * 4294967296),
{refit_ctes("fit", training="drawn")}
SELECT track_id, track_id IN (SELECT track_id FROM drawn) AS in_sample, cluster_id, sq_distance
FROM fit"""

SAVED_CLUSTERS = f"WITH {CLUSTERED_CTE} SELECT track_id, doc_id, cluster_id, sq_distance FROM clustered"

CLUSTER_MEMBERS = f"""
WITH {CLUSTERED_CTE}
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY sq_distance, track_id) - 1 AS pos,
       track_id, sq_distance
FROM clustered"""

PREDICTED_CLUSTERS = f"""
WITH queries AS (
    SELECT line_id, track_id, centers, {SAVED_SCALING} AS scaled,
           list_bool_or(list_transform(v, lambda x, i: x < lo[i] OR x > hi[i])) AS out_of_range
    FROM (SELECT *, features::DOUBLE[] AS v FROM ({EXPORT_LINES})), saved_model
    WHERE {is_valid_vector_sql("v", 10)})
SELECT line_id, track_id, cluster_id, sq_distance, out_of_range FROM ({assign_clusters_sql("queries")})"""
