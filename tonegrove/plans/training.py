"""Jobs that train cluster models on the catalog and apply the saved model.

The catalog is each track's oldest document in `feature_docs` that has a numeric track id and ten
finite values. Fitted models are written to `saved_model`, which the serving jobs read.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, format_string, lit

from tonegrove.defaults import CATALOG_FEATURE_DIM, N_CLUSTERS, SEED
from tonegrove.functions.identifiers import in_sample
from tonegrove.functions.vectors import is_valid_vector, out_of_range, round_to_float32
from tonegrove.models import ClusterModel
from tonegrove.operators import clustering
from tonegrove.operators.catalog import audit_documents, build_catalog
from tonegrove.operators.evaluation import clustering_scores
from tonegrove.operators.feature_lines import parse_export_lines
from tonegrove.operators.recommend import rank_cluster_members
from tonegrove.operators.shapes import explode_vector
from tonegrove.plans import inputs
from tonegrove.plans.feature_store import load_csv_lines, export_documents_csv
from tonegrove.runtime import (
    generate_unique_name,
    materialize,
    create_small_dataframe,
    run_concurrently,
)
from tonegrove.sources.documents import Collection
from tonegrove.sources.model_tables import cluster_model_to_df
from tonegrove.sources.workspace import Workspace


def save_model(
    workspace: Workspace, model: ClusterModel, name: str = "saved_model"
) -> None:
    """Write a model as the next version of a table. Earlier versions stay readable."""
    workspace.save(name, cluster_model_to_df(workspace.spark, model))


def save_model_and_catalog(
    workspace: Workspace,
    model: ClusterModel,
    catalog: DataFrame,
    origin: str | None = None,
) -> DataFrame:
    """Write `saved_model`, then `clustered_catalog`, and return the catalog read from storage.

    `origin` identifies the catalog's source when it is not the workspace's feature store.
    """
    save_model(workspace, model)
    tag = inputs.catalog_tag(origin or workspace.version("feature_docs"), model)
    return workspace.table("clustered_catalog").replace(
        clustering.apply_model(catalog, model), tag
    )


def report_scores(workspace: Workspace, clustered: DataFrame) -> Row:
    """Report the silhouette score and WSSSE as `clustering_scores`, and return them."""
    return workspace.report("clustering_scores", clustering_scores(clustered))[0]


def fit_and_save_seeded(
    workspace: Workspace,
    catalog: DataFrame,
    k: int,
    seed: int,
    origin: str | None = None,
) -> DataFrame:
    """Fit seeded k-means on vectors rounded to float32, then call `save_model_and_catalog`."""
    rounded_features = round_to_float32("audio_features", CATALOG_FEATURE_DIM)
    catalog = materialize(catalog.withColumn("audio_features", rounded_features))
    return save_model_and_catalog(
        workspace, clustering.fit_seeded(catalog, k, seed), catalog, origin
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Min-max scale each catalog feature to [0, 1]. Writes the fitted ranges to `scaler`."""
    workspace = Workspace(spark, data_dir, out_dir)
    catalog = inputs.read_training_catalog(workspace)
    scaler = clustering.fit_scaler(catalog)
    save_model(workspace, ClusterModel(scaler, np.empty(0), "scaler"), "scaler")
    scaled = clustering.scale_features(catalog, scaler).select("track_id", "scaled")
    return explode_vector(scaled, "scaled", "scaled")


def train_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = N_CLUSTERS,
    seed: int = SEED,
    source: Collection | None = None,
) -> DataFrame:
    """Export the feature store or the `source` collection, fit `k` clusters and evaluate them.

    The export records exactly what the model was trained on. Writes `feature_export`,
    `rejected_documents`, `saved_model`, `clustered_catalog` and `clustering_scores`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    exported = materialize(
        export_documents_csv(spark, data_dir, workspace.out_dir, source=source)
    )

    def save_rejected_documents() -> None:
        workspace.save(
            "rejected_documents", audit_documents(exported).filter("status <> 'ok'")
        )

    def fit() -> DataFrame:
        return fit_and_save_seeded(
            workspace,
            build_catalog(exported),
            k,
            seed,
            source and generate_unique_name(),
        )

    clustered, _ = run_concurrently(spark, fit, save_rejected_documents)
    scores = report_scores(workspace, clustered)
    score_cols = [
        lit(scores[name]).cast("double").alias(name) for name in ("wssse", "silhouette")
    ]
    return clustered.select("track_id", "cluster_id", "sq_distance", *score_cols)


def kmeans_reproducible(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster the catalog deterministically on any Spark deployment. Writes `saved_model`."""
    workspace = Workspace(spark, data_dir, out_dir)
    catalog = inputs.read_training_catalog(workspace)
    model = clustering.fit_reproducible(catalog, k)
    save_model(workspace, model)
    return clustering.apply_model(catalog, model).select(
        "track_id", "cluster_id", "sq_distance"
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Warm-start k-means from the saved model's centers to keep cluster ids stable.

    Writes the next version of `saved_model` and returns each center's shift per dimension.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    old_model = inputs.saved_model(workspace)
    scaled = materialize(
        inputs.read_scaled_catalog(workspace, old_model).select("scaled")
    )
    [centers] = clustering.refine_centers(scaled, [old_model.centers])
    save_model(workspace, replace(old_model, centers=centers))

    rows = [
        (*idx, value, value - old_model.centers[idx])
        for idx, value in np.ndenumerate(centers)
    ]
    shifts = create_small_dataframe(
        spark, rows, "cluster_id int, dim int, center double, shift double"
    )
    sizes = (
        clustering.assign_nearest_center(scaled, centers).groupBy("cluster_id").count()
    )
    cluster_stats = shifts.join(
        sizes.withColumnRenamed("count", "n_tracks"), "cluster_id", "left"
    )
    return cluster_stats.fillna(0, ["n_tracks"])


def train_on_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = SEED,
    k: int = N_CLUSTERS,
) -> DataFrame:
    """Fit on a deterministic sample to reduce cost, then assign clusters to the full catalog."""
    is_sampled = in_sample(format_string("%06d", "track_id"), fraction, seed).alias(
        "in_sample"
    )
    catalog = inputs.read_catalog(Workspace(spark, data_dir))
    catalog = materialize(catalog.select("track_id", is_sampled, "audio_features"))
    model = clustering.fit_reproducible(catalog.filter("in_sample"), k)
    clustered = clustering.apply_model(catalog, model)
    return clustered.select("track_id", "in_sample", "cluster_id", "sq_distance")


def assign_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every catalog track to a cluster using the saved model.

    Writes `clustered_catalog` with the scaled vectors, partitioned by cluster. The serving jobs
    reuse it until the model or the feature store changes.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    model = inputs.saved_model(workspace)
    table = workspace.table("clustered_catalog")
    tag = inputs.catalog_tag(workspace.version("feature_docs"), model)
    clustered = table.replace(inputs.clustered_catalog(workspace, model), tag)
    return clustered.select("track_id", "doc_id", "cluster_id", "sq_distance")


def cluster_members(
    spark: SparkSession, data_dir: str, *, cluster_id: int | None = None
) -> DataFrame:
    """Rank the tracks of each cluster, or only `cluster_id`, by ascending distance to the center.

    If the stored `clustered_catalog` is up to date, selecting one cluster reads only its partition.
    """
    return rank_cluster_members(
        inputs.clustered_catalog(Workspace(spark, data_dir)), cluster_id
    )


def predict_clusters(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Apply the saved model to training exports, flagging vectors outside the scaler's range."""
    workspace = Workspace(spark, data_dir)
    model = inputs.saved_model(workspace)
    parsed = parse_export_lines(load_csv_lines(workspace, "export", csv_dir))
    vectors = parsed.withColumn(
        "audio_features", col("audio_features").cast("array<double>")
    )
    valid_vectors = vectors.filter(
        is_valid_vector("audio_features", CATALOG_FEATURE_DIM)
    )
    is_out_of_range = out_of_range("audio_features", model.scaler).alias("out_of_range")
    predictions = clustering.apply_model(valid_vectors, model)
    return predictions.select(
        "line_id", "track_id", "cluster_id", "sq_distance", is_out_of_range
    )
