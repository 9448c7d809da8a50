"""Jobs that extract audio features and reduce their dimensionality for training.

Every job reads the `audio_files` table, or the directory tree under `audio_root` if provided, and
records skipped files in `audio_failures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tonegrove.defaults import BATCH_SIZE
from tonegrove.functions.identifiers import new_document_id
from tonegrove.kernels.sound import Analysis
from tonegrove.operators import audio, reduction
from tonegrove.operators.catalog import assign_document_ids
from tonegrove.operators.shapes import explode_vector
from tonegrove.plans import inputs
from tonegrove.plans.archive import read_valid_archive
from tonegrove.plans.resumable import extract_incrementally
from tonegrove.runtime import materialize, run_concurrently
from tonegrove.sources.documents import Collection
from tonegrove.sources.feature_csv import to_batch_rows, batch_table
from tonegrove.sources.model_tables import load_projection, projection_to_df
from tonegrove.sources.tables import Table
from tonegrove.sources.workspace import Workspace


def _feature_csv_table(workspace: Workspace) -> Table:
    return batch_table(workspace.spark, f"{workspace.out_dir}/feature_csv")


def _with_document_ids(reduced: DataFrame) -> DataFrame:
    return reduced.withColumn("doc_id", new_document_id(xxhash64("path")))


def _explode_scores(documents: DataFrame, *extra_cols: str) -> DataFrame:
    scores = explode_vector(
        documents.filter("path IS NOT NULL"), "audio_features", "score"
    )
    return scores.select("path", "dim", "track_id", *extra_cols, "score")


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    batch_size: int = BATCH_SIZE,
    target: Collection | None = None,
) -> DataFrame:
    """Extract features and reduce them in path-ordered batches, fitting one projection per batch.

    Appends to `feature_docs`, its headerless copy `feature_csv` and the `target` collection.
    Raw vectors are committed incrementally to `extractions` and batched afterwards, so a restart
    skips committed files and produces the same batches. Files added to the corpus later form new
    batches. Scores are not comparable across batches; use `build_feature_table_global` for
    comparable scores.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job_name = "build_feature_table"
    store = workspace.appendable("feature_docs")
    csv_table = _feature_csv_table(workspace)
    existing = store.read().union(workspace.table("superseded_documents").read())

    def filter_new_files(files: DataFrame) -> DataFrame:
        return files.join(existing.select("path").dropna(), "path", "left_anti")

    def write_batches() -> None:
        next_batch_id = existing.selectExpr("coalesce(max(batch_id) + 1, 0)").first()[0]
        vectors = audio.filter_decoded(results).select("path", "track_id", "features")
        batches = reduction.with_batches(vectors, "path", batch_size, next_batch_id)
        documents = assign_document_ids(
            reduction.project_each_batch(batches), xxhash64("path"), existing
        )
        store.append(documents, f"{job_name}-{len(store.tags())}")
        # Iterate over every run's part to backfill any that an interrupted run did not copy.
        for tag in (tag for tag in store.tags() if tag.startswith(job_name)):
            csv_table.append(to_batch_rows(store.read_part(tag)), tag)
        if target:
            target.insert_missing(store.read().filter("batch_id IS NOT NULL"))

    results = filter_new_files(
        extract_incrementally(
            workspace, job_name, filter_new_files, audio_root, analysis
        )
    )
    failed = audio.filter_failed(results)
    run_concurrently(
        spark, write_batches, lambda: workspace.save("audio_failures", failed)
    )
    return _explode_scores(store.read(), "batch_id")


def write_global_features(
    workspace: Workspace, files: DataFrame, analysis: Analysis, tag: str | None = None
) -> DataFrame:
    """Extract features from `files`, reduce them with one projection and return `feature_docs`.

    The documents are written last, so their `tag` marks the whole stage as complete.
    """
    spark = workspace.spark
    results = materialize(audio.feature_vectors(files, analysis))
    vectors = audio.filter_decoded(results)
    projection = reduction.fit_projection(vectors)
    documents = _with_document_ids(reduction.project(vectors, projection))
    run_concurrently(
        spark,
        lambda: workspace.save("audio_failures", audio.filter_failed(results)),
        lambda: workspace.save("projection", projection_to_df(spark, projection)),
        lambda: _feature_csv_table(workspace).replace(to_batch_rows(documents)),
    )
    return workspace.table("feature_docs").replace(documents, tag)


def build_feature_table_global(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
) -> DataFrame:
    """Extract features and reduce them with one global projection, so all tracks are comparable.

    Overwrites `feature_docs` and its headerless copy `feature_csv`, and writes the fitted
    `projection` for reuse on new tracks.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    files = inputs.read_audio_for_decoding(workspace, audio_root)
    return _explode_scores(write_global_features(workspace, files, analysis))


def project_new_audio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
    use_saved: bool = False,
) -> DataFrame:
    """Project audio files into an archive's feature space without including them in the fit.

    Fits on `raw_features` and writes `projection`. If `use_saved` is set, applies the `projection`
    that an earlier job saved in the data directory instead.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def load_or_fit_projection() -> DataFrame:
        if use_saved:
            return workspace.read("projection")
        projection = reduction.fit_projection(read_valid_archive(workspace))
        return workspace.save("projection", projection_to_df(spark, projection))

    def extract_vectors() -> DataFrame:
        files = inputs.read_audio_for_decoding(workspace, audio_root)
        results = materialize(audio.feature_vectors(files, analysis))
        workspace.save("audio_failures", audio.filter_failed(results))
        return audio.filter_decoded(results)

    projection_df, vectors = run_concurrently(
        spark, load_or_fit_projection, extract_vectors
    )
    return _explode_scores(reduction.project(vectors, load_projection(projection_df)))
