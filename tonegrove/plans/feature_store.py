"""Jobs that validate, export and load the `feature_docs` feature store.

CSV ingestion jobs read the `feature_csv_lines` table, or the files under `csv_dir` if provided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string

from tonegrove.functions.feature_text import restore_feature_text
from tonegrove.operators.catalog import (
    audit_documents,
    upsert_documents,
    filter_valid_documents,
    assign_document_ids,
)
from tonegrove.operators.feature_lines import (
    parse_batch_lines,
    parse_export_lines,
    rejected_lines,
)
from tonegrove.runtime import materialize, run_concurrently
from tonegrove.sources import feature_csv
from tonegrove.sources.documents import Collection
from tonegrove.sources.workspace import Workspace


def load_csv_lines(workspace: Workspace, folder: str, csv_dir: str | None) -> DataFrame:
    """Read CSV lines from `csv_dir` if provided, else from `feature_csv_lines` under `folder`."""
    if csv_dir:
        return feature_csv.read_csv_lines(workspace.spark, csv_dir)
    return workspace.read("feature_csv_lines").filter(
        col("file_name").startswith(f"{folder}/")
    )


def validate_feature_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check for invalid ids, invalid vectors and duplicate tracks before training.

    Writes `accepted_documents` and `rejected_documents`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    audited = materialize(audit_documents(workspace.read("feature_docs")))
    accepted, rejected = workspace.save_all(
        accepted_documents=audited.filter("status = 'ok'"),
        rejected_documents=audited.filter("status <> 'ok'"),
    )
    all_documents = accepted.unionByName(rejected)
    return all_documents.selectExpr(
        "doc_id", "status", "track_number AS track_id", "kept_doc_id"
    )


def export_documents_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: Collection | None = None,
) -> DataFrame:
    """Export a full snapshot of the store as a training CSV and return the documents read back.

    Overwrites `feature_export`, preserving every document at full precision. If `source` is
    provided, that collection is exported instead of `feature_docs`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    export_table = feature_csv.export_table(
        spark, f"{workspace.out_dir}/feature_export"
    )
    documents = source.read(spark) if source else workspace.read("feature_docs")
    exported_rows = export_table.replace(feature_csv.to_export_rows(documents))
    return feature_csv.from_export_rows(exported_rows)


def append_features_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Append the store's track ids and vectors to the headerless `feature_csv`, and read it back.

    The append is idempotent for a given `load_id`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    csv_table = feature_csv.batch_table(spark, f"{workspace.out_dir}/feature_csv")
    csv_table.append(feature_csv.to_batch_rows(workspace.read("feature_docs")), load_id)
    return csv_table.read().withColumn(
        "audio_features", restore_feature_text("audio_features")
    )


def read_features_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse training exports into numeric track ids and float32 vectors. Writes `rejected_lines`."""
    workspace = Workspace(spark, data_dir, out_dir)
    parsed = materialize(
        parse_export_lines(load_csv_lines(workspace, "export", csv_dir))
    )
    workspace.save("rejected_lines", rejected_lines(parsed))
    return parsed.selectExpr(
        "line_id", "status", "track_id", "audio_features AS features"
    )


def append_batch_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append well-formed lines from headerless batch files to the store without deduplicating.

    Appends to `feature_docs` and writes `rejected_lines`. The append is idempotent for a given
    `load_id`. Returns the full store, in which each loaded document has its source `line_id` and
    a `doc_id` greater than all previous ones.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store, parsed = run_concurrently(
        spark,
        lambda: workspace.continued("feature_docs"),
        lambda: materialize(
            parse_batch_lines(load_csv_lines(workspace, "batch", csv_dir))
        ),
    )
    documents = assign_document_ids(
        parsed.filter("status = 'ok'"), "line_id", store.read()
    )
    run_concurrently(
        spark,
        lambda: store.append(documents, load_id),
        lambda: workspace.save("rejected_lines", rejected_lines(parsed)),
    )
    return store.read().select("doc_id", "line_id", "track_id", "audio_features")


def upsert_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert batch files into the catalog, leaving exactly one current vector per track.

    Overwrites `feature_docs` and writes `rejected_lines`. No document is dropped: those excluded
    from the catalog are left unchanged, and duplicates move to `superseded_documents`. Upserting
    the same lines again leaves the vectors unchanged.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    lines = load_csv_lines(workspace, "batch", csv_dir)
    parsed, audited = run_concurrently(
        spark,
        lambda: materialize(parse_batch_lines(lines, for_catalog=True)),
        lambda: materialize(audit_documents(workspace.read("feature_docs"))),
    )
    catalog = audited.filter("status = 'ok'").withColumnRenamed("track_id", "spelling")
    changes = assign_document_ids(filter_valid_documents(parsed), "line_id", audited)
    merged = materialize(
        upsert_documents(catalog.withColumnRenamed("track_number", "track_id"), changes)
    )

    formatted = merged.withColumn(
        "track_id", coalesce("spelling", format_string("%06d", "track_id"))
    )
    invalid_documents = audited.filter("status NOT IN ('ok', 'duplicate')")
    superseded = workspace.table("superseded_documents")
    superseded.append(
        audited.filter("status = 'duplicate'"), workspace.version("feature_docs")
    )
    documents = formatted.unionByName(invalid_documents, allowMissingColumns=True)
    workspace.save_all(feature_docs=documents, rejected_lines=rejected_lines(parsed))
    return merged.selectExpr(
        "track_id", "outcome", "change AS line_id", "audio_features"
    )
