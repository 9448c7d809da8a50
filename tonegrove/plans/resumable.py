"""Resumable feature extraction. Each step is committed, so a restart repeats at most one step."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, lit

from tonegrove.kernels.sound import Analysis
from tonegrove.operators import audio
from tonegrove.operators.corpus import filter_audio_tracks
from tonegrove.runtime import materialize, spread
from tonegrove.skew import number_rows
from tonegrove.sources.audio_tree import list_files, with_content
from tonegrove.sources.tables import compute_digest
from tonegrove.sources.workspace import Workspace

# Maximum number of files per step. This also bounds the size of the broadcast path list.
FILES_PER_STEP = 200_000

_LISTING_COLUMNS = ["path", "size_bytes", "modified_at"]


def analysis_digest(analysis: Analysis) -> str:
    """Return a digest of the analysis parameters and the decoder name."""
    decoder_name = getattr(
        analysis.decoder, "__qualname__", type(analysis.decoder).__qualname__
    )
    return compute_digest(replace(analysis, decoder=decoder_name))


def extract_incrementally(
    workspace: Workspace,
    job_name: str,
    file_filter: Callable[[DataFrame], DataFrame],
    audio_root: str | None,
    analysis: Analysis,
) -> DataFrame:
    """Extract features from files that pass `file_filter`, and return all the job's results so far.

    Each step appends its vectors and failures to a table under `extractions`. Files recorded there
    are skipped, unless they were unreadable or the file or analysis settings have changed.
    """
    results_table = workspace.table(
        f"extractions/{job_name}-{analysis_digest(analysis)}"
    )
    if audio_root:
        files = list_files(workspace.spark, audio_root).withColumn(
            "source", lit(audio_root)
        )
    else:
        files = workspace.read("audio_files").withColumn(
            "source", col("_metadata.file_name")
        )

    pending_files = file_filter(
        filter_audio_tracks(files.select(*_LISTING_COLUMNS, "source"))
    )
    if results_table.exists():
        processed_files = results_table.read().filter(
            "reason IS DISTINCT FROM 'unreadable'"
        )
        pending_files = pending_files.join(
            processed_files, _LISTING_COLUMNS, "left_anti"
        )
    for batch in _split_into_steps(
        materialize(pending_files.select(*_LISTING_COLUMNS, "source"))
    ):
        batch_audio = (
            with_content(batch, audio_root)
            if audio_root
            else _read_step_rows(files, batch)
        )
        results_table.append(
            audio.feature_vectors(batch_audio, analysis).join(broadcast(batch), "path")
        )
    return results_table.read()


def _split_into_steps(pending_files: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of pending files per step, grouped so that each spans few source files."""
    n_steps = math.ceil(pending_files.count() / FILES_PER_STEP)
    if n_steps == 1:
        yield pending_files
    elif n_steps:
        indexed_files = materialize(number_rows(pending_files, [], ["source", "path"]))
        for step in range(n_steps):
            yield materialize(
                indexed_files.filter(f"pos DIV {FILES_PER_STEP} = {step}").drop("pos")
            )


def _read_step_rows(files: DataFrame, batch: DataFrame) -> DataFrame:
    """Read a batch's audio rows, scanning only its source files and joining without a shuffle."""
    sources = batch.agg(collect_set("source")).first()[0]
    source_rows = files.filter(col("source").isin(sources))
    return spread(
        source_rows.join(broadcast(batch.select("path")), "path", "left_semi"), "path"
    )
