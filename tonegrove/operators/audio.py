"""Audio analysis over a table of files with `path` and `content`.

Each operator is a single Arrow pass that decodes files in the task that read them and returns only
the extracted features. Waveforms are never shuffled, and a bad file cannot fail the job: a file
that cannot be decoded produces a row with a `reason` and a `detail` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonegrove.functions.identifiers import track_id_from_path
from tonegrove.functions.vectors import mean_vector
from tonegrove.kernels.sound import Analysis, Clip

# Number of files per output Arrow batch. A full clip takes 2.6 MB.
FILES_PER_BATCH = 32

_FeatureExtractor = Callable[[Clip], dict[str, Any]] | None


def _analyze_file(
    content: bytes | None, analysis: Analysis, extractor: _FeatureExtractor
) -> dict[str, Any]:
    if content is None:
        return {"reason": "unreadable", "detail": "the file could not be read"}
    if not content:
        return {"reason": "empty", "detail": "the file has no bytes"}
    try:
        samples, sample_rate = analysis.decode(content)
    except (ImportError, MemoryError):
        # These are executor failures. Rejecting the file would hide them.
        raise
    except Exception as error:
        return {"reason": "undecodable", "detail": f"{type(error).__name__}: {error}"}
    return extractor(analysis.clip(samples, sample_rate)) if extractor else {}


def _analyze_files(
    files: DataFrame,
    analysis: Analysis,
    fields: list[str],
    extractor: _FeatureExtractor,
) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(["path string", *fields, "reason string, detail string"])
    )
    arrow_schema = to_arrow_schema(schema)

    def analyze_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            {"path": path, **_analyze_file(content.as_py(), analysis, extractor)}
            for batch in batches
            for path, content in zip(batch["path"].to_pylist(), batch["content"])
        )
        for rows in batched(results, FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    results_df = files.select("path", "content").mapInArrow(analyze_partition, schema)
    return results_df.withColumn("track_id", track_id_from_path("path"))


def filter_decoded(results: DataFrame) -> DataFrame:
    """Return the results for successfully decoded files."""
    return results.where("reason IS NULL").drop("reason", "detail")


def filter_failed(results: DataFrame) -> DataFrame:
    """Return the skipped files with their failure reasons."""
    return results.where("reason IS NOT NULL").select(
        "path", "track_id", "reason", "detail"
    )


def validate_files(files: DataFrame, analysis: Analysis = Analysis()) -> DataFrame:
    """Check that each file decodes, without resampling it or extracting features."""
    return _analyze_files(files, analysis, [], None)


def clips(files: DataFrame, analysis: Analysis = Analysis()) -> DataFrame:
    """Decode each file to a mono clip at the analysis sample rate, with RMS and peak levels."""

    def describe_clip(clip: Clip) -> dict[str, Any]:
        return {
            "source_rate": clip.source_rate,
            "channels": clip.channels,
            "n_samples": len(clip.samples),
            "rms": np.sqrt(np.mean(clip.samples**2)),
            "peak": np.abs(clip.samples).max(),
            "sample_rate": analysis.sample_rate,
            "samples": clip.samples.astype(np.float32),
        }

    fields = [
        "source_rate int",
        "channels int",
        "n_samples int",
        "rms double",
        "peak double",
    ]
    fields += ["sample_rate int", "samples array<float>"]
    return _analyze_files(files, analysis, fields, describe_clip)


def feature_vectors(files: DataFrame, analysis: Analysis = Analysis()) -> DataFrame:
    """Extract each file's `features`: mean MFCCs, spectral centroid and zero-crossing rate."""

    def extract_features(clip: Clip) -> dict[str, Any]:
        return {"features": analysis.features(clip)}

    return _analyze_files(files, analysis, ["features array<double>"], extract_features)


def _extract_series(
    files: DataFrame, analysis: Analysis, series_fn: Callable[[Clip], np.ndarray]
) -> DataFrame:
    def flatten(clip: Clip) -> dict[str, Any]:
        return {"series": series_fn(clip).astype(np.float64).ravel()}

    return _analyze_files(files, analysis, ["series array<double>"], flatten)


def extract_cepstral_coefficients(
    files: DataFrame, analysis: Analysis = Analysis()
) -> DataFrame:
    """Return one row per `path`, `frame` and MFCC index `coef`, with its `value`."""
    width = analysis.n_mfcc
    return (
        _extract_series(
            files, analysis, lambda clip: analysis.mfcc(analysis.spectrum(clip))
        )
        .selectExpr("path", "posexplode(series) AS (pos, value)")
        .selectExpr(
            "path", f"int(pos DIV {width}) AS frame", f"pos % {width} AS coef", "value"
        )
    )


def extract_spectral_centroids(
    files: DataFrame, analysis: Analysis = Analysis()
) -> DataFrame:
    """Return the spectral centroid `centroid_hz` for each `path` and `frame`."""
    series_df = _extract_series(
        files, analysis, lambda clip: analysis.centroids(analysis.spectrum(clip))
    )
    return series_df.selectExpr("path", "posexplode(series) AS (frame, centroid_hz)")


def extract_zero_crossings(
    files: DataFrame, analysis: Analysis = Analysis()
) -> DataFrame:
    """Return the zero-crossing count `crossings` and rate `zcr` for each `path` and `frame`."""
    return (
        _extract_series(files, analysis, analysis.crossings)
        .selectExpr("path", "posexplode(series) AS (frame, n)")
        .selectExpr(
            "path",
            "frame",
            "int(n) AS crossings",
            f"n / {analysis.frame_length} AS zcr",
        )
    )


def extract_frame_features(
    files: DataFrame, analysis: Analysis = Analysis()
) -> DataFrame:
    """Return the full `features` vector for each `path` and `frame`."""

    def extract_frames(clip: Clip) -> dict[str, Any]:
        return {"frames": list(analysis.frame_features(clip))}

    results_df = _analyze_files(
        files, analysis, ["frames array<array<double>>"], extract_frames
    )
    return results_df.selectExpr(
        "path", "track_id", "posexplode(frames) AS (frame, features)"
    )


def mean_pool_frames(frames: DataFrame, width: int) -> DataFrame:
    """Return each file's frame count `n_frames` and the mean of its per-frame `features`."""
    mean_features = mean_vector("features", width).alias("features")
    return frames.groupBy("path", "track_id").agg(
        count("*").alias("n_frames"), mean_features
    )
