"""Jobs that extract clips, frame features and raw 15-dimensional vectors from audio files.

Every job reads the `audio_files` table, or the `audio_root` directory tree if one is given.
`analysis` configures the decoder and all size parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonegrove.defaults import CATALOG_FEATURE_DIM
from tonegrove.functions.vectors import is_valid_vector
from tonegrove.kernels.decoders import (
    Decoder,
    make_container_decoder,
    decode_wave,
    get_installed_decoder,
)
from tonegrove.kernels.sound import Analysis
from tonegrove.operators import audio
from tonegrove.operators.shapes import explode_vector
from tonegrove.plans import inputs
from tonegrove.plans.resumable import extract_incrementally
from tonegrove.runtime import materialize, run_concurrently
from tonegrove.skew import first_per_group, join_materialized
from tonegrove.sources.workspace import Workspace


def explode_features(vectors: DataFrame) -> DataFrame:
    """Explode raw vectors into one row per `path` and `dim`."""
    return explode_vector(vectors, "features", "value").select(
        "path", "dim", "track_id", "value"
    )


def _save_results(workspace: Workspace, results: DataFrame) -> DataFrame:
    vectors, _ = workspace.save_all(
        audio_vectors=audio.filter_decoded(results),
        audio_failures=audio.filter_failed(results),
    )
    return explode_features(vectors)


def quarantine_audio_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
) -> DataFrame:
    """Report every audio file that extraction has to skip. Writes `audio_failures`."""
    workspace = Workspace(spark, data_dir, out_dir)
    validated = audio.validate_files(
        inputs.read_audio_corpus(workspace, audio_root), analysis
    )
    return workspace.save("audio_failures", audio.filter_failed(validated))


def prepare_clips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    duration: float = Analysis.duration,
    sample_rate: int = Analysis.sample_rate,
    decoder: Decoder = decode_wave,
) -> DataFrame:
    """Decode the start of each file into a mono clip resampled to `sample_rate`.

    Writes `clips` with the samples, and returns each clip's length and loudness.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    analysis = Analysis(duration=duration, sample_rate=sample_rate, decoder=decoder)
    clips = audio.filter_decoded(
        audio.clips(inputs.read_audio_for_decoding(workspace, audio_root), analysis)
    )
    written = workspace.save("clips", clips)
    return written.select("path", "source_rate", "channels", "n_samples", "rms", "peak")


def mfcc_frames(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
) -> DataFrame:
    """Compute the mel-frequency cepstral coefficients (timbre) of every frame of every clip."""
    files = inputs.read_audio_for_decoding(Workspace(spark, data_dir), audio_root)
    return audio.extract_cepstral_coefficients(files, analysis)


def spectral_centroid_frames(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
) -> DataFrame:
    """Compute the spectral centroid (brightness) of every frame of every clip."""
    files = inputs.read_audio_for_decoding(Workspace(spark, data_dir), audio_root)
    return audio.extract_spectral_centroids(files, analysis)


def zero_crossing_frames(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
) -> DataFrame:
    """Compute the zero-crossing rate (noisiness) of every frame of every clip."""
    files = inputs.read_audio_for_decoding(Workspace(spark, data_dir), audio_root)
    return audio.extract_zero_crossings(files, analysis)


def pool_frames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
) -> DataFrame:
    """Save the frame-level features for later analysis, and mean-pool them per file.

    Writes `audio_frames`. The means match those of `extract_audio_features`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    frames = audio.extract_frame_features(
        inputs.read_audio_for_decoding(workspace, audio_root), analysis
    )
    pooled = audio.mean_pool_frames(
        workspace.save("audio_frames", frames), analysis.n_mfcc + 2
    )
    values = explode_vector(pooled, "features", "value")
    return values.select("path", "dim", "track_id", "n_frames", "value")


def extract_audio_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
) -> DataFrame:
    """Extract one vector per file by averaging its 15 frame-level features over time.

    Writes `audio_vectors` and `audio_failures`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    files = inputs.read_audio_for_decoding(workspace, audio_root)
    return _save_results(workspace, materialize(audio.feature_vectors(files, analysis)))


def extract_compressed_audio_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Extract the 15 features from a corpus with MP3 or other compressed files. Resumable.

    RIFF/WAVE content uses the built-in decoder and all other content uses `decoder`. The default is
    the `soundfile` package; if it is not installed, such files are reported as undecodable.
    Appends to `extractions`, and writes `audio_vectors` and `audio_failures`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job_name = "extract_compressed_audio_features"
    decoder = decoder or get_installed_decoder()
    analysis = Analysis(
        decoder=make_container_decoder(decoder) if decoder else decode_wave
    )
    results = extract_incrementally(
        workspace, job_name, lambda files: files, audio_root, analysis
    )
    return _save_results(workspace, results)


def extract_missing_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audio_root: str | None = None,
    analysis: Analysis = Analysis(),
) -> DataFrame:
    """Backfill one vector for each track that has none, using its lowest decodable path.

    A track counts as processed if the feature store has a valid document with exactly its id, or
    if a previous run stored its vector. Its files are not decoded. Appends to `extractions` and
    `audio_vectors`, and writes `audio_failures`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    vectors_table = workspace.table("audio_vectors")
    valid_docs = workspace.read("feature_docs").filter(
        is_valid_vector("audio_features", CATALOG_FEATURE_DIM)
    )
    processed_ids = valid_docs.select("track_id").unionByName(
        vectors_table.read().select("track_id")
    )
    processed_ids = materialize(processed_ids.distinct())

    def filter_unprocessed(files: DataFrame) -> DataFrame:
        return join_materialized(files, processed_ids, ["track_id"], "left_anti")

    job_name = "extract_missing_features"
    results = filter_unprocessed(
        extract_incrementally(
            workspace, job_name, filter_unprocessed, audio_root, analysis
        )
    )
    run_concurrently(
        spark,
        lambda: vectors_table.append(
            first_per_group(audio.filter_decoded(results), ["track_id"], ["path"])
        ),
        lambda: workspace.save("audio_failures", audio.filter_failed(results)),
    )
    return explode_features(vectors_table.read()).select(
        "track_id", "dim", "path", "value"
    )
