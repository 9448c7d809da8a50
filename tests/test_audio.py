"""Test audio decoding and feature extraction against a NumPy reference and known signals."""

import sys
import zlib
from unittest.mock import MagicMock

import numpy as np
import pytest

from tests.support import direct
from tests.support.compare import assert_rows_equal, check_each_dir, fetch_sql_rows
from tests.support.failures import stopped_at
from tests.support.odd_tables import START
from tests.support.tables import make_riff_chunk, make_wav, write_tables
from tonegrove.kernels.decoders import decode_compressed, decode_wave
from tonegrove.kernels.sound import Analysis
from tonegrove.plans import extraction
from tonegrove.plans.inputs_sql import is_valid_vector_sql
from tonegrove.streaming.catalog import stream_audio_features

NOISE = np.random.default_rng(0).integers(-4000, 4000, 6000) / 32768


def decode_clip(content):
    return Analysis().clip(*Analysis().decode(content))


def write_corpus(data_dir, files, documents=()):
    rows = [(path, START, len(content), content) for path, content in files.items()]
    return write_tables(
        data_dir, {"audio_files": rows, "feature_docs": list(documents)}
    )


def test_long_file_is_truncated_to_thirty_seconds():
    clip = decode_clip(make_wav(np.zeros(31 * 22050)))
    assert len(clip.samples) == 661_500
    assert len(Analysis().frame_features(clip)) == 1292


def test_phase_inverted_channels_downmix_to_silence():
    features = Analysis().features(
        decode_clip(make_wav(np.column_stack([NOISE, -NOISE]), 44100))
    )
    assert features[0] == pytest.approx(-1131.37085)
    assert not features[1:].any()


def test_spectral_centroid_of_sine_equals_its_frequency():
    sine = np.sin(2 * np.pi * 100 * np.arange(20_000) / 2048 + 0.3)
    interior_frames = Analysis().frame_features(Analysis().clip(sine[:, None], 22050))[
        3:-3
    ]
    assert interior_frames[:, 13] == pytest.approx(1076.660156)
    assert set(interior_frames[:, 14] * 2048) <= {199, 200}


def test_doubling_gain_changes_only_first_mfcc():
    quiet, loud = (
        Analysis().features(decode_clip(make_wav(NOISE * gain))) for gain in (1, 2)
    )
    assert loud - quiet == pytest.approx([68.115312] + [0] * 14, abs=1e-6)


@pytest.mark.parametrize(
    "n, rate", [(1, 8000), (2, 8000), (40, 8000), (41, 44100), (48, 48000)]
)
def test_resampling_matches_fourier_series(n, rate):
    clip = decode_clip(make_wav(NOISE[:n], rate)).samples
    m = len(clip)
    harmonics = np.array([k for k in range(-n, n) if abs(k) < min(n, m) / 2])
    coefficients = (
        np.exp(-2j * np.pi * np.outer(harmonics, np.arange(n) / n)) @ NOISE[:n] / n
    )
    series = np.exp(2j * np.pi * np.outer(np.arange(m) / m, harmonics)) @ coefficients
    assert m == np.ceil(n * 22050 / rate)
    assert clip == pytest.approx(series.real, abs=1e-12)


def test_decodes_leading_data_chunk_with_partial_sample():
    content = make_wav(NOISE[:10])
    reordered = make_riff_chunk(
        b"RIFF",
        b"WAVE" + make_riff_chunk(b"data", content[44:] + b"\1") + content[12:36],
    )
    assert list(decode_clip(reordered).samples) == list(NOISE[:10])


def test_compressed_decoder_reports_missing_dependency(monkeypatch):
    monkeypatch.setitem(sys.modules, "soundfile", None)
    with pytest.raises(ImportError, match="needs the soundfile package"):
        decode_compressed(make_wav(NOISE), 30)


def test_rejects_invalid_analysis_parameters():
    for params in ({"duration": 0}, {"frame_length": 255}, {"n_mels": 5}):
        with pytest.raises(ValueError):
            Analysis(**params)


def clip_rows(data_dir):
    for path, clip in direct.clips(data_dir).items():
        if clip:
            rate, channels, x = clip
            yield path, rate, channels, len(x), np.sqrt((x**2).mean()), abs(x).max()


def frame_rows(data_dir):
    return [
        (path, *indexed_row)
        for path, rows in direct.frames(data_dir).items()
        for indexed_row in enumerate(rows)
    ]


def feature_rows(data_dir):
    for path, vector in direct.features(data_dir).items():
        yield from (
            (path, dim, direct.stem(path), value) for dim, value in enumerate(vector)
        )


EXPECTED = {
    extraction.prepare_clips: clip_rows,
    extraction.mfcc_frames: lambda data_dir: [
        (path, frame, coef, row[coef])
        for path, frame, row in frame_rows(data_dir)
        for coef in range(13)
    ],
    extraction.spectral_centroid_frames: lambda data_dir: [
        (path, frame, row[13]) for path, frame, row in frame_rows(data_dir)
    ],
    extraction.zero_crossing_frames: lambda data_dir: [
        (path, frame, int(row[14] * 2048), row[14])
        for path, frame, row in frame_rows(data_dir)
    ],
    extraction.pool_frames: lambda data_dir: [
        (*row[:3], len(direct.frames(data_dir)[row[0]]), row[3])
        for row in feature_rows(data_dir)
    ],
    extraction.extract_audio_features: feature_rows,
    stream_audio_features: feature_rows,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_features_match_reference_implementation(spark, data_dirs, scalable_plans, job):
    check_each_dir(
        data_dirs,
        lambda data_dir: assert_rows_equal(
            job(spark, data_dir), EXPECTED[job](data_dir), 1e-7
        ),
    )


def test_quarantines_all_files_that_fail_to_decode(spark, data_dirs):
    def check(data_dir):
        sizes = dict(
            fetch_sql_rows(
                data_dir, "SELECT path, octet_length(content) FROM audio_files"
            )
        )
        reasons = {None: "unreadable", 0: "empty"}
        expected = [
            (path, direct.stem(path), reasons.get(sizes[path], "undecodable"))
            for path, clip in direct.clips(data_dir).items()
            if not clip
        ]
        failures = extraction.quarantine_audio_failures(spark, data_dir).collect()
        assert_rows_equal([row[:3] for row in failures], expected)
        assert all(row.detail for row in failures)

    check_each_dir(data_dirs, check)


def test_missing_tracks_are_extracted_from_first_decodable_path(spark, data_dirs):
    def check(data_dir):
        processed_sql = f"SELECT track_id FROM feature_docs WHERE {is_valid_vector_sql('audio_features', 10)}"
        first_paths = {
            direct.stem(path): path for path in reversed(direct.frames(data_dir))
        }
        pending_paths = {
            first_paths[track_id]
            for track_id in first_paths.keys()
            - {t for t, in fetch_sql_rows(data_dir, processed_sql)}
        }
        expected = [
            (track_id, dim, path, value)
            for path, dim, track_id, value in feature_rows(data_dir)
            if path in pending_paths
        ]
        assert_rows_equal(
            extraction.extract_missing_features(spark, data_dir), expected, 1e-7
        )

    check_each_dir(data_dirs, check)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_skips_decoding_processed_tracks_even_after_crash(
    spark, tmp_path, out_dir, request, broadcasts
):
    def decode_unprocessed_only(content, seconds):
        if content == b"done":
            raise MemoryError("a finished track was decoded")
        return decode_wave(content, seconds)

    if not broadcasts:
        request.getfixturevalue("nothing_small")
    files = {
        "a/1.mp3": b"done",
        "a/01.mp3": make_wav(NOISE),
        "b/01.mp3": make_wav(NOISE),
        "2.mp3": b"?",
    }
    data_dir = write_corpus(
        tmp_path, files, [("a", "1", [0.0] * 10), ("b", "01", [0.0])]
    )
    settings = {"analysis": Analysis(decoder=decode_unprocessed_only)}
    with stopped_at("audio_vectors", after=True):
        extraction.extract_missing_features(spark, data_dir, out_dir, **settings)
    stored_df = extraction.extract_missing_features(
        spark, data_dir, out_dir, **settings
    )
    assert_rows_equal(
        stored_df.drop("value"), [("01", dim, "a/01.mp3") for dim in range(15)]
    )


def test_writes_clips_with_configured_duration_and_sample_rate(
    spark, tmp_path, out_dir, output
):
    data_dir = write_corpus(tmp_path, {"1.mp3": make_wav(NOISE, 8000)})
    extraction.prepare_clips(spark, data_dir, out_dir, duration=0.5, sample_rate=8000)
    [clip] = output("clips").read().collect()
    assert (clip.sample_rate, clip.samples) == (8000, list(NOISE[:4000]))


def test_custom_decoder_reads_non_wav_format(spark, tmp_path, out_dir, output):
    data_dir = write_corpus(
        tmp_path, {"1.mp3": zlib.compress(make_wav(NOISE)), "2.mp3": make_wav(NOISE)}
    )
    analysis = Analysis(
        decoder=lambda content, seconds: decode_wave(zlib.decompress(content), seconds)
    )
    features_df = extraction.extract_audio_features(
        spark, data_dir, out_dir, analysis=analysis
    )
    assert_rows_equal(
        features_df.select("dim", "value"),
        enumerate(Analysis().features(decode_clip(make_wav(NOISE)))),
    )
    assert_rows_equal(
        output("audio_failures").read().drop("detail"), [("2.mp3", "2", "undecodable")]
    )


def test_custom_decoder_is_used_only_for_compressed_files(
    spark, tmp_path, out_dir, output
):
    def decode_fake_format(content, seconds):
        """Decode a test-only format consisting of magic bytes followed by raw samples."""
        return np.frombuffer(content.removeprefix(b"ID3"))[:, None], 22050

    files = {
        "1.mp3": b"ID3" + NOISE.tobytes(),
        "2.mp3": make_wav(NOISE),
        "3.mp3": b"ID3 cut",
    }
    job = extraction.extract_compressed_audio_features
    data_dir = write_corpus(tmp_path, files)
    features_df = job(spark, data_dir, out_dir, decoder=decode_fake_format)
    expected = Analysis().features(decode_clip(make_wav(NOISE)))
    rows = [(track_id, *value) for track_id in "12" for value in enumerate(expected)]
    assert_rows_equal(features_df.select("track_id", "dim", "value"), rows)
    assert_rows_equal(
        output("audio_failures").read().drop("detail"), [("3.mp3", "3", "undecodable")]
    )


def test_compressed_decoder_reads_only_requested_duration(monkeypatch):
    mock_soundfile = MagicMock()
    mock_file = mock_soundfile.SoundFile.return_value.__enter__.return_value
    mock_file.samplerate = 8000
    monkeypatch.setitem(sys.modules, "soundfile", mock_soundfile)
    assert decode_compressed(b"content", 1.5) == (mock_file.read.return_value, 8000)
    mock_file.read.assert_called_once_with(12_000, always_2d=True)


def test_missing_codec_fails_job_instead_of_quarantining_files(spark, tmp_path):
    def raise_missing_codec(content, seconds):
        raise ImportError("no codec here")

    data_dir = write_corpus(tmp_path, {"1.mp3": make_wav(NOISE)})
    with pytest.raises(Exception, match="no codec here"):
        extraction.extract_audio_features(
            spark, data_dir, analysis=Analysis(decoder=raise_missing_codec)
        )
