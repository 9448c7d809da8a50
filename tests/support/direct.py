"""Naive reference implementations of the numeric results, independent of the library code."""

from __future__ import annotations

import io
import math
import wave
from functools import cache

import numpy as np

from tests.support.compare import fetch_sql_rows
from tests.support.tables import read_rows
from tonegrove.plans.inputs_sql import CATALOG_CTE

RATE, FRAME, HOP, BANDS = 22050, 2048, 512, 128
FREQUENCIES = np.arange(FRAME // 2 + 1) * RATE / FRAME


def stem(path: str) -> str:
    return path.split("/")[-1].removesuffix(".mp3")


def _decode_clip(content: bytes | None) -> tuple[int, int, np.ndarray] | None:
    try:
        with wave.open(io.BytesIO(content or b"")) as file:
            channels, width, rate, length = file.getparams()[:4]
            data = file.readframes(length)
    except (wave.Error, EOFError):
        return None
    if width != 2 or rate == 0 or length == 0 or len(data) < 2 * length * channels:
        return None
    x = (
        np.frombuffer(data, "<i2").reshape(length, channels)[: 30 * rate].mean(axis=1)
        / 32768
    )
    if rate != RATE:
        n, m = len(x), math.ceil(len(x) * RATE / rate)
        bins = np.arange(-((min(n, m) - 1) // 2), (min(n, m) - 1) // 2 + 1)
        spectrum = np.zeros(m, complex)
        spectrum[bins] = np.fft.fft(x)[bins] / n
        x = (np.fft.ifft(spectrum) * m).real
    return rate, channels, x


@cache
def clips(data_dir: str) -> dict[str, tuple[int, int, np.ndarray] | None]:
    """Map each '.mp3' path, sorted, to (source rate, channels, samples), or None if undecodable."""
    files = sorted(read_rows(data_dir, "audio_files"), key=lambda file: file["path"])
    return {
        file["path"]: _decode_clip(file["content"])
        for file in files
        if file["path"].endswith(".mp3")
    }


@cache
def _mel_filter_bank() -> np.ndarray:
    max_mel = 15 + 27 * math.log(RATE / 2 / 1000) / math.log(6.4)
    mels = [max_mel * i / (BANDS + 1) for i in range(BANDS + 2)]
    hz = [
        200 * mel / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27) for mel in mels
    ]
    return np.array(
        [
            [
                max(0, min((f - a) / (b - a), (c - f) / (c - b))) * 2 / (c - a)
                for f in FREQUENCIES
            ]
            for a, b, c in zip(hz, hz[1:], hz[2:])
        ]
    )


def _compute_frame_features(x: np.ndarray) -> np.ndarray:
    zero_padded = np.pad(x, FRAME // 2)
    edge_padded = np.pad(x, FRAME // 2, "edge")
    offsets = [HOP * frame for frame in range(1 + len(x) // HOP)]
    window = np.hanning(FRAME + 1)[:-1]
    spectra = [
        abs(np.fft.fft(zero_padded[i : i + FRAME] * window))[: FRAME // 2 + 1]
        for i in offsets
    ]
    decibels = 10 * np.log10(
        np.maximum(np.square(spectra) @ _mel_filter_bank().T, 1e-10)
    )
    decibels = np.maximum(decibels, decibels.max() - 80)
    angles = np.pi * (2 * np.arange(BANDS) + 1) / (2 * BANDS)
    mfcc = [
        decibels @ np.cos(k * angles) * math.sqrt((2 if k else 1) / BANDS)
        for k in range(13)
    ]
    centroids = [s @ FREQUENCIES / s.sum() if s.any() else 0.0 for s in spectra]
    zero_crossing_rates = [
        np.diff(edge_padded[i : i + FRAME] < -1e-10).sum() / FRAME for i in offsets
    ]
    return np.column_stack([*mfcc, centroids, zero_crossing_rates])


@cache
def frames(data_dir: str) -> dict[str, np.ndarray]:
    """Map each decodable path, sorted, to a matrix with one row of 15 features per frame."""
    return {
        path: _compute_frame_features(clip[2])
        for path, clip in clips(data_dir).items()
        if clip
    }


def features(data_dir: str) -> dict[str, np.ndarray]:
    return {
        path: frame_features.mean(axis=0)
        for path, frame_features in frames(data_dir).items()
    }


def load_archive(data_dir: str) -> list[dict]:
    """Return the `raw_features` rows with 15 finite values, in extraction order."""
    rows = sorted(read_rows(data_dir, "raw_features"), key=lambda row: row["row_id"])
    complete_rows = [row for row in rows if len(row["features"] or []) == 15]
    return [
        row
        for row in complete_rows
        if np.isfinite(np.array(row["features"], float)).all()
    ]


def z_scores(vectors, train_vectors) -> np.ndarray:
    vectors = np.array(vectors).reshape(-1, 15)
    train_vectors = np.array(train_vectors)
    is_constant = np.ptp(train_vectors, axis=0) == 0
    mean = np.where(is_constant, train_vectors[0], train_vectors.mean(axis=0))
    return (vectors - mean) / np.where(is_constant, 1, train_vectors.std(axis=0))


def components(vectors) -> np.ndarray:
    axes = np.linalg.svd(z_scores(vectors, vectors), full_matrices=False).Vh[:10]
    return np.array([a * np.sign(a[abs(a) >= abs(a).max() - 1e-9][0]) for a in axes])


def scores(vectors, train_vectors=None) -> np.ndarray:
    train_vectors = vectors if train_vectors is None else train_vectors
    if not len(train_vectors):
        return np.empty((0, 0))
    axes = components(train_vectors)
    return np.array([(axes * z).sum(axis=1) for z in z_scores(vectors, train_vectors)])


def load_catalog(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the catalog's track IDs and feature vectors, sorted by track ID."""
    rows = fetch_sql_rows(
        data_dir, f"WITH {CATALOG_CTE} SELECT track_id, v FROM catalog ORDER BY 1"
    )
    vectors = np.array([vector for _, vector in rows]).reshape(-1, 10)
    return np.array([track_id for track_id, _ in rows], int), vectors


def load_scaled_catalog_and_centers(
    data_dir: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return track IDs, their vectors transformed by the saved scaler, and the saved centers."""
    [model], (ids, vectors) = read_rows(data_dir, "saved_model"), load_catalog(data_dir)
    lo = np.array(model["lo"])
    hi = np.array(model["hi"])
    return ids, (vectors - lo) / (hi - lo), np.array(model["centers"])


def min_max_scale(vectors: np.ndarray) -> np.ndarray:
    if not len(vectors):
        return vectors
    span = np.ptp(vectors, axis=0)
    return np.where(
        span > 0, (vectors - vectors.min(axis=0)) / np.where(span > 0, span, 1), 0.5
    )


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each row of `left` to each row of `right`."""
    distances = [((right - row) ** 2).sum(axis=1) for row in left]
    return np.array(distances).reshape(len(left), len(right))


def assign_clusters(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (
        pairwise_squared_distances(centers, points).argmin(axis=0)
        if len(points)
        else np.empty(0, int)
    )


def run_lloyd_kmeans(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    for _ in range(20 if len(points) else 0):
        labels = assign_clusters(points, centers)
        new_centers = centers.copy()
        for label in set(labels):
            members = points[labels == label]
            new_centers[label] = members[0] + (members - members[0]).mean(axis=0)
        max_shift = np.linalg.norm(new_centers - centers, axis=1).max()
        centers = new_centers
        if max_shift <= 1e-4:
            break
    return centers


def silhouette(points: np.ndarray, labels: np.ndarray) -> float | None:
    clusters = set(labels)
    if len(clusters) < 2:
        return None
    total = 0.0
    for distances, label in zip(pairwise_squared_distances(points, points), labels):
        in_cluster = labels == label
        if in_cluster.sum() > 1:
            a = distances[in_cluster].sum() / (in_cluster.sum() - 1)
            b = min(distances[labels == other].mean() for other in clusters - {label})
            total += (b - a) / max(a, b)
    return total / len(points)


def evaluate_clustering(points: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the WSSSE and the fraction of points assigned to their nearest centroid."""
    clusters, indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    return ((points - centroids[indices]) ** 2).sum(), (
        assign_clusters(points, centroids) == indices
    ).mean()
