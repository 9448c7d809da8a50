"""Convert decoded audio to a mono clip at a fixed sample rate and extract per-frame features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tonegrove.kernels.decoders import Decoder, decode_wave

# Silence thresholds for power and amplitude, and the dynamic range retained below a
# clip's loudest band.
POWER_FLOOR = 1e-10
AMPLITUDE_FLOOR = 1e-10
DYNAMIC_RANGE_DB = 80.0

# The mel scale is linear up to 1,000 Hz (15 mel) and then rises 27 mel per factor of 6.4.
MEL_KNEE_HZ = 1000.0
MEL_KNEE = 15.0
MEL_LOG_STEP = np.log(6.4) / 27


class Clip(NamedTuple):
    """Mono samples at the analysis rate, with the source file's sample rate and channel count."""

    samples: np.ndarray
    source_rate: int
    channels: int


@dataclass(frozen=True)
class Analysis:
    """Settings and methods for audio decoding, framing and feature extraction."""

    duration: float = 30.0
    sample_rate: int = 22050
    frame_length: int = 2048
    hop_length: int = 512
    n_mels: int = 128
    n_mfcc: int = 13
    decoder: Decoder = decode_wave

    def __post_init__(self) -> None:
        if (
            min(self.duration, self.sample_rate, self.frame_length, self.hop_length)
            <= 0
        ):
            raise ValueError(
                "Duration, sample rate, frame length and hop length must be positive."
            )
        if self.frame_length % 2 or not 0 < self.n_mfcc <= self.n_mels:
            raise ValueError(
                "The frame length must be even, and n_mfcc between 1 and n_mels."
            )

    def decode(self, content: bytes) -> tuple[np.ndarray, int]:
        """Return the first `duration` seconds of samples, one column per channel, and the rate."""
        samples, rate = self.decoder(content, self.duration)
        if not 0 < rate < 2**31:
            raise ValueError(f"a sample rate of {rate} Hz")
        samples = np.asarray(samples, dtype=np.float64)[: int(self.duration * rate)]
        if samples.size == 0 or not np.isfinite(samples).all():
            raise ValueError("no samples, or samples that are not finite")
        return samples.reshape(len(samples), -1), int(rate)

    def clip(self, samples: np.ndarray, rate: int) -> Clip:
        """Downmix to mono and resample, keeping the frequencies below both Nyquist limits."""
        n_in, channels = samples.shape
        mono = sum(samples.T) / channels
        if rate != self.sample_rate:
            n_out = -(-n_in * self.sample_rate // rate)
            fft_bins = np.fft.rfft(mono, norm="forward")[: (min(n_in, n_out) + 1) // 2]
            mono = np.fft.irfft(fft_bins, n_out, norm="forward")
        return Clip(mono, rate, channels)

    def spectrum(self, clip: Clip) -> np.ndarray:
        """Compute the DFT magnitudes of the centered, Hann-windowed frames, one row per frame."""
        padded = np.pad(clip.samples, self.frame_length // 2)
        frames = sliding_window_view(padded, self.frame_length)[:: self.hop_length]
        return np.abs(np.fft.rfft(frames * self._window))

    def mfcc(self, spectrum: np.ndarray) -> np.ndarray:
        """Compute the mel-frequency cepstral coefficients, one row per frame."""
        mel_db = 10 * np.log10(np.maximum(spectrum**2 @ self._mel_filters, POWER_FLOOR))
        # Add the peak level back after the DCT so that a flat spectrum gives exact zeros.
        peak_db = mel_db.max()
        coefficients = np.maximum(mel_db - peak_db, -DYNAMIC_RANGE_DB) @ self._cosines
        coefficients[:, 0] += peak_db * np.sqrt(self.n_mels)
        return coefficients

    def centroids(self, spectrum: np.ndarray) -> np.ndarray:
        """Compute each frame's spectral centroid in Hz, or 0 for a silent frame."""
        total_magnitude = spectrum.sum(axis=1)
        return (
            spectrum
            @ self._frequencies
            / np.where(total_magnitude > 0, total_magnitude, 1.0)
        )

    def crossings(self, clip: Clip) -> np.ndarray:
        """Count the zero crossings in each frame."""
        is_negative = clip.samples < -AMPLITUDE_FLOOR
        indices = np.flatnonzero(is_negative[1:] != is_negative[:-1])
        starts = (
            np.arange(0, len(is_negative) + 1, self.hop_length) - self.frame_length // 2
        )
        return indices.searchsorted(
            starts + self.frame_length - 1
        ) - indices.searchsorted(starts)

    def frame_features(self, clip: Clip) -> np.ndarray:
        """Return the MFCCs, spectral centroid and zero-crossing rate of each frame."""
        spectrum = self.spectrum(clip)
        zero_crossing_rates = self.crossings(clip) / self.frame_length
        return np.column_stack(
            [self.mfcc(spectrum), self.centroids(spectrum), zero_crossing_rates]
        )

    def features(self, clip: Clip) -> np.ndarray:
        """Average `frame_features` over time. The result is exact for constant features."""
        frames = self.frame_features(clip)
        return frames[0] + (frames - frames[0]).mean(axis=0)

    @cached_property
    def _window(self) -> np.ndarray:
        return 0.5 - 0.5 * np.cos(
            2 * np.pi * np.arange(self.frame_length) / self.frame_length
        )

    @cached_property
    def _frequencies(self) -> np.ndarray:
        return (
            np.arange(self.frame_length // 2 + 1) * self.sample_rate / self.frame_length
        )

    @cached_property
    def _mel_filters(self) -> np.ndarray:
        ratio = self.sample_rate / 2 / MEL_KNEE_HZ
        max_mel = (
            MEL_KNEE * ratio if ratio < 1 else MEL_KNEE + np.log(ratio) / MEL_LOG_STEP
        )
        mels = np.linspace(0, max_mel, self.n_mels + 2)
        above_knee = np.exp((mels - MEL_KNEE) * MEL_LOG_STEP)
        band_edges = MEL_KNEE_HZ * np.where(
            mels < MEL_KNEE, mels / MEL_KNEE, above_knee
        )
        filters = [
            np.interp(self._frequencies, hz, [0, 2 / (hz[2] - hz[0]), 0])
            for hz in sliding_window_view(band_edges, 3)
        ]
        return np.column_stack(filters)

    @cached_property
    def _cosines(self) -> np.ndarray:
        angles = np.outer(np.arange(self.n_mels) + 0.5, np.arange(self.n_mfcc)) * np.pi
        basis = np.cos(angles / self.n_mels)
        return basis / np.linalg.norm(basis, axis=0)
