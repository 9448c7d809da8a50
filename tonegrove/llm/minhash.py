"""MinHash LSH banding for paragraphs, and minimizers for sliding word windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tonegrove.llm.texts import (
    GOLDEN_RATIO_64,
    TokenizedBatch,
    doubling_steps,
    mix64,
    counts_to_offsets,
    concat_ranges,
    window_hashes,
)


class Banding(NamedTuple):
    """LSH parameters: sets collide if all `n_rows` MinHash values match in any of `n_bands` bands."""

    n_bands: int
    n_rows: int

    @staticmethod
    def tuned(threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves `recall` at similarity `threshold`."""
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if 1 - (1 - threshold**n_rows) ** n_bands >= recall:
                    return Banding(n_bands, n_rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}.")

    def bands(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per set. Sets must be non-empty."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        seeds = mix64(
            np.arange(1, self.n_bands * self.n_rows + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        bands = np.zeros((self.n_bands, len(offsets) - 1), np.uint64)
        for band, row_seeds in enumerate(seeds.reshape(self)):
            for seed in row_seeds:
                min_hashes = np.minimum.reduceat(
                    values * (seed.astype(np.uint32) | 1), offsets[:-1]
                )
                bands[band] = mix64(bands[band] * GOLDEN_RATIO_64 + min_hashes + seed)
        return bands.T


def paragraph_spans(
    words: TokenizedBatch, min_line_words: int, min_run_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each paragraph's first word index, word count and whether it is a run of short lines.

    A paragraph is a line of at least `min_line_words` words, or a maximal run of consecutive
    shorter lines in one text totalling at least `min_run_words` words. Paragraphs never overlap.
    """
    line_feeds = np.flatnonzero(np.frombuffer(words.joined, np.uint8) == ord("\n"))
    line_starts = np.searchsorted(words.starts, line_feeds)
    long_lines = np.flatnonzero(np.diff(line_starts) >= min_line_words)
    bounds = np.unique(
        np.concatenate(
            [words.offsets, line_starts[long_lines], line_starts[long_lines + 1]]
        )
    )
    starts, lengths = bounds[:-1], np.diff(bounds)
    is_run = ~np.isin(starts, line_starts[long_lines])
    is_paragraph = ~is_run | (lengths >= min_run_words)
    return starts[is_paragraph], lengths[is_paragraph], is_run[is_paragraph]


def window_anchors(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start indices, anchors and per-text offsets of all `width`-word windows.

    A window's anchor is its minimizer: the minimum hash of its n-grams, with n a third of `width`.
    Identical windows share an anchor and adjacent ones usually do, so a text has few distinct
    anchors.
    """
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    ngram_size = max(width // 3, 1)
    min_hashes = window_hashes(hashes, ngram_size)
    for step in doubling_steps(width - ngram_size + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    return starts, min_hashes[starts], counts_to_offsets(counts)
