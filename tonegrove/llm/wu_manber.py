"""Wu-Manber (1994) multi-pattern search over sequences of word ids."""

from __future__ import annotations

import numpy as np

from tonegrove.llm.texts import GOLDEN_RATIO_64, mix64

# Chunk size in words. The text is scanned with one cursor per chunk, all advancing in lockstep.
STRETCH = 64

_LOW_32_MASK = np.uint64((1 << 32) - 1)


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        n_patterns, self.length = patterns.shape
        self.block = min((self.length + 1) // 2, 3)
        self._spare_bits = np.uint64(64 - min(patterns.size.bit_length() + 4, 24))

        words = patterns.ravel()
        starts = np.arange(n_patterns) * self.length
        max_offset = self.length - self.block
        # Shift table: how far a cursor can safely advance, indexed by the hash of its suffix block.
        self.shifts = np.full(
            1 << 64 - int(self._spare_bits), min(max_offset + 1, 255), np.uint8
        )
        for offset in range(max(max_offset - 255, 0), max_offset + 1):
            self.shifts[self._hash(words, starts + offset) >> self._spare_bits] = (
                max_offset - offset
            )

        keys = self._bucket_keys(words, starts)
        self._bucket_patterns = np.argsort(keys)
        self._buckets = keys[self._bucket_patterns]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in `text`."""
        starts = self.candidates(text)
        keys = self._bucket_keys(text, starts)
        entry, end = (
            np.searchsorted(self._buckets, keys, side) for side in ("left", "right")
        )
        matched_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(entry < end)
        while len(pending):
            pattern_ids = self._bucket_patterns[entry[pending]]
            windows = text[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self.patterns[pattern_ids]).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            entry[pending] += 1
            pending = pending[~is_match & (entry[pending] < end[pending])]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets that the shift table cannot rule out."""
        n_starts = max(len(text) - self.length + 1, 0)
        cursors = np.arange(0, n_starts, STRETCH)
        ends = np.minimum(cursors + STRETCH, n_starts)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            suffix_hashes = self._hash(text, cursors + (self.length - self.block))
            shifts = self.shifts[suffix_hashes >> self._spare_bits]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidate_starts)

    def _hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + words[starts + offset].astype(np.uint64)
            ) * GOLDEN_RATIO_64
        return mix64(hashes)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (high 32 bits, bucket) and prefix hash (low 32 bits, sort key)."""
        suffix_hashes = self._hash(words, starts + (self.length - self.block))
        return suffix_hashes & ~_LOW_32_MASK | self._hash(words, starts) & _LOW_32_MASK
