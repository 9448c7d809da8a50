"""Executor-side helpers for text columns: batching by byte size, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Processing a batch takes a few dozen times its text size in memory.
BATCH_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Odd multipliers: the golden ratio constant and the first SplitMix64 multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLIT_MIX = np.uint64(0xBF58476D1CE4E5B9)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 24


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, then the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets, viewing uint64 as int64 as Spark requires."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose weight, excluding the last element, is at most `limit`."""
    batch_ids = counts_to_offsets(weights)[:-1] // limit
    bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(weights)]
    return (slice(start, end) for start, end in pairwise(bounds))


def map_byte_batches(
    texts: pa.Array,
    func: Callable[[pa.LargeBinaryArray], pa.Array],
    limit: int = BATCH_BYTES,
) -> pa.Array:
    """Apply `func` to batches of about `limit` bytes and concatenate the results."""
    texts = as_bytes(texts)
    sizes = pc.binary_length(texts).to_numpy()
    return pa.concat_arrays(
        [func(texts[rows]) for rows in weighted_slices(sizes, limit)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _SPLIT_MIX
    values ^= values >> np.uint64(29)
    return values


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from one element to `width` by repeated doubling."""
    return [
        min(1 << bit, width - (1 << bit)) for bit in range((width - 1).bit_length())
    ]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` consecutive hashes."""
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
    return hashes


class TokenizedBatch:
    """A batch of texts split into words, with ASCII letters lowercased.

    A word is a run of bytes not in `separators`, which must include the space character. The words
    of text `i` have indices in [`offsets[i]`, `offsets[i + 1]`). `starts` and `text_starts` are
    byte positions in `joined`, which concatenates the texts with a newline on either side of each.
    """

    def __init__(
        self, texts: pa.LargeBinaryArray, separators: bytes = WHITE_SPACE
    ) -> None:
        translation = bytes(range(256)).lower()
        translation = translation.translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        # Trailing padding lets every word be read eight bytes at a time.
        self.joined = b"\n".join([b"", *texts.to_pylist(), b"\n" * 8])
        self._folded = self.joined.translate(translation)
        is_word_byte = np.frombuffer(self._folded, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the normalized bytes of each word."""
        buffers = [counts_to_offsets(self.lengths), self._folded.translate(None, b" ")]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts, lengths = self.starts, self.lengths
        uint64_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        prefixes = uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            mask = _BYTE_PREFIX_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] * GOLDEN_RATIO_64
                + (uint64_view[starts[pending] + offset] & mask)
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            word = self._folded[starts[index] : starts[index] + lengths[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word)
        return hashes


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct `width`-word shingles of each word sequence, and their offsets.

    A sequence shorter than `width` produces one shingle, and an empty sequence produces none.
    """
    counts = np.diff(offsets)
    starts = counts_to_offsets(np.maximum(counts, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], n_shingles)]
    bounds = counts_to_offsets(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[bounds[:-1][n_shingles > 0]] = True
    distinct_indices = np.flatnonzero(is_new)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return map_byte_batches(
            texts, lambda batch: pa.array(np.diff(TokenizedBatch(batch).offsets))
        )

    return count_words(text)
