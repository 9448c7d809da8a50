"""Detect benchmark contamination in documents by Wu-Manber search for word windows (n-grams)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tonegrove.llm.rows import temp_column_name, flatten_struct
from tonegrove.llm.texts import (
    BATCH_BYTES,
    TokenizedBatch,
    as_bytes,
    merge_spans,
    concat_ranges,
    weighted_slices,
)
from tonegrove.llm.wu_manber import WuManber
from tonegrove.runtime import materialize

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_CONTAMINATION_SCHEMA = """struct<n_words: bigint, n_hit: bigint, hit_spans: array<array<bigint>>,
    item_ids: array<string>, contaminated: boolean>"""
_CONTAMINATION_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(pa.list_(pa.int64())),
        "item_ids": pa.list_(pa.string()),
        "contaminated": pa.bool_(),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    *,
    window_words: int = 10,
    pass_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the spans and item ids of the `benchmark` windows it contains.

    `benchmark` has columns `item_id` and `text`. A window is `window_words` consecutive words of an
    item, or the whole item if it is shorter. Matching ignores ASCII case and punctuation.

    Adds these columns, overwriting any with the same names: `n_words`; `n_hit`, the number of
    matched words; `hit_spans`, their half-open [start, end) word offsets; `item_ids`, sorted as
    strings; and `contaminated`. Null or empty text has no words in either input. Items with a null
    id are matched but not listed, and duplicate ids are listed once. Duplicate documents are
    preserved. An empty benchmark flags nothing. Long texts are never truncated.

    Documents are never shuffled. Items are sent to every task in chunks of about `pass_bytes`, so
    a larger benchmark takes several passes over the documents.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    items = items.distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_passes = math.ceil((items.select(F.sum(item_bytes)).first()[0] or 1) / pass_bytes)
    item_pass = pmod(xxhash64("item_id", "text"), lit(n_passes))

    hits_column = temp_column_name()
    result = documents.withColumn(hits_column, lit(None).cast(_CONTAMINATION_SCHEMA))
    for pass_idx in range(n_passes):
        chunk = items.filter(item_pass == pass_idx).toArrow()
        result = materialize(result) if pass_idx else result
        result = result.withColumn(
            hits_column,
            _search_benchmark_items(chunk, window_words, text_column, hits_column),
        )
    return flatten_struct(result, hits_column)


def _search_benchmark_items(
    items: pa.Table, window_words: int, text_column: str, previous_column: str
) -> Column:
    """Build a column that merges the matches for `items` with any results from previous passes."""

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _WindowIndex(items, window_words)
        for texts, previous in batches:
            texts = as_bytes(texts)
            slices = weighted_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
            hits = (hit for rows in slices for hit in index.search(texts[rows]))
            results = [
                _merge_matches(*hit, prev)
                for hit, prev in zip(hits, previous.to_pylist())
            ]
            yield pa.array(results, _CONTAMINATION_ARROW_TYPE)

    # Mark the UDF nondeterministic so a filter on its result does not make Spark evaluate it twice.
    return search.asNondeterministic()(text_column, previous_column)


def _merge_matches(
    n_words: int, spans: list, item_ids: set[str], previous: dict | None
) -> tuple:
    if previous:
        spans = spans + previous["hit_spans"]
        item_ids = item_ids.union(previous["item_ids"])
    if not spans:
        return n_words, 0, [], [], False
    starts, ends = merge_spans(*np.transpose(spans))
    merged = np.column_stack([starts, ends]).tolist()
    return n_words, int((ends - starts).sum()), merged, sorted(item_ids - {None}), True


class _WindowIndex:
    """Index of the distinct windows in benchmark items, with one searcher per window length."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = TokenizedBatch(as_bytes(items["text"].combine_chunks()), SEPARATORS)
        encoded = words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        item_ids = np.array(items["item_id"].to_pylist(), object)

        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window_words)
        self.searchers, n_windows = [], 0
        window_ids = [word_counts[:0]]
        sources = [word_counts[:0]]
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            windows_per_item = word_counts[item_indices] - length + 1
            all_windows = np.lib.stride_tricks.sliding_window_view(token_ids, length)
            windows = all_windows[
                concat_ranges(words.offsets[item_indices], windows_per_item)
            ]
            window_keys = windows.view(f"V{windows.itemsize * length}").ravel()
            _, unique_idx, inverse = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            self.searchers.append((WuManber(windows[unique_idx]), n_windows))
            window_ids.append(inverse + n_windows)
            sources.append(np.repeat(item_indices, windows_per_item))
            n_windows += len(unique_idx)

        window_ids = np.concatenate(window_ids)
        order = np.argsort(window_ids)
        self._sources = np.concatenate(sources)[order]
        self._item_ids = item_ids
        self._source_offsets = np.searchsorted(
            window_ids[order], np.arange(n_windows + 1)
        )

    def search(
        self, texts: pa.LargeBinaryArray
    ) -> Iterator[tuple[int, list, set[str]]]:
        """Yield the word count, matched spans and matching item ids for each text."""
        words = TokenizedBatch(texts, SEPARATORS)
        token_ids = (
            pc.index_in(words.spellings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        matches = [np.empty((0, 3), np.int64)]
        for searcher, first_window_id in self.searchers:
            starts, pattern_ids = searcher.find(token_ids)
            matches.append(
                np.column_stack(
                    [starts, starts + searcher.length, pattern_ids + first_window_id]
                )
            )
        matches = np.concatenate(matches)
        text_ends = words.offsets[
            np.searchsorted(words.offsets, matches[:, 0], "right")
        ]
        matches = matches[matches[:, 1] <= text_ends]
        matches = matches[np.argsort(matches[:, 0])]

        bounds = np.searchsorted(matches[:, 0], words.offsets)
        offsets = words.offsets.tolist()
        for i in range(len(texts)):
            hits = matches[bounds[i] : bounds[i + 1]]
            n_words = offsets[i + 1] - offsets[i]
            if len(hits):
                yield n_words, (hits[:, :2] - offsets[i]).tolist(), self._items_of(
                    hits[:, 2]
                )
            else:
                yield n_words, [], set()

    def _items_of(self, window_ids: np.ndarray) -> set[str]:
        window_ids = np.unique(window_ids)
        starts = self._source_offsets[window_ids]
        sources = self._sources[
            concat_ranges(starts, self._source_offsets[window_ids + 1] - starts)
        ]
        return set(self._item_ids[np.unique(sources)])
