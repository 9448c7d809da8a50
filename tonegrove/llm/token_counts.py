"""Count tokens with a `tokenizers` or SentencePiece vocabulary. Tasks return only the counts."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tonegrove.llm.texts import BATCH_BYTES, as_bytes, weighted_slices

# Limits for the per-task token count cache: number of entries, and characters per entry.
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_LENGTH = 32

# Encoders use on the order of a hundred bytes per token, so keep their input batches small.
ENCODE_BYTES = 16 << 10

_WORKER_MODULE = "_tonegrove_vocabulary"

# Pre-tokenizers that always split on whitespace, and normalizers that preserve those boundaries.
_SPACE_SPLITTERS = {"ByteLevel", "Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_LOCAL_NORMALIZERS = {None, "NFC", "NFD", "Lowercase"}

# The last two UTF-8 bytes of each non-ASCII whitespace character and SentencePiece's space marker.
_WIDE_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁"]
_WIDE_SPACE_ENDS = [int.from_bytes(space.encode()[-2:]) for space in _WIDE_SPACES]


class _Encoder(NamedTuple):
    """A tokenizer adapter whose `lengths` returns the token count of each text in a batch.

    No token spans the boundary between a word and a following `cut_before` character, so it is safe
    to split there. If the tokenizer treats the start of a text specially, `anchor` is prepended to
    the piece after each split before it is encoded.
    """

    lengths: Callable[[list[str]], list[int]]
    cut_before: bytes
    anchor: str


def count_tokens(
    documents: DataFrame,
    vocabulary_file: str,
    text_column: str = "text",
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` to every row, in one pass without a shuffle.

    `vocabulary_file` is a `tokenizers` `.json` file or a SentencePiece `.model` file. It is read on
    the driver and shipped with the tasks. Counts match the library's for the full text, without
    added special tokens, truncation or padding. Texts are split only at guaranteed token
    boundaries; text with no safe split point is encoded whole. Null and empty texts count as 0,
    duplicate rows are preserved, and the two columns overwrite any with the same names.
    """
    path = Path(vocabulary_file)
    loaders = {".json": _load_tokenizers, ".model": _load_sentencepiece}
    if path.suffix not in loaders:
        raise ValueError(
            f"A vocabulary file ends in .json or .model, unlike {path.name}."
        )
    loader = loaders[path.suffix]
    content = path.read_bytes()

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _CachingTokenCounter(
            _get_worker_encoder(loader, content), batch_bytes
        )
        for texts in batches:
            yield pa.array(counter.count(as_bytes(texts)))

    n_bytes = coalesce(octet_length(text_column), lit(0)).cast("bigint")
    n_tokens = count_tokens_udf(make_valid_utf8(text_column))
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def _get_worker_encoder(
    loader: Callable[[bytes], _Encoder], content: bytes
) -> _Encoder:
    """Return the Python worker's cached encoder, reloading it if the vocabulary has changed.

    This module is pickled by value, so each task has its own copy of every function and global. The
    encoder is therefore cached in a module created on the worker, keyed by plain values.
    """
    cache = sys.modules.setdefault(_WORKER_MODULE, ModuleType(_WORKER_MODULE))
    key = loader.__name__, content
    if getattr(cache, "key", None) != key:
        cache.encoder, cache.key = loader(content), key
    return cache.encoder


def _load_tokenizers(content: bytes) -> _Encoder:
    tokenizer = Tokenizer.from_buffer(content)
    config = json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the word cache: it is not freed with the model, so every load would leak memory.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"] or {}
    can_split = (
        pre_tokenizer.get("type") in _SPACE_SPLITTERS
        and pre_tokenizer.get("use_regex", True)
        and normalizer.get("type") in _LOCAL_NORMALIZERS
        and not any(
            t["rstrip"] or re.search(r"\s", t["content"])
            for t in config["added_tokens"]
        )
    )

    def count_batch(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    anchor = "a" if pre_tokenizer.get("add_prefix_space") else ""
    return _Encoder(count_batch, b" \t\r\n" if can_split else b"", anchor)


def _load_sentencepiece(content: bytes) -> _Encoder:
    processor = SentencePieceProcessor(model_proto=content)
    pieces = processor.id_to_piece(list(range(len(processor))))
    can_split = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def count_batch(texts: list[str]) -> list[int]:
        return list(map(len, processor.encode(texts, num_threads=1)))

    return _Encoder(count_batch, b" " if can_split else b"", "a")


class _CachingTokenCounter:
    """Counts tokens per piece of text and caches them. Most pieces repeat, so few need encoding."""

    def __init__(self, encoder: _Encoder, batch_bytes: int) -> None:
        self.encoder = encoder
        self.batch_bytes = batch_bytes
        self.anchor_tokens = encoder.lengths([encoder.anchor])[0]
        self.is_cut_byte = np.isin(np.arange(256), list(encoder.cut_before))
        self.known: dict[str, int] = {}

    def count(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Count the tokens in each text, in batches of about `batch_bytes` split at safe points."""
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        counts = np.zeros(len(texts), np.int64)
        start = offsets[0]
        for scan_start in range(offsets[0], offsets[-1], self.batch_bytes):
            end = min(scan_start + self.batch_bytes, offsets[-1])
            split_points = np.append(
                start, self._cuts(buffer, offsets, scan_start + 1, end + 1)
            )
            buffers = [None, pa.py_buffer(split_points), buffer]
            pieces = pa.Array.from_buffers(
                pa.large_string(), len(split_points) - 1, buffers
            )
            text_indices = np.searchsorted(offsets, split_points[:-1], "right") - 1
            is_first = offsets[text_indices] == split_points[:-1]
            np.add.at(
                counts,
                text_indices[is_first],
                self._encode(pieces.filter(is_first).to_pylist()),
            )
            np.add.at(
                counts,
                text_indices[~is_first],
                self._count_inner(pieces.filter(~is_first)),
            )
            start = split_points[-1]
        return counts

    def _cuts(
        self, buffer: pa.Buffer, offsets: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Return safe split points in [`start`, `end`): text ends and whitespace after a word."""
        data = np.frombuffer(buffer, np.uint8)
        spaces = np.flatnonzero(self.is_cut_byte[data[start:end]]) + start
        spaces = spaces[data[spaces - 1] > ord(" ")]
        preceding_bytes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
        is_split_point = np.zeros(end - start, bool)
        is_split_point[spaces[~np.isin(preceding_bytes, _WIDE_SPACE_ENDS)] - start] = (
            True
        )
        is_split_point[offsets[(offsets >= start) & (offsets < end)] - start] = True
        return np.flatnonzero(is_split_point) + start

    def _count_inner(self, pieces: pa.Array) -> np.ndarray:
        encoded = pc.dictionary_encode(pieces)
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array([self.known.get(piece, -1) for piece in distinct], np.int64)
        cache_misses = np.flatnonzero(counts < 0)
        prefixed = [self.encoder.anchor + piece for piece in distinct[cache_misses]]
        counts[cache_misses] = self._encode(prefixed) - self.anchor_tokens
        to_cache = cache_misses[: MAX_CACHED_PIECES - len(self.known)]
        entries = zip(distinct[to_cache], counts[to_cache].tolist())
        self.known.update(
            entry for entry in entries if len(entry[0]) <= MAX_CACHED_PIECE_LENGTH
        )
        return counts[encoded.indices.to_numpy()]

    def _encode(self, texts: list[str]) -> np.ndarray:
        batches = weighted_slices(np.array([len(text) for text in texts]), ENCODE_BYTES)
        return np.array(
            [n for rows in batches for n in self.encoder.lengths(texts[rows])], int
        )
