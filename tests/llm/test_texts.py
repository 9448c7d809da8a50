import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import shingles
from tonegrove.llm.texts import (
    TokenizedBatch,
    as_bytes,
    merge_spans,
    shingle_sets,
    weighted_slices,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    " ",
    "\n",
    "\t",
    "\x00",
    "\u00a0",
    "abcdefgh",
    "x" * 23,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)


def tokenize_texts(texts):
    return TokenizedBatch(as_bytes(pa.array(texts, pa.string())))


@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_match(texts):
    batch = tokenize_texts(texts)
    expected = [(text or "").encode().lower().split() for text in texts]
    words = batch.spellings().to_pylist()
    hashes = batch.hashes().tolist()
    assert words == sum(expected, [])
    assert np.diff(batch.offsets).tolist() == list(map(len, expected))
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(TEXTS_STRATEGY, st.integers(1, 6))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    batch = tokenize_texts(texts)
    values, offsets = shingle_sets(batch.hashes(), batch.offsets, width)
    hashed_sets = [set(values[start:end]) for start, end in zip(offsets, offsets[1:])]
    reference_sets = [shingles(text, width) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    ]
    assert overlaps[0] == overlaps[1]


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 4]), np.array([10, 4, 2, 6]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [6, 10])


def test_batches_are_balanced_by_weight_not_by_count():
    batches = list(weighted_slices(np.array([1, 1, 1, 7, 30, 2, 2]), 10))
    assert batches == [slice(0, 4), slice(4, 5), slice(5, 7)]
