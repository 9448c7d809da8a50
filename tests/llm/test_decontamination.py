import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns, random_words
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tonegrove.llm.decontamination import find_contamination
from tonegrove.llm.queries import benchmark_overlap
from tonegrove.llm.queries_sql import BENCHMARK_OVERLAP
from tonegrove.llm.wu_manber import WuManber

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items):
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        width = min(len(item), 10)
        ngrams = {
            tuple(item[pos : pos + width]) for pos in range(len(item) - width + 1)
        }
        for pos in range(len(doc_words)):
            if tuple(doc_words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), sample_dir, BENCHMARK_OVERLAP
    )


@given(st.integers(1, 10), st.integers(0, 300), st.integers(0, 10**6))
def test_wu_manber_finds_all_occurrences(length, n_words, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 2, (9, length)), axis=0)
    text = rng.integers(0, 2, n_words)
    pattern_ids = {tuple(pattern): n for n, pattern in enumerate(patterns)}
    ngrams = ((pos, tuple(text[pos : pos + length])) for pos in range(n_words))
    expected = [
        (pos, pattern_ids[ngram]) for pos, ngram in ngrams if ngram in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(text))) == expected


def test_wu_manber_shifts_skip_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (500, 10)))
    assert len(matcher.candidates(rng.integers(0, 1000, 100_000))) < 200


@pytest.mark.parametrize("pass_bytes", [1 << 20, 500])
def test_handles_edge_cases_in_single_and_multiple_passes(spark, pass_bytes):
    rng = random.Random(0)
    long_item = random_words(rng, 30)
    null_id_item = random_words(rng, 12)
    items = [
        (2, " ".join(long_item)),
        (10, " ".join(long_item[:15])),
        (3, "Two, words!"),
        (4, "Été"),
    ]
    items += [
        (None, " ".join(null_id_item)),
        (5, None),
        (6, "?!"),
        (2, " ".join(random_words(rng, 40))),
        items[0],
    ]
    texts = [None, "", "...", "two", "words", "TWO_words two-words", "été ÉTÉ", "Été"]
    texts += [
        " ".join(long_item[3:12]),
        "; ".join(long_item[2:20]).upper(),
        " ".join(null_id_item + long_item[:10]),
    ]
    texts += [" ".join(random_words(rng, 150_000) + long_item[-10:])]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[10])]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1), "n_hit", "item_id"
    )
    result = find_contamination(
        documents, spark.createDataFrame(items, BENCHMARK_SCHEMA), pass_bytes=pass_bytes
    )
    assert_rows_equal(
        result.select(
            "doc_id", "item_id", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        [
            (doc_id, "mine", *brute_force_contamination(text, items))
            for doc_id, text in rows
        ],
    )


def test_merges_hit_spans_and_handles_empty_input(spark):
    documents = spark.createDataFrame([(1, "a b a b c a b")], DOCUMENT_SCHEMA)
    items = spark.createDataFrame([(1, "a b")], BENCHMARK_SCHEMA)
    assert find_contamination(documents, items).first().hit_spans == [[0, 4], [5, 7]]
    assert find_contamination(documents, items.limit(0)).first()[2:] == (
        7,
        0,
        [],
        [],
        False,
    )
    assert find_contamination(documents.limit(0), items).isEmpty()
