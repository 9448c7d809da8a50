import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    shingles,
    similarity_groups,
    with_conflicting_columns,
    random_words,
)
from tests.support.compare import assert_rows_equal
from tonegrove.llm.minhash import Banding
from tonegrove.llm.queries import deduplicated_passages, read_table
from tonegrove.llm.substring_dedup import remove_repeated_passages


def split_paragraphs(text):
    for is_long, lines in groupby(
        text.split("\n"), lambda line: len(line.encode().split()) >= 50
    ):
        yield from lines if is_long else ["\n".join(lines)]


def brute_force_dedup(rows):
    """Return each document's retained words after checking all paragraph pairs and 50-grams."""
    paragraphs = []
    removed = set()
    first_doc_by_hash = {}
    for doc_id, text in sorted(rows):
        start, words = 0, text.encode().lower().split()
        for paragraph in split_paragraphs(text):
            span = range(start, start := start + len(paragraph.encode().split()))
            if len(span) >= 50:
                paragraphs.append(
                    (shingles(paragraph), [(doc_id, n) for n in span], paragraph)
                )
        for pos in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(hash(tuple(words[pos : pos + 50])), doc_id)
                < doc_id
            ):
                removed.update((doc_id, n) for n in range(pos, pos + 50))
    seen_shingles = defaultdict(set)
    for index, root in enumerate(
        similarity_groups([shingle_set for shingle_set, *_ in paragraphs])
    ):
        shingle_set, positions, paragraph = paragraphs[index]
        words = paragraph.encode().lower().split()
        matches = [
            pos
            for pos in range(len(words))
            if tuple(words[pos : pos + 5]) in seen_shingles[root]
        ]
        if root < index:
            removed.update(
                positions[matches[0] : matches[-1] + 5]
                if matches and "\n" in paragraph
                else positions
            )
        seen_shingles[root] |= shingle_set
    return {
        doc_id: [
            word
            for n, word in enumerate(text.encode().split())
            if (doc_id, n) not in removed
        ]
        for doc_id, text in rows
    }


def test_query_matches_brute_force_and_preserves_texts_without_duplicates(
    spark, sample_dir
):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = deduplicated_passages(spark, sample_dir).collect()
    assert {row.doc_id: row.text.encode().split() for row in rows} == brute_force_dedup(
        texts.items()
    )
    assert all(
        row.text == texts[row.doc_id] for row in rows if row.n_removed_words == 0
    )


def test_tuned_lsh_bands_meet_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.999, 64)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (5000, 100), np.uint64)
    offsets = np.arange(5001) * 90
    left_bands, right_bands = (
        banding.bands(sets.ravel(), offsets)
        for sets in (unions[:, :90], unions[:, 10:])
    )
    assert banding == (14, 4)
    assert (left_bands == right_bands).any(axis=1).mean() >= 0.997
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999, 8)


def test_handles_near_duplicates_embedded_passages_and_edge_cases(spark, nothing_small):
    rng = random.Random(0)
    passage, short_text, long_text = (
        " ".join(random_words(rng, n)) for n in (50, 49, 200_000)
    )
    paragraph = random_words(rng, 99)
    variants = [
        " ".join([*paragraph[:49], f"v{n}", *paragraph[50:]]) for n in range(300)
    ]
    prefix, suffix = (" ".join(random_words(rng, 40)) for _ in range(2))
    cases = [
        (0, f"{passage}\n{short_text}", None, []),
        (
            1,
            f"{prefix}  {passage.upper()} é {suffix}",
            f"{prefix}  é {suffix}",
            [[40, 90]],
        ),
        (2, "a " + passage.replace(" ", "\n") + "\n\nb", "a\n\nb", [[1, 51]]),
        (3, f"x {short_text} y", None, []),
        (4, f"{long_text} {passage}\n", long_text, [[200_000, 200_050]]),
        (
            5,
            f"{variants[0]}\nmiddle\n{variants[0]}",
            f"{variants[0]}\nmiddle",
            [[100, 199]],
        ),
        *(
            (5 + n, f"{variants[n]}\nown{n}", f"own{n}", [[0, 99]])
            for n in range(1, 300)
        ),
        (400, None, None, []),
        (401, "", None, []),
        (None, passage, "", [[0, 50]]),
    ]
    cases += cases[:2]
    documents = spark.createDataFrame([case[:2] for case in cases], DOCUMENT_SCHEMA)
    documents = with_conflicting_columns(
        documents, "start", "wanted", "removed_spans", "row_id"
    )
    deduplicated = remove_repeated_passages(documents).select(
        "doc_id", "text", "removed_spans", "start"
    )
    expected = [
        (doc_id, text if new_text is None else new_text, spans, "mine")
        for doc_id, text, new_text, spans in cases
    ]
    assert_rows_equal(deduplicated, expected)


@pytest.mark.parametrize(
    ("options", "alone"), [({}, []), ({"paragraph_words": 25}, [[0, 25]])]
)
def test_removes_near_duplicates_spanning_short_lines(spark, options, alone):
    def wrap_words(words, width):
        return "\n".join(
            " ".join(words[pos : pos + width]) for pos in range(0, len(words), width)
        )

    rng = random.Random(0)
    passage = random_words(rng, 120)
    long_line = " ".join(random_words(rng, 60))
    short_line = " ".join(random_words(rng, 25))
    near_duplicate = [
        "edit" if n in (40, 80) else word for n, word in enumerate(passage)
    ]
    cases = [
        (1, wrap_words(passage, 20), []),
        (2, f"{long_line}\n{wrap_words(near_duplicate, 7)}", [[60, 180]]),
        (3, short_line, []),
        (4, short_line, alone),
        (5, wrap_words(random_words(rng, 200), 1), []),
    ]
    documents = spark.createDataFrame(
        [case[:2] for case in cases], DOCUMENT_SCHEMA
    ).coalesce(1)
    deduplicated = remove_repeated_passages(documents, **options).select(
        "doc_id", "removed_spans"
    )
    assert_rows_equal(deduplicated, [(doc_id, spans) for doc_id, _, spans in cases])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(
        spark.createDataFrame([], DOCUMENT_SCHEMA)
    ).isEmpty()
