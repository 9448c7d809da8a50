import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    find_component_ids,
    shingles,
    similarity_groups,
    with_conflicting_columns,
    random_words,
)
from tests.support.compare import assert_rows_equal
from tonegrove.llm import set_groups
from tonegrove.llm.components import connected_components
from tonegrove.llm.jaccard_join import find_near_duplicates, generate_signatures
from tonegrove.llm.queries import near_duplicate_groups, read_table
from tonegrove.llm.scratch import ScratchSpace
from tonegrove.llm.set_filters import JaccardThreshold


def brute_force_near_duplicates(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    sets = [shingles(text) for _, text in rows]
    groups = similarity_groups(sets)
    return [
        (row[0], len(shingle_set), rows[root][0])
        for row, shingle_set, root in zip(rows, sets, groups)
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        near_duplicate_groups(spark, sample_dir), brute_force_near_duplicates(rows)
    )


@given(
    st.integers(1, 600),
    st.sampled_from([0.5, 0.8, 0.95]),
    st.floats(0, 1),
    st.booleans(),
)
def test_sets_at_threshold_share_signature_in_any_prefix(
    overlap, threshold, split_ratio, skewed
):
    jaccard = JaccardThreshold(threshold)
    rng = np.random.default_rng(overlap)
    union = rng.integers(1, 2**40, overlap * jaccard.whole // jaccard.part, np.uint64)
    # Hashes with many common factors map to few partitions, leaving most signatures empty.
    union *= np.uint64(720_720 if skewed else 1)
    split_index = int((len(union) - overlap) * split_ratio)
    prefix_checks = [
        (
            len(np.setdiff1d(left, right)) <= left_limit,
            len(np.setdiff1d(right, left)) <= right_limit,
        )
        for left_limit, left in generate_signatures(
            union[: split_index + overlap], jaccard
        )
        for right_limit, right in generate_signatures(union[split_index:], jaccard)
        if len(np.intersect1d(left, right))
    ]
    assert (True, True) in prefix_checks


def test_handles_skew_chains_threshold_boundaries_and_edge_cases(
    spark, nothing_small, monkeypatch
):
    monkeypatch.setattr(set_groups, "BLOCK_SETS", 16)
    rng = random.Random(0)
    base_doc, chain_doc, long_doc, boundary_doc = (
        random_words(rng, n) for n in (90, 500, 40_000, 104)
    )
    texts = [apply_random_edits(rng, base_doc, rng.randint(1, 4)) for _ in range(400)]
    texts += [base_doc[:70] + random_words(rng, rng.randint(5, 40)) for _ in range(100)]
    texts += [chain_doc[start : start + 100] for start in range(0, 400, 9)]
    texts += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(200)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 700),
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
    ]
    texts += [["a", "copy"]] * 300
    texts = [*map(" ".join, texts), None, None, "", " \n", "A\tCOPY ", "É", "é"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    rows += [
        *rows[:3],
        (3, "another text"),
        (None, "a copy"),
        (None, "alone"),
        (None, None),
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "size", "place", "set_id", "id"
    )
    assert_rows_equal(
        find_near_duplicates(documents), brute_force_near_duplicates(rows)
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 600)), (999, 300)]
    edges += [tuple(rng.sample(range(600, 999), 2)) for _ in range(200)]
    component_ids = find_component_ids(1000, edges)
    with ScratchSpace(spark) as scratch:
        result = connected_components(
            spark.createDataFrame(edges), scratch, links_per_task=200
        )
        assert_rows_equal(
            result, [(node, component_ids[node]) for node in set(sum(edges, ()))]
        )


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_thresholds(threshold):
    with pytest.raises(ValueError, match="threshold"):
        JaccardThreshold(threshold)
