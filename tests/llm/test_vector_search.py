import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tonegrove.llm.mtree import HIGHEST, BestFirstSearch, bulk_load
from tonegrove.llm.queries import top_inner_products
from tonegrove.llm.queries_sql import TOP_INNER_PRODUCTS
from tonegrove.llm.vector_search import build_index, quantize, search_index

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        scored = sorted(
            (-math.sumprod(query, vector), vec_id) for vec_id, vector in candidates
        )
        yield from (
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        top_inner_products(spark, sample_dir), sample_dir, TOP_INNER_PRODUCTS
    )


@pytest.mark.parametrize(
    ("spread", "capacity"), [(1, 2), (2, 5), (300, 8), (10**9, 64)]
)
def test_mtree_search_matches_brute_force(spread, capacity):
    rng = np.random.default_rng(spread)
    ids = rng.permutation(400)
    vectors = rng.integers(-spread, spread, (400, 3))
    search = BestFirstSearch(
        bulk_load(ids, vectors, capacity), ids[:60], vectors[:60], 5
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [match[2:] for match in brute_force_top_k(rows, rows[:60], 5)]
    assert list(zip(search.ids.ravel(), search.scores.ravel())) == expected


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centers = rng.integers(-200, 200, (100, 16))
    vectors = centers[rng.integers(0, 100, 20_000)] + rng.integers(-5, 5, (20_000, 16))
    ids = np.arange(len(vectors))
    search = BestFirstSearch(bulk_load(ids, vectors, 32), ids[:200], vectors[:200], 5)
    assert search.n_computed < 0.25 * 200 * len(vectors)


def test_handles_duplicates_ties_and_edge_cases_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.integers(-4, 5, (200, 4)).tolist()))
    rows += [(200 + n, [4, 4, 4, 4]) for n in range(100)] + rows[:5]
    rows += [(400, [1]), (401, [-2]), (402, []), (403, []), (404, [0, 0, 0, 0])]
    invalid_rows = [(None, [9, 9, 9, 9]), (500, None), (501, [9, None, 9, 9])]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows + invalid_rows, VECTOR_SCHEMA),
        "score",
        "shard",
        "id",
    )
    index = build_index(vectors, shard_rows=20, page_entries=3)
    distinct_queries = {(vec_id, tuple(vector)) for vec_id, vector in rows}
    assert_rows_equal(
        search_index(index, vectors, 3, block_queries=100),
        brute_force_top_k(rows, distinct_queries, 3),
    )


def test_clips_scores_on_int64_overflow_and_handles_empty_input(spark):
    vectors = spark.createDataFrame(
        [(1, [2**62]), (2, [2**62]), (3, [1])], VECTOR_SCHEMA
    )
    index = build_index(vectors)
    empty_df = vectors.limit(0)
    expected = [(1, 1, 2, HIGHEST), (1, 2, 3, 2**62)]
    assert_rows_equal(search_index(index, vectors.filter("vec_id = 1"), 5), expected)
    assert search_index(index, empty_df, 5).isEmpty()
    assert search_index(build_index(empty_df), vectors, 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    quantized = (
        spark.createDataFrame(rows, "v array<float>").select(quantize("v")).collect()
    )
    assert [row[0] for row in quantized] == [[128, -1], None, None, None, None]
