from collections import Counter

import pytest

from tests.llm.support import with_conflicting_columns
from tonegrove.llm.mixing import Level, allocate_quotas, mix_sources
from tonegrove.llm.queries import LONG_FORM_BYTES, mixed_corpus, read_table

CORPUS_SCHEMA = "doc_id bigint, text string, source string, tokens bigint"
MIX_LEVELS = [
    Level("domain", {"web": 3}),
    Level("lang", {("web", "xx"): 0}),
    Level("source"),
]
AVAILABLE_TOKENS = {
    ("web", "en", "small"): 10,
    ("web", "en", "large"): 1000,
    ("web", "de", "only"): 200,
    ("web", "xx", "barred"): 500,
    ("book", None, None): 5000,
}


@pytest.mark.parametrize(
    ("budget", "quotas"),
    [
        pytest.param(80, [15, 15, 30, 0, 20], id="in proportion"),
        pytest.param(
            800, [20, 280, 300, 0, 200], id="a source is made up by its sibling alone"
        ),
        pytest.param(
            2000, [20, 1080, 400, 0, 500], id="a language is made up within its domain"
        ),
        pytest.param(
            8000, [20, 2000, 400, 0, 5580], id="only an exhausted domain gives way"
        ),
        pytest.param(
            99_000, [20, 2000, 400, 0, 10_000], id="nothing exceeds its epochs"
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, budget, quotas):
    rows = [(list(path), tokens) for path, tokens in AVAILABLE_TOKENS.items()]
    leaves = spark.createDataFrame(
        rows, "path array<string>, available bigint"
    ).coalesce(1)
    actual = {
        tuple(row.path): row.quota
        for row in allocate_quotas(leaves, MIX_LEVELS, budget, 2).collect()
    }
    assert actual == dict(zip(AVAILABLE_TOKENS, quotas))


def test_samples_prefix_of_seeded_epoch_order_per_leaf(spark, nothing_small):
    rows = [(n, "text", "hot" if n < 900 else "rare", 10) for n in range(1000)]
    corpus = spark.createDataFrame(rows, CORPUS_SCHEMA)

    def collect_sample(documents=corpus, **options):
        mixed = mix_sources(
            documents, [Level("source")], "tokens", max_epochs=3, **options
        )
        return set(mixed.select("source", "epoch", "doc_id").collect())

    sample = collect_sample(budget=5012, slice_rows=7)
    expected_counts = {
        ("hot", 0): 251,
        ("rare", 0): 100,
        ("rare", 1): 100,
        ("rare", 2): 51,
    }
    assert Counter(row[:2] for row in sample) == expected_counts
    assert collect_sample(corpus.repartition(3), budget=4400) < sample
    assert len(collect_sample(budget=5012, seed=1) - sample) > 100


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, "a", "s", 5),
        (1, "a", "s", 5),
        (None, None, None, 10),
        (2, "x" * 10**6, "t", 20),
    ]
    rows += [(3, "", "s", 0), (4, "b", "s", None), (5, "c", "u", -1)]
    corpus = with_conflicting_columns(
        spark.createDataFrame(rows, CORPUS_SCHEMA), "epoch", "path", "quota", "row_id"
    )
    mixed = mix_sources(corpus, [Level("source")], "tokens", budget=60)
    assert mixed.columns == corpus.columns
    expected = {(1, 0): 2, (1, 1): 2, (None, 0): 1, (None, 1): 1, (2, 0): 1}
    assert Counter(map(tuple, mixed.select("doc_id", "epoch").collect())) == expected
    assert mix_sources(corpus.limit(0), [Level("source")], "tokens").isEmpty()


def test_query_matches_target_weights(spark, large_dir):
    def count_words(rows):
        return sum(len(row.text.split()) for row in rows)

    mixed_rows = mixed_corpus(spark, large_dir).collect()
    total_words = count_words(read_table(spark, large_dir, "documents").collect())
    long_form = [row for row in mixed_rows if len(row.text.encode()) >= LONG_FORM_BYTES]
    general = [row for row in mixed_rows if len(row.text.encode()) < LONG_FORM_BYTES]
    assert count_words(mixed_rows) == pytest.approx(total_words, rel=0.02)
    assert count_words(long_form) == pytest.approx(total_words / 4, rel=0.05)
    n_english_words = count_words(row for row in general if row.lang == "en")
    assert n_english_words == pytest.approx(
        2 * count_words(row for row in general if row.lang == "de"), rel=0.05
    )
    assert {row.epoch for row in mixed_rows} == {0, 1}


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Level("source", {"a": -1})
