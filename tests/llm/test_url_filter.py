import random

import pytest

from tests.llm.support import with_conflicting_columns, random_words
from tonegrove.llm.url_filter import Rule, fit_url_model, classify_urls

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "a.org", "/"),
    Rule("block", "org", "/ab"),
]


def make_synthetic_urls(seed, n):
    """Yield synthetic (url, blocked) pairs; blocked URLs have a spam keyword in host or path."""
    rng = random.Random(seed)
    for _ in range(n):
        parts = random_words(rng, 3)
        blocked = rng.random() < 0.2
        if blocked:
            parts[rng.randrange(3)] += rng.choice(["casino", "-pills", "poker24"])
        yield "https://{}.example/{}/{}".format(*parts), blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_synthetic_urls(0, 1500), (None, True), ("https://a.example/", None)]
    return fit_url_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_classifies_unseen_urls_accurately(spark, model):
    predictions = classify_urls(
        spark.createDataFrame(make_synthetic_urls(1, 500), LABELLED_SCHEMA), model
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 490


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://W.Example.NET/en/A?x=/1#y": (
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/#/": ("net", "/", "net/", "block"),
        "http://a.net?u=http://b.org/ab": ("a.net", "", None, "allow"),
        "http://Ä.planet/\n": ("Ä.planet", "/\n", None, "allow"),
        "http://a.org/abc": ("a.org", "/abc", "org/ab", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_model = fit_url_model(spark.createDataFrame([], LABELLED_SCHEMA))
    pages = spark.createDataFrame([(url,) for url in expected], "url string")
    predictions = classify_urls(pages, untrained_model, RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in predictions
    } == expected
    assert {row.block_probability for row in predictions} == {0.5}


def test_handles_long_urls_duplicates_conflicting_columns_and_empty_input(spark, model):
    pages = spark.createDataFrame(
        [("http://casino.example/" + "z" * 500_000,)] * 2, "url string"
    )
    pages = with_conflicting_columns(pages, "host", "verdict", "example")
    predictions = (
        classify_urls(pages, model, RULES)
        .select("host", "verdict", "example")
        .collect()
    )
    assert predictions == [("casino.example", "block", "mine")] * 2
    assert classify_urls(pages.limit(0), model).isEmpty()
