import functools
import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns, random_words
from tests.support.compare import assert_rows_equal
from tonegrove.llm.html_extraction import longest_common_subsequence, extract_main_text
from tonegrove.llm.html_lines import extract_text_lines
from tonegrove.llm.queries import main_texts, read_table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(*lines):
    """Build an HTML page with each line in a plain div and no semantic markup."""
    return "".join(f"<div>{line}</div>" for line in lines)


def test_query_extracts_exact_article_text(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages
    ]
    assert_rows_equal(main_texts(spark, sample_dir).drop("n_shared_lines"), expected)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a \n<b>b</b>c &amp;lt; &#233;&nbsp;d<br>e<p>1 < 2",
            ["a bc &lt; é d", "e", "1 < 2"],
        ),
        (
            '<title>t</title><SCRIPT>"</p>"</Script><!-- <p>c --><a title="x>y">a</a>',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<p>out<main>m<article><header><h1>t</h1></header>a<footer>f</footer>",
            ["t", "a"],
        ),
        ('<div id=comments><article>c</article></div><p class="top-ad">x<p>a', ["a"]),
        (
            '<div class="has-sidebar header-less-x no-ads">a</div><div class=reader>b</div>',
            ["b"],
        ),
        (
            '<div class="has-sidebar">a<span hidden>x</span>b<div role=dialog>y</div></div>',
            ["ab"],
        ),
        ("<form><main><ul><li class=ad>x<li>a</ul></main></form></div></i>", ["a"]),
        ("<p>a<script>never closed", ["a"]),
        pytest.param(f"&#{'9' * 5000};", ["\ufffd"], id="huge reference"),
        pytest.param(
            "<div>" * 20_000 + "a" + "</i>" * 20_000 + '<a b="' * 20_000,
            ["a"],
            id="deep",
        ),
    ],
)
def test_parser_handles_boilerplate_and_malformed_html(page, lines):
    assert [line.text for line in extract_text_lines(page)] == lines


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @functools.cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = list(longest_common_subsequence(np.array(left), np.array(right)))
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == lcs_length(0, 0)


def test_removes_boilerplate_by_diffing_against_nearest_url_path(spark, nothing_small):
    rng, rows, expected = random.Random(0), [], []
    for n in range(200):
        section = f"part{n // 2:03}"
        body = " ".join(random_words(rng, 20))
        page = make_non_semantic_page(
            "Home", f"Menu of {section}", body, "Home", "Imprint" * (n % 2), "Contact"
        )
        rows.append((n, f"http://Big.example/{section}/{n}", page))
        expected.append((n, body + "\nImprint" * (n % 2), 4))
    extracted = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert_rows_equal(extracted.select("page_id", "text", "n_shared_lines"), expected)


def test_skips_near_duplicates_when_selecting_reference_page(spark, nothing_small):
    article = " ".join(random_words(random.Random(0), 100))
    bodies = {f"http://equal.example/a?{n}": article for n in range(70)}
    bodies |= {f"http://near.example/a?{n}": f"{article}\n{n}" for n in range(7)}
    bodies |= {
        f"http://{host}.example/b": "another story" for host in ("equal", "near")
    }
    unpaired_bodies = {
        f"http://only.example/a?{n}": f"{article}\n{n}" for n in range(4)
    }
    rows = [
        (n, url, make_non_semantic_page("Home", *body.split("\n"), "Contact"))
        for n, (url, body) in enumerate((bodies | unpaired_bodies).items())
    ]
    expected = [
        *bodies.items(),
        *((url, f"Home\n{body}\nContact") for url, body in unpaired_bodies.items()),
    ]
    extracted = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert_rows_equal(extracted.select("url", "text"), expected)


def test_handles_duplicates_articles_unpaired_pages_and_edge_cases(spark):
    make_article = (
        "<article><p>{}<p>A line of both<div>Print this</div></article>".format
    )
    long_page_lines = [str(n) for n in range(30_000)]
    cases = [
        (
            1,
            "http://copies.example/a",
            make_non_semantic_page("same", "story"),
            "same\nstory",
        ),
        (
            2,
            "http://copies.example/a?page=2",
            make_non_semantic_page("same", "story"),
            "same\nstory",
        ),
        (3, "http://news.example/1", make_article("one"), "one\nA line of both"),
        (3, "http://news.example/1", make_article("one"), "one\nA line of both"),
        (3, "http://news.example/2", make_article("two"), "two\nA line of both"),
        (4, "http://lone.example/", make_non_semantic_page("Home", "x"), "Home\nx"),
        (5, None, make_non_semantic_page("Home", "y"), "Home\ny"),
        (6, "nowhere", make_non_semantic_page("Home", "z"), "Home\nz"),
        (7, "http://lone.example/null", None, ""),
        (8, "http://lone.example/empty", "", ""),
        (
            None,
            "http://long.example/1",
            make_non_semantic_page("Home", *long_page_lines, "End"),
            "\n".join(long_page_lines),
        ),
        (
            None,
            "http://long.example/2",
            make_non_semantic_page("Home", "short", "End"),
            "short",
        ),
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    pages = with_conflicting_columns(pages, "text", "host", "lines", "row_id")
    extracted = extract_main_text(pages).select("page_id", "url", "host", "text")
    assert_rows_equal(extracted, [(*case[:2], "mine", case[3]) for case in cases])
    assert extract_main_text(pages.limit(0)).isEmpty()
