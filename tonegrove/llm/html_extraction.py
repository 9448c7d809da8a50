"""Extract the main text of web pages by diffing each against the nearest page on the same host.

Pages with neighbouring paths tend to share a template. Their lines are aligned by longest common
subsequence (LCS), and the shared lines are removed. Markup rules cover two cases that diffing
cannot: boilerplate that varies between pages is removed, and prose in an `<article>` is always kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    make_valid_utf8,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tonegrove.llm.html_lines import extract_text_lines
from tonegrove.llm.rows import ROW_KEY, join_results, row_key
from tonegrove.llm.scratch import ScratchSpace
from tonegrove.llm.url_filter import url_host, url_path
from tonegrove.skew import number_rows

# Pages are paired in runs of this size, which spreads a large host across tasks to avoid skew.
RUN_PAGES = 32


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    *,
    max_shared: float = 0.95,
) -> DataFrame:
    """Add each page's main `text` and `n_shared_lines`, the number of lines removed by diffing.

    Each page is diffed against a reference page: the previous or next page on its host in path
    order, whichever shares the longer path prefix, with ties going to the previous. A neighbour
    that shares more than `max_shared` of the page's characters is skipped as a near-duplicate. If
    both are skipped, the next pair outward is tried, and so on across the host. Pages on a host
    with identical lines are deduplicated to the one with the first path, and all get its result.
    Pages with no reference page or no host are cleaned by markup rules only.

    Lines are joined with newlines. Null or empty HTML gives empty text, and long pages are never
    truncated. Duplicate rows are preserved and get the same text. The two columns overwrite any
    with the same names. Pairing shuffles only line hashes, not text.
    """
    join_key = row_key(id_column, url_column, html_column)
    page = make_valid_utf8(html_column)
    url = make_valid_utf8(url_column)
    hashed = pages.filter(url_host(url) != "").select(
        *join_key,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        _line_fingerprints(page).alias("lines"),
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        hashed = scratch.table(hashed).withColumn("digest", xxhash64("lines"))
        first_page = F.min(struct("path", *ROW_KEY, "lines")).alias("first")
        deduplicated = hashed.groupBy("host", "digest").agg(first_page)
        deduplicated = deduplicated.select("host", "digest", "first.*")
        ranked = scratch.table(
            number_rows(deduplicated, [], ["host", "path", *ROW_KEY], "place")
        )
        shared = _find_template_lines(ranked, max_shared, scratch).filter(
            size("shared") > 0
        )
        shared = hashed.join(shared, ["host", "digest"]).selectExpr(
            *ROW_KEY, "shared AS lines"
        )
        joined, result_column = join_results(
            pages, join_key, shared.dropDuplicates(ROW_KEY)
        )

    @arrow_udf("string")
    def remove_lines(htmls: pa.Array, removed: pa.Array) -> pa.Array:
        def extract(html: str | None, skip: set[int]) -> str:
            return "\n".join(
                line.text
                for i, line in enumerate(extract_text_lines(html))
                if i not in skip
            )

        texts = (
            extract(html.as_py(), set(skip.as_py() or ()))
            for html, skip in zip(htmls, removed)
        )
        return pa.array(texts, pa.string())

    removed = col(result_column)["lines"]
    n_removed = coalesce(array_size(removed), lit(0))
    output_columns = {"text": remove_lines(page, removed), "n_shared_lines": n_removed}
    return joined.withColumns(output_columns).drop(result_column)


def _line_fingerprints(page: Column) -> Column:
    """Return each line's hash, length and whether it is certain to be main text."""
    line_type = pa.struct(
        {"hash": pa.int64(), "size": pa.int32(), "certain": pa.bool_()}
    )

    def fingerprint_page(html: str | None) -> list[tuple[int, int, bool]]:
        return [
            (xxhash.xxh3_64_intdigest(text.encode()) >> 1, len(text), is_content)
            for text, is_content in extract_text_lines(html)
        ]

    @arrow_udf("array<struct<hash: bigint, size: int, certain: boolean>>")
    def fingerprint_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_page(html.as_py()) for html in htmls], pa.list_(line_type)
        )

    return fingerprint_batch(page)


def _find_template_lines(
    ranked: DataFrame, max_shared: float, scratch: ScratchSpace
) -> DataFrame:
    """Return template line indices as `shared` by `host` and `digest`; null if no reference page.

    A page with only near-duplicate neighbours doubles its search radius until it finds a reference
    page or exhausts its host. Pages with only `certain` lines have nothing to remove and skip this.
    """
    shared = _shared_lines(max_shared).alias("shared")
    columns = ["host", "digest", "place"]
    paired = _with_neighbours(ranked).filter(size("neighbours") > 0)
    results = attempt = scratch.table(paired.select(*columns, shared))
    eligible = ranked.filter(array_contains("lines.certain", False))
    candidates = ranked.selectExpr(
        "host", "place AS other", "struct(place, path, lines.hash AS hashes) AS page"
    )
    radius = 1
    while True:
        unmatched = eligible.join(
            attempt.filter("shared IS NULL"), "place", "left_semi"
        )
        unmatched = scratch.table(unmatched.select("host", "place"))
        if unmatched.isEmpty():
            return results
        distances = sequence(lit(radius + 1), lit(2 * radius))
        probes = unmatched.withColumn("distance", explode(distances))
        probes = probes.selectExpr(
            "*", "explode(array(place - distance, place + distance)) AS other"
        )
        paired = probes.join(candidates, ["host", "other"]).groupBy("place", "distance")
        paired = paired.agg(sort_array(collect_list("page")).alias("neighbours"))
        aligned = paired.join(ranked, "place").select(*columns, "distance", shared)
        nearest = min_by("shared", when(isnotnull("shared"), col("distance")))
        attempt = scratch.table(aligned.groupBy(*columns).agg(nearest.alias("shared")))
        results = results.union(attempt)
        radius = 2 * radius


def _with_neighbours(ranked: DataFrame) -> DataFrame:
    """Add `neighbours`: the path and line hashes of the previous and next page on the same host."""

    def get_run_id(offset: int) -> Column:
        return expr(f"greatest(place + {offset}, 0) DIV {RUN_PAGES}")

    # Replicate boundary pages into the adjacent run, where they serve only as lag/lead values.
    padded = ranked.withColumn("run", explode(sequence(get_run_id(-1), get_run_id(1))))
    window = Window.partitionBy("run").orderBy("place")
    page = struct("host", "path", col("lines.hash").alias("hashes"))
    paired = padded.withColumn(
        "neighbours", array(lag(page).over(window), lead(page).over(window))
    )
    same_host = F.filter("neighbours", lambda other: other["host"] == col("host"))
    return paired.filter(col("run") == get_run_id(0)).withColumn(
        "neighbours", same_host
    )


def _shared_lines(max_shared: float) -> Column:
    """Return the indices of lines to remove, or null if all neighbours are near-duplicates."""

    def diff_page(
        path: str, lines: pa.StructArray, neighbours: list[dict]
    ) -> list[int] | None:
        hashes, sizes, is_content = (
            field.to_numpy(zero_copy_only=False) for field in lines.flatten()
        )
        neighbours.sort(
            key=lambda other: -len(os.path.commonprefix([path, other["path"]]))
        )
        for other in neighbours:
            aligned = np.fromiter(
                longest_common_subsequence(hashes, np.array(other["hashes"], int)), int
            )
            if sizes[aligned].sum() <= max_shared * sizes.sum():
                return aligned[~is_content[aligned]].tolist()
        return None

    @arrow_udf("array<int>")
    def diff_batch(paths: pa.Array, lines: pa.Array, neighbours: pa.Array) -> pa.Array:
        rows = zip(paths, lines, neighbours)
        indices = [
            diff_page(path.as_py(), page.values, others.as_py())
            for path, page, others in rows
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    # Mark the UDF nondeterministic so the downstream filter does not make Spark evaluate it twice.
    return diff_batch.asNondeterministic()("path", "lines", "neighbours")


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> Iterator[int]:
    """Yield the indices in `left` of a longest common subsequence, in linear space (Hirschberg)."""
    indices = np.flatnonzero(np.isin(left, right))
    left, right = left[indices], right[np.isin(right, left)]
    if len(left) <= 1 or np.array_equal(left, right):
        yield from indices
        return
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = np.argmax(forward + backward)
    yield from (
        indices[i] for i in longest_common_subsequence(left[:mid], right[:split])
    )
    yield from (
        indices[mid + i] for i in longest_common_subsequence(left[mid:], right[split:])
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths
