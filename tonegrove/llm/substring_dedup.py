"""Deduplicate long passages using MinHash banding over paragraphs.

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered by
connected components, keeping only the first in each cluster. This misses passages embedded in a
paragraph or crossing a paragraph boundary, so each text is also scanned with a paragraph-sized
sliding window. Windows with the same minimum hash are duplicates only if all their words match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    make_valid_utf8,
    struct,
    when,
)

from tonegrove.llm.minhash import Banding, paragraph_spans, window_anchors
from tonegrove.llm.rows import ROW_KEY, join_results, row_key, temp_column_name
from tonegrove.llm.scratch import ScratchSpace
from tonegrove.llm.set_filters import (
    JaccardThreshold,
    deduplicate_sets,
    group_tokens_by_frequency,
)
from tonegrove.llm.set_groups import group_similar_sets
from tonegrove.llm.texts import (
    BATCH_BYTES,
    TokenizedBatch,
    as_bytes,
    map_byte_batches,
    merge_spans,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    shingle_sets,
    to_list_array,
    weighted_slices,
    window_hashes,
)

_SPAN_FIELDS = "start: bigint, length: bigint"
_SKETCH_SCHEMA = f"""segments array<struct<{_SPAN_FIELDS}, anchor: bigint, content: bigint>>,
    paragraphs array<struct<{_SPAN_FIELDS}, digest: binary, tokens: array<bigint>, is_run: boolean>>"""
_REMOVAL_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(pa.list_(pa.int64())), "n": pa.int64()}
)


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    min_words: int = 50,
    paragraph_words: int | None = None,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    max_hashes: int = 64,
) -> DataFrame:
    """Remove duplicate passages from the text, and add `removed_spans` and `n_removed_words`.

    A paragraph is a line of at least `paragraph_words` words (default `min_words`), or a maximal
    run of shorter lines totalling at least `min_words`. Matching ignores ASCII case. A paragraph
    is removed if it is transitively similar to an earlier one. A pair at `threshold` is detected
    with probability `recall`, and more similar pairs with higher probability. Any `min_words`
    consecutive words are also removed if they occur in a document with a lower id.

    Spans are half-open ranges of word indices in the original text. The remaining text keeps its
    case and whitespace. A run of lines may extend beyond the duplicate passage, so leading and
    trailing words that are new to its cluster are preserved.

    Null and empty texts are unchanged, and texts are never truncated. Null ids sort last, and ties
    on id are broken by a hash. Rows with the same id and text are treated as one document and get
    the same result. Empty input returns no rows. Other columns are preserved, except that the two
    new columns overwrite any with the same names.
    """
    spark = documents.sparkSession
    key = row_key(id_column, text_column)
    texts = documents.select(*key, col(text_column).alias("text"))
    paragraph_words = paragraph_words or min_words
    banding = Banding.tuned(threshold, recall, max_hashes)
    sketch = _compute_sketch(min_words, paragraph_words, shingle_words, banding)

    with ScratchSpace(spark) as scratch:
        sketches = texts.select(*ROW_KEY, sketch.alias("sketch")).select(
            *ROW_KEY, "sketch.*"
        )
        with ScratchSpace(spark) as step_scratch:
            sketches = step_scratch.table(sketches)
            segments = scratch.table(_find_colliding_segments(sketches, step_scratch))
            paragraphs = _find_duplicate_paragraphs(
                texts,
                sketches,
                JaccardThreshold(threshold),
                shingle_words,
                step_scratch,
            )
            paragraphs = scratch.table(paragraphs)
        duplicates = segments.filter("is_copy").select(*paragraphs.columns)
        windows = _find_duplicate_windows(
            texts, segments.filter("NOT is_copy"), min_words, scratch
        )
        spans = (
            _collapse_overlapping_spans(duplicates.union(windows), min_words)
            .drop("cell")
            .unionByName(paragraphs)
        )
        spans = spans.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        joined, match_column = join_results(documents, key, spans)

    @arrow_udf("text string, spans array<array<bigint>>, n bigint")
    def remove_spans_udf(column: pa.Array, spans: pa.Array) -> pa.Array:
        return _map_word_batches(
            column,
            spans,
            lambda *batch: pa.array(_remove_spans(*batch), _REMOVAL_ARROW_TYPE),
        )

    result_column = temp_column_name()
    matched_text = when(isnotnull(match_column), make_valid_utf8(text_column))
    joined = joined.withColumn(
        result_column, remove_spans_udf(matched_text, col(match_column)["spans"])
    )
    columns = {
        text_column: coalesce(col(result_column)["text"], text_column),
        "removed_spans": col(result_column)["spans"],
        "n_removed_words": col(result_column)["n"],
    }
    return joined.withColumns(columns).drop(match_column, result_column)


def _find_duplicate_paragraphs(
    texts: DataFrame,
    sketches: DataFrame,
    jaccard: JaccardThreshold,
    shingle_words: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `start` and `end` of every paragraph except the first in each cluster."""
    location = struct(*ROW_KEY, "start", "length").alias("place")
    paragraphs = sketches.select(*ROW_KEY, inline("paragraphs")).withColumn(
        "place", location
    )
    distinct = scratch.table(deduplicate_sets(paragraphs, "tokens"))
    bands = distinct.selectExpr("set_id AS holder", "0 AS size", "tokens")
    buckets = group_tokens_by_frequency(bands, scratch)
    postings = scratch.table(
        buckets.selectExpr("holder AS set_id", "run AS bucket", "n_holders")
    )

    def compute_shingles(words: TokenizedBatch, spans: pa.ListArray) -> pa.Array:
        offsets = counts_to_offsets(pc.list_value_length(spans).to_numpy())
        flat_spans = spans.flatten()
        starts = (
            flat_spans.field("start").to_numpy()
            + words.offsets[parent_indices(offsets)]
        )
        lengths = flat_spans.field("length").to_numpy()
        sets = shingle_sets(
            words.hashes()[concat_ranges(starts, lengths)],
            counts_to_offsets(lengths),
            shingle_words,
        )
        return to_list_array(to_list_array(*sets), offsets)

    @arrow_udf("array<array<bigint>>")
    def compute_shingles_udf(column: pa.Array, spans: pa.Array) -> pa.Array:
        return _map_word_batches(column, spans, compute_shingles)

    colliding = distinct.join(postings, "set_id", "left_semi").select(
        "set_id", "place.*"
    )
    candidates = _join_texts_with_values(
        texts, colliding, struct("set_id", "start", "length")
    )
    candidates = candidates.withColumn(
        "shingles", compute_shingles_udf("text", "wanted")
    )
    sets = candidates.select(*ROW_KEY, inline(arrays_zip("wanted", "shingles")))
    sets = sets.select("*", "wanted.*").select("set_id", location, "shingles")
    size = F.size("shingles").cast("bigint")
    sets = scratch.table(sets.dropDuplicates(["set_id"]).withColumn("size", size))

    clusters = scratch.table(group_similar_sets(sets, postings, jaccard, scratch))
    earliest = distinct.join(clusters, "set_id", "left")
    earliest = earliest.filter("n_copies > 1 OR first IS NOT NULL")
    earliest = earliest.select("digest", coalesce("first", "place").alias("first"))
    duplicates = paragraphs.join(earliest, "digest").filter("place > first")
    members = sets.join(clusters, "set_id").withColumn("shingle", explode("shingles"))
    new_shingles = members.groupBy("first", "shingle").agg(
        F.min("place").alias("place")
    )
    new_shingles = (
        new_shingles.filter("place > first")
        .groupBy("place")
        .agg(collect_list("shingle").alias("new"))
    )
    duplicates = duplicates.join(new_shingles, "place", "left")
    duplicates = scratch.table(
        duplicates.selectExpr("place.*", "if(is_run, new, NULL) AS new")
    )
    full_spans = duplicates.filter("new IS NULL").selectExpr(
        *ROW_KEY, "start", "start + length AS end"
    )
    return full_spans.union(
        _trim_line_runs(texts, duplicates.filter("new IS NOT NULL"), shingle_words)
    )


def _trim_line_runs(texts: DataFrame, line_runs: DataFrame, width: int) -> DataFrame:
    """Trim each run of lines to the span from its first to its last shingle not in `new`."""

    def trim_spans(words: TokenizedBatch, runs_by_text: pa.ListArray) -> pa.Array:
        shingles = window_hashes(words.hashes(), width).view(np.int64)

        def trim_span(
            offset: int, start: int, length: int, new: list[int]
        ) -> list[int]:
            run_shingles = shingles[offset + start :][: max(length - width + 1, 0)]
            seen_starts = start + np.flatnonzero(~np.isin(run_shingles, new))
            return (
                [seen_starts[0], seen_starts[-1] + width]
                if len(seen_starts)
                else [start, start + length]
            )

        rows = zip(words.offsets, runs_by_text.to_pylist())
        spans = [[trim_span(offset, **run) for run in runs] for offset, runs in rows]
        return pa.array(spans, _REMOVAL_ARROW_TYPE.field("spans").type)

    @arrow_udf("array<array<bigint>>")
    def trim_spans_udf(column: pa.Array, runs_by_text: pa.Array) -> pa.Array:
        return _map_word_batches(column, runs_by_text, trim_spans)

    texts_with_runs = _join_texts_with_values(
        texts, line_runs, struct("start", "length", "new")
    )
    spans = texts_with_runs.select(
        *ROW_KEY, explode(trim_spans_udf("text", "wanted")).alias("span")
    )
    return spans.selectExpr(*ROW_KEY, "span[0] AS start", "span[1] AS end")


def _find_colliding_segments(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find segments (consecutive windows with one anchor) that may occur in another document.

    A segment flagged `is_copy` is identical to the one in the anchor's first document and can be
    removed in full. The rest must be compared window by window.
    """
    segments = sketches.select(*ROW_KEY, inline("segments"))
    anchors = segments.groupBy("anchor").agg(
        expr("min(row_id) AS first"),
        expr("min(row_id) < max(row_id) AS is_shared"),
        expr("min_by(content, row_id) AS original"),
        expr("min(content) < max(content) AS varies"),
    )
    shared = segments.join(scratch.table(anchors.filter("is_shared")), "anchor")
    flagged = shared.withColumn(
        "is_copy", expr("row_id > first AND content = original")
    )
    columns = *ROW_KEY, "anchor", "is_copy", "start", "start + length AS end"
    return flagged.filter("is_copy OR varies").selectExpr(*columns)


def _find_duplicate_windows(
    texts: DataFrame, segments: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the spans of windows in `segments` that also occur in a document with a lower id."""

    def extract_windows(
        words: TokenizedBatch, target_anchors: pa.ListArray
    ) -> pa.Array:
        hashes = words.hashes()
        starts, anchors, offsets = window_anchors(hashes, words.offsets, width)
        selected = np.flatnonzero(
            pc.is_in(anchors.view(np.int64), target_anchors.flatten())
        )
        starts = starts[selected]
        offsets = np.searchsorted(selected, offsets)
        content_hashes = window_hashes(hashes, width)[starts].view(np.int64)
        fields = [content_hashes, starts - words.offsets[parent_indices(offsets)]]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["window", "start"]), offsets
        )

    @arrow_udf("array<struct<window: bigint, start: bigint>>")
    def extract_windows_udf(column: pa.Array, target_anchors: pa.Array) -> pa.Array:
        return _map_word_batches(column, target_anchors, extract_windows)

    candidates = _join_texts_with_values(texts, segments, col("anchor"))
    windows = scratch.table(
        candidates.select(
            *ROW_KEY, extract_windows_udf("text", "wanted").alias("windows")
        )
    )
    windows = windows.select(*ROW_KEY, inline("windows"))
    id_bounds = F.min("row_id").alias("first"), F.max("row_id").alias("last")
    earliest = scratch.table(
        windows.groupBy("window").agg(*id_bounds).filter("first < last").drop("last")
    )
    duplicates = windows.join(earliest, "window").filter("row_id > first")
    return duplicates.selectExpr(*ROW_KEY, "start", f"start + {width} AS end")


def _collapse_overlapping_spans(spans: DataFrame, min_length: int) -> DataFrame:
    """Merge spans that start in the same `min_length`-wide bin; none is shorter, so they overlap."""
    bins = spans.groupBy(*ROW_KEY, expr(f"start DIV {min_length} AS cell"))
    return bins.agg(F.min("start").alias("start"), F.max("end").alias("end"))


def _join_texts_with_values(
    texts: DataFrame, rows: DataFrame, value: Column
) -> DataFrame:
    """Return the texts referenced by `rows`, collecting `value` per text into the set `wanted`."""
    values_by_text = rows.groupBy(*ROW_KEY).agg(collect_set(value).alias("wanted"))
    joined, match_column = join_results(
        texts, [col(name) for name in ROW_KEY], values_by_text, "inner"
    )
    return joined.select(*texts.columns, col(match_column)["wanted"].alias("wanted"))


def _map_word_batches(
    texts: pa.Array,
    values: pa.Array,
    func: Callable[[TokenizedBatch, pa.Array], pa.Array],
) -> pa.Array:
    """Apply `func` to each tokenized batch of texts and the corresponding rows of `values`."""
    texts = as_bytes(texts)
    batches = weighted_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
    return pa.concat_arrays(
        [func(TokenizedBatch(texts[rows]), values[rows]) for rows in batches]
    )


def _compute_sketch(
    min_words: int, paragraph_words: int, shingle_words: int, banding: Banding
) -> Column:
    """Sketch each text as segments (anchor, content hash) and paragraphs (digest, bands)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedBatch(texts)
        hashes = words.hashes()
        starts, anchors, offsets = window_anchors(hashes, words.offsets, min_words)
        is_segment_start = (np.diff(parent_indices(offsets), prepend=-1) > 0) | (
            anchors != np.roll(anchors, 1)
        )
        first_windows = np.flatnonzero(is_segment_start)
        content_hashes = np.add.reduceat(
            window_hashes(hashes, min_words)[starts], first_windows
        )
        lengths = np.diff(first_windows, append=len(starts)) + min_words - 1
        fields = {
            "anchor": anchors[first_windows].view(np.int64),
            "content": content_hashes.view(np.int64),
        }
        segments = _group_spans_by_text(words, starts[first_windows], lengths, fields)

        starts, lengths, is_run = paragraph_spans(words, paragraph_words, min_words)
        shingles, bounds = shingle_sets(
            hashes[concat_ranges(starts, lengths)],
            counts_to_offsets(lengths),
            shingle_words,
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(bounds)
        ]
        bands = banding.bands(shingles, bounds).ravel()
        bands = to_list_array(bands, np.arange(len(starts) + 1) * banding.n_bands)
        fields = {
            "digest": pa.array(digests, pa.binary()),
            "tokens": bands,
            "is_run": is_run,
        }
        paragraphs = _group_spans_by_text(words, starts, lengths, fields)
        return pa.StructArray.from_arrays(
            [segments, paragraphs], ["segments", "paragraphs"]
        )

    @arrow_udf(_SKETCH_SCHEMA)
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return map_byte_batches(texts, sketch_batch)

    return sketch_udf("text")


def _group_spans_by_text(
    words: TokenizedBatch, starts: np.ndarray, lengths: np.ndarray, extra_fields: dict
) -> pa.Array:
    """Group a batch's sorted word spans into one list per text, with text-relative starts."""
    offsets = np.searchsorted(starts, words.offsets)
    spans = {
        "start": starts - words.offsets[parent_indices(offsets)],
        "length": lengths,
    }
    return to_list_array(
        pa.record_batch(spans | extra_fields).to_struct_array(), offsets
    )


def _remove_spans(
    words: TokenizedBatch, spans: pa.ListArray
) -> Iterator[tuple[bytes | None, list, int]]:
    """Yield the remaining text (None if no spans), merged spans and removed word count per text."""
    for text_index, text_spans in enumerate(spans):
        if not text_spans.is_valid:
            yield None, [], 0
            continue
        starts, ends = merge_spans(
            *(field.to_numpy() for field in text_spans.values.flatten())
        )
        word_slice = slice(*words.offsets[text_index : text_index + 2])
        # The whitespace before word `n` is the byte range [`gap_starts[n]`, `gap_ends[n]`).
        gap_starts = np.append(
            words.text_starts[text_index],
            words.starts[word_slice] + words.lengths[word_slice],
        )
        gap_ends = np.append(
            words.starts[word_slice], words.text_starts[text_index + 1] - 1
        )
        chunks, position = [], gap_starts[0]
        for start, end in zip(starts, ends):
            chunks.append(words.joined[position : gap_starts[start]])
            if start > 0 and end < len(gap_ends) - 1:
                gaps = (words.joined[gap_starts[n] : gap_ends[n]] for n in (start, end))
                chunks.append(max(gaps, key=lambda gap: gap.count(b"\n")))
            position = gap_ends[end]
        chunks.append(words.joined[position : gap_ends[-1]])
        yield b"".join(chunks), np.column_stack([starts, ends]).tolist(), int(
            (ends - starts).sum()
        )
