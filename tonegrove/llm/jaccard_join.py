"""Near-duplicate document detection using an exact Jaccard join on PartEnum signatures.

PartEnum (Arasu, Ganti and Kaushik, 2006) hash-partitions shingles into groups, and each group into
three parts. A signature hashes a document's shingles in two of a group's parts. Similar documents
in the same size band differ in few shingles, so they are guaranteed to share many signatures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from tonegrove.llm.rows import ROW_KEY, join_results, deduplicate_flagged_rows, row_key
from tonegrove.llm.scratch import ScratchSpace
from tonegrove.llm.set_filters import (
    JaccardThreshold,
    deduplicate_sets,
    group_tokens_by_frequency,
    apply_prefix_filter,
)
from tonegrove.llm.set_groups import group_similar_sets
from tonegrove.llm.texts import (
    GOLDEN_RATIO_64,
    TokenizedBatch,
    map_byte_batches,
    mix64,
    counts_to_offsets,
    concat_ranges,
    shingle_sets,
    to_list_array,
)
from tonegrove.runtime import materialize

N_PARTS = 3
SUBSETS = np.array(list(combinations(range(N_PARTS), 2)))

# Adding or removing a shingle changes the signature of every subset that includes its part.
SIGNATURES_CHANGED_PER_EDIT = int((SUBSETS == 0).sum())

# Ratio of a band's signatures to those that can change; the surplus lets us skip the most frequent.
SURPLUS = 1.25

_SIGNATURES_ARROW_TYPE = pa.list_(
    pa.struct({"spoilable": pa.int64(), "tokens": pa.list_(pa.int64())})
)


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return each document's id, `n_shingles` and `component_id` (the minimum id in its group).

    Each document is represented by its set of `shingle_words`-word shingles, with A-Z lowercased.
    A shorter document has a single shingle of all its words. Two sets match if their Jaccard
    similarity is at least `threshold`, and groups are the connected components of those matches.
    There are no false negatives at any text length.

    Null texts and texts without words never match. Duplicate rows are preserved, and different
    texts that share an id are grouped independently. Rows with a null id match as usual, but
    `component_id` is null only if every id in the group is null. Other columns are ignored, and
    empty input returns no rows.
    """
    members = _assign_groups(
        documents, id_column, text_column, JaccardThreshold(threshold), shingle_words
    )
    return members.select(
        col("place.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Keep the row with the minimum id in each `find_near_duplicates` group, with all its columns.

    Rows with the same id and text are deduplicated. Ties between different texts that share an id
    are broken by hash.
    """
    members = _assign_groups(
        documents, id_column, text_column, JaccardThreshold(threshold), shingle_words
    )
    decisions = members.selectExpr("place.*", "place = first AS stays").groupBy(
        *ROW_KEY, "stays"
    )
    key = row_key(id_column, text_column)
    joined, result_column = join_results(
        documents, key, decisions.count().filter("NOT stays OR count > 1")
    )
    retained = joined.filter(coalesce(col(result_column)["stays"], lit(True)))
    return deduplicate_flagged_rows(
        retained, key, is_repeated=isnotnull(result_column)
    ).drop(result_column)


def generate_signatures(
    shingles: np.ndarray, jaccard: JaccardThreshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(max_changed, signatures)` for each size band of a shingle set.

    `max_changed` bounds how many of the signatures can differ in a similar set. Bands end at powers
    of two, and a pair is compared in the band of its larger set. Signatures of empty parts would
    match unrelated sets, so they are omitted unless too few others remain.
    """
    size = len(shingles)
    max_match_size = jaccard.largest_partner(len(shingles))
    for band in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        band_max = 1 << band
        min_signatures = (
            SIGNATURES_CHANGED_PER_EDIT
            * jaccard.most_differences(band_max, band_max)
            * SURPLUS
        )
        n_groups = math.ceil(min_signatures / len(SUBSETS)) + 2
        parts = np.zeros(n_groups * N_PARTS, np.uint64)
        np.add.at(parts, (shingles % np.uint64(len(parts))).view(np.int64), shingles)
        subset_sums = parts.reshape(n_groups, N_PARTS)[:, SUBSETS].sum(axis=2).ravel()
        slots = np.arange(len(subset_sums), dtype=np.uint64) + np.uint64(band << 48)
        hashes = mix64(subset_sums + slots * GOLDEN_RATIO_64).view(np.int64)

        max_changed = SIGNATURES_CHANGED_PER_EDIT * jaccard.most_differences(
            size, min(max_match_size, band_max)
        )
        non_empty = hashes[subset_sums != 0]
        yield (
            (max_changed, non_empty)
            if len(non_empty) > max_changed
            else (len(hashes), hashes)
        )


def _assign_groups(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    jaccard: JaccardThreshold,
    shingle_words: int,
) -> DataFrame:
    """Return each row's key (`place`), shingle count (`size`) and group's minimum key (`first`)."""
    spark = documents.sparkSession
    key = row_key(id_column, text_column)
    key_struct = struct(*key, col(id_column).alias("id")).alias("place")

    with ScratchSpace(spark) as scratch:
        # Signatures are as numerous as shingles, so generate them only for candidate sets.
        with ScratchSpace(spark) as filter_scratch:
            rows = documents.select(
                key_struct,
                _set_fingerprint(text_column, jaccard, shingle_words).alias("outline"),
            )
            rows = filter_scratch.table(rows.select("place", "outline.*"))
            sets = filter_scratch.table(
                deduplicate_sets(rows.filter("size > 0"), "size", "prefix")
            )
            originals = sets.selectExpr("digest", "set_id", "place AS original")
            originals, rows = scratch.table(originals), scratch.table(
                rows.drop("prefix")
            )
            candidates = (
                apply_prefix_filter(sets, jaccard, filter_scratch)
                .select("place.*", "set_id")
                .drop("id")
            )
            joined, result_column = join_results(documents, key, candidates, "inner")

        texts = joined.select(
            f"{result_column}.set_id", key_struct, col(text_column).alias("text")
        )
        sets = texts.dropDuplicates(["set_id"]).withColumn(
            "shingles", _shingles("text", shingle_words)
        )
        sets = scratch.table(
            sets.withColumn("size", F.size("shingles").cast("bigint")).drop("text")
        )
        with ScratchSpace(spark) as signature_scratch:
            postings = scratch.table(
                _select_rarest_signatures(sets, jaccard, signature_scratch)
            )

        representatives = originals.join(
            group_similar_sets(sets, postings, jaccard, scratch), "set_id", "left"
        )
        first_key = coalesce("first", "original", "place").alias("first")
        return materialize(
            rows.join(representatives, "digest", "left").select(
                "place", "size", first_key
            )
        )


def _select_rarest_signatures(
    sets: DataFrame, jaccard: JaccardThreshold, scratch: ScratchSpace
) -> DataFrame:
    """Bucket each set by its rarest signatures, using one more than can differ in a similar set."""

    @arrow_udf("array<struct<spoilable: bigint, tokens: array<bigint>>>")
    def signatures_udf(column: pa.Array) -> pa.Array:
        shingle_arrays = (
            shingles.values.to_numpy().view(np.uint64) for shingles in column
        )
        return pa.array(
            [
                list(generate_signatures(shingles, jaccard))
                for shingles in shingle_arrays
            ],
            _SIGNATURES_ARROW_TYPE,
        )

    bands = sets.select("set_id", inline(signatures_udf("shingles")))
    bands = bands.withColumns(
        {"holder": monotonically_increasing_id(), "size": F.size("tokens")}
    )
    bands = scratch.table(bands)
    token_groups = group_tokens_by_frequency(bands, scratch).join(
        bands.select("holder", "set_id", "spoilable"), "holder"
    )
    return token_groups.filter("position <= spoilable").selectExpr(
        "set_id", "run AS bucket", "n_holders"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedBatch(texts)
    return shingle_sets(words.hashes(), words.offsets, shingle_words)


def _shingles(text_column: str, shingle_words: int) -> Column:
    @arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return map_byte_batches(
            texts, lambda batch: to_list_array(*_shingle_sets(batch, shingle_words))
        )

    return shingles_udf(text_column)


def _set_fingerprint(
    text_column: str, jaccard: JaccardThreshold, shingle_words: int
) -> Column:
    """Return the `digest`, `size` and `prefix` (for prefix filtering) of a text's shingle set."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        sizes = np.diff(offsets)
        lengths = np.minimum(jaccard.screening_length(sizes), sizes)
        prefixes = to_list_array(
            shingles[concat_ranges(offsets[:-1], lengths)], counts_to_offsets(lengths)
        )
        fields = [pa.array(digests, pa.binary()), sizes, prefixes]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "prefix"])

    @arrow_udf("digest binary, size bigint, prefix array<bigint>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return map_byte_batches(texts, fingerprint_batch)

    return fingerprint_udf(text_column)
