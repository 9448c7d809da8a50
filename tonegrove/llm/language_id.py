"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary, which is plain text in that language. A
document is compressed with every dictionary and assigned the language with the smallest output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    substring,
)

from tonegrove.llm.rows import with_struct_fields
from tonegrove.llm.sampling import sample_per_label
from tonegrove.llm.texts import map_byte_batches

UNDETERMINED = "und"

# Compress in short blocks so that matches come from the dictionary rather than the text itself.
BLOCK_BYTES = 1024
EXCERPT_CHARS = 400

_PREDICTION_ARROW_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    *,
    documents_per_language: int = 1024,
    dictionary_bytes: int = 128 << 10,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary per language from excerpts of up to `documents_per_language` documents.

    Rows with a null or `und` label or without letters are ignored, and excerpts are deduplicated.
    Invalid UTF-8 bytes act as word separators. Empty input returns no dictionaries. Raises
    `ValueError` if there are more than `max_languages` labels.
    """
    text = col(text_column)
    excerpt_start = greatest(((length(text) - EXCERPT_CHARS) / 2).cast("int"), lit(1))
    excerpt = make_valid_utf8(substring(text, excerpt_start, EXCERPT_CHARS))
    excerpts = labelled.select(
        col(lang_column).alias("label"), excerpt.alias("example")
    )
    excerpts = excerpts.filter(
        (col("label") != UNDETERMINED) & col("example").rlike(r"\p{L}")
    )
    sample = sample_per_label(excerpts, documents_per_language)
    sample = (
        sample.limit(max_languages * documents_per_language + 1)
        .toArrow()
        .sort_by("slot")
    )

    by_language = defaultdict(list)
    for language, words in zip(
        sample["label"].to_pylist(), _extract_vocabularies(sample["example"])
    ):
        by_language[language].append(words.rstrip())
    if len(by_language) > max_languages:
        raise ValueError(
            f"{lang_column} has more than {max_languages} different values."
        )
    return {
        language: b"".join(parts)[:dictionary_bytes]
        for language, parts in by_language.items()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    text_column: str = "text",
    *,
    min_margin: float = 0.01,
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` to every row, in one pass without a shuffle.

    `score` is the margin `1 - best / runner_up` between the two smallest compressed sizes, or 1 if
    there is only one language. Rows scoring below `min_margin` are rejected. Ties are broken
    alphabetically and score 0. Null texts and texts without letters are rejected as `und` with
    score 0, as is every text if `dictionaries` is empty. Texts are never truncated. Duplicate rows
    are preserved, and existing columns with the same names are overwritten.
    """
    languages = sorted(dictionaries)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _make_compressor(dictionaries[language]) for language in languages
        ]

        def predict(words: bytes) -> tuple[str, float, bool]:
            if not words or not languages:
                return UNDETERMINED, 0.0, True
            blocks = [
                words[i : i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)
            ]
            sizes = [
                sum(len(compressor.compress(block)) for block in blocks)
                for compressor in compressors
            ]
            best, runner_up = sorted([*sizes, np.inf])[:2]
            margin = 1 - best / runner_up
            return languages[sizes.index(best)], margin, margin < min_margin

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [predict(words) for words in _extract_vocabularies(texts)],
                _PREDICTION_ARROW_TYPE,
            )

        for texts in batches:
            yield map_byte_batches(texts, predict_batch)

    # Mark the UDF nondeterministic, or a filter on the result would make Spark evaluate it twice.
    return with_struct_fields(
        documents, predict_udf.asNondeterministic()(make_valid_utf8(text_column))
    )


def _extract_vocabularies(texts: pa.Array) -> list[bytes]:
    """Return each text's distinct lowercase words, space-delimited; empty if it has no letters.

    Punctuation, case and repetition are noise that would otherwise dominate the language signal.
    """
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
    normalized = pc.replace_substring_regex(texts, r"[^\pL\pM ]+", " ").cast(
        pa.large_binary()
    )
    return [
        b" ".join([b"", *dict.fromkeys(text.split()), b""]) if is_valid else b""
        for text, is_valid in zip(normalized.to_pylist(), has_letter)
    ]


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=BLOCK_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
