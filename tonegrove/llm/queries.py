"""Queries that run the operators with production settings on the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    when,
)

from tonegrove.llm.decontamination import find_contamination
from tonegrove.llm.html_extraction import extract_main_text
from tonegrove.llm.jaccard_join import find_near_duplicates
from tonegrove.llm.language_id import fit_dictionaries, identify_languages
from tonegrove.llm.mixing import Level, mix_sources
from tonegrove.llm.substring_dedup import remove_repeated_passages
from tonegrove.llm.texts import word_count
from tonegrove.llm.token_counts import count_tokens
from tonegrove.llm.vector_search import build_index, quantize, search_index

N_FOLDS = 5
QUERY_STRIDE = 50
N_NEIGHBOURS = 5
VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
LONG_FORM_BYTES = 8000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, or null if its id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0


def training_mix() -> list[Level]:
    """Return the mix weights: 25% long-form, English at 2x any other language, sources equal."""
    is_long = octet_length("text") >= LONG_FORM_BYTES
    domain = when(is_long, "long_form").otherwise("general")
    return [
        Level(domain, {"general": 3, "long_form": 1}),
        Level("lang", {"en": 2}),
        Level("source"),
    ]


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and margin, using dictionaries fit on the training folds."""
    documents = read_table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(documents.filter(~is_held_out()))
    return identify_languages(documents, dictionaries).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches among all quantized embeddings for every 50th `vec_id`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search_index(build_index(vectors), queries, N_NEIGHBOURS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(documents.select("doc_id", "text"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix with the corpus's word count, with one row per document and epoch."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), training_mix(), word_count("text")
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path)
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint")
    return extracted.select(
        "page_id", "url", "text", n_chars.alias("n_chars"), "n_shared_lines"
    )
