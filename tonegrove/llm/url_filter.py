"""URL allow/block filtering using rules, with an n-gram logistic regression as the fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    when,
)

from tonegrove.llm.rows import lower_ascii
from tonegrove.llm.sampling import sample_per_label
from tonegrove.llm.texts import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    parent_indices,
    weighted_slices,
    window_hashes,
)

NGRAM_SIZES = (3, 4, 5)

_BATCH_CHARS = 1 << 18


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash slot, plus a bias."""

    weights: np.ndarray
    bias: float

    def block_probabilities(self, ngrams: _NgramMatrix) -> np.ndarray:
        terms = self.weights[ngrams.slots] * ngrams.values
        log_odds = np.bincount(ngrams.rows, terms, ngrams.n_rows) + self.bias
        return 0.5 + 0.5 * np.tanh(log_odds / 2)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    return coalesce(lower_ascii(regexp_extract(url, "://([^/?#]*)", 1)), lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if the URL has no `://`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def fit_url_model(
    labelled_df: DataFrame,
    *,
    examples_per_class: int = 2000,
    n_slots: int = 1 << 16,
    penalty: float = 1e-4,
    steps: int = 200,
) -> UrlModel:
    """Fit a model on `url` and boolean `blocked`, sampling up to `examples_per_class` per class.

    Classes are weighted equally, and `penalty` is the L2 regularization strength. Rows with nulls
    are dropped and duplicates count once. With no training data, every URL gets probability 0.5.
    """
    url_parts = struct(url_host("url").alias("host"), url_path("url").alias("path"))
    examples = labelled_df.select("url", "blocked").dropna()
    examples = examples.select(
        col("blocked").alias("label"), url_parts.alias("example")
    )
    sample = (
        sample_per_label(examples, examples_per_class)
        .select("*", "example.*")
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("slot", "ascending")])

    ngrams = _NgramMatrix(sample["host"], sample["path"], n_slots)
    labels = np.array(sample["label"].to_pylist(), int)
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]
    # Nesterov accelerated gradient descent. Rows have roughly unit norm, so step size 1 is stable.
    params = lookahead = np.zeros(n_slots + 1)
    for step in range(steps):
        errors = (
            UrlModel(lookahead[:-1], lookahead[-1]).block_probabilities(ngrams) - labels
        ) * sample_weights
        gradient = np.bincount(
            ngrams.slots, errors[ngrams.rows] * ngrams.values, n_slots
        )
        updated = lookahead - np.append(
            gradient + penalty * lookahead[:-1], errors.sum()
        )
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return UrlModel(params[:-1], float(params[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url_column: str = "url",
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, `rule` and `verdict`, without a shuffle.

    The longest matching rule applies, and `rule` holds its host and path; ties resolve to block.
    If no rule matches, a URL is blocked when its probability exceeds `threshold`. A URL that is
    null or has no `://` gets an empty host and path, and is scored by the bias alone. URLs are
    never truncated. Duplicate rows are kept, and existing columns with these names are overwritten.
    """

    @arrow_udf("double")
    def predict_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        sizes = pc.add(pc.binary_length(hosts), pc.binary_length(paths)).to_numpy()
        batches = (
            _NgramMatrix(hosts[row_slice], paths[row_slice], len(model.weights))
            for row_slice in weighted_slices(sizes, _BATCH_CHARS)
        )
        return pa.array(
            np.concatenate([model.block_probabilities(ngrams) for ngrams in batches])
        )

    url = make_valid_utf8(url_column)
    rule = _match_longest_rule(rules)
    prediction = when(col("block_probability") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("block_probability", predict_probability("host", "path"))
        .withColumns(
            {"rule": rule["name"], "verdict": coalesce(rule["verdict"], prediction)}
        )
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


class _NgramMatrix:
    """A sparse feature matrix of the hashed character n-grams of URLs.

    Hosts and paths are hashed and normalized separately, so a long path cannot outweigh its host.
    """

    def __init__(self, hosts: pa.Array, paths: pa.Array, n_slots: int) -> None:
        self.n_rows = len(hosts)
        parts = [
            self._cells(texts, seed, n_slots)
            for seed, texts in enumerate((hosts, paths))
        ]
        self.rows, self.slots, self.values = map(np.concatenate, zip(*parts))

    @staticmethod
    def _cells(texts: pa.Array, seed: int, n_slots: int) -> tuple[np.ndarray, ...]:
        padded_texts = [f"^{text}$" for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        hashes = mix64((code_points + np.uint64(seed << 32)) * GOLDEN_RATIO_64)
        row_ids = parent_indices(
            counts_to_offsets([len(text) for text in padded_texts])
        )
        flat_indices = []
        for size in NGRAM_SIZES:
            slots = (window_hashes(hashes, size) % np.uint64(n_slots)).view(np.int64)
            start_rows = row_ids[: len(slots)]
            flat_indices.append(
                (start_rows * n_slots + slots)[start_rows == row_ids[size - 1 :]]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        rows, slots = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_slots
        )
        return rows, slots, np.bincount(rows)[rows] ** -0.5
