"""Synthetic text generators and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def random_words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 12)))
        for _ in range(n)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
    return edited


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def is_similar(left: frozenset, right: frozenset, threshold: str = "0.8") -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(threshold) * (
        len(left) + len(right) - overlap
    )


def find_component_ids(n_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def similarity_groups(sets: list[frozenset], threshold: str = "0.8") -> list[int]:
    pairs = combinations(range(len(sets)), 2)
    return find_component_ids(
        len(sets), (p for p in pairs if is_similar(sets[p[0]], sets[p[1]], threshold))
    )


def with_conflicting_columns(df, *names: str):
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b c")))
