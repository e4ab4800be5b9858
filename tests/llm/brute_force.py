"""Brute-force reference implementations of word splitting, shingling and similarity, used to verify the operators."""

from __future__ import annotations

import re
from collections.abc import Hashable, Mapping
from itertools import combinations


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all n-grams of `width` words. A shorter, non-empty input yields a single n-gram."""
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    return set(word_ngrams(split_words(ascii_lower(text)), width))


def jaccard_neighbours(
    sets: Mapping[Hashable, set], min_percent: int = 80
) -> dict[Hashable, set]:
    adjacency = {key: set() for key in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= min_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def connected_components(adjacency: Mapping[Hashable, set]) -> dict:
    labels = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels
