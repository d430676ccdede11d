"""Brute-force reference implementations for testing the operators."""

import itertools


def connected_components(items: list, has_edge) -> list[int]:
    """Return the smallest index in each item's connected component."""
    roots = list(range(len(items)))
    for left, right in itertools.combinations(range(len(items)), 2):
        if roots[left] != roots[right] and has_edge(items[left], items[right]):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def shingles(text: str | None, width: int) -> list[bytes]:
    words = (text or "").encode().lower().split()
    return [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
