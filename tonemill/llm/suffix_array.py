"""Suffix sorting and longest previous factors (LPF) for one text shard (Crochemore and Ilie, 2008)."""

import numpy as np


def _pair_ranks(ranks: np.ndarray, width: int) -> np.ndarray:
    """Combine the ranks of ``width``-byte substrings into sort keys for substrings of twice that width."""
    return (ranks[:-width].astype(np.uint64) << np.uint64(32)) | ranks[width:]


def _rank_substrings(data: np.ndarray, depth: int) -> list[np.ndarray]:
    """Rank the substring at each position by prefix doubling, for widths 1, 2, 4, ... up to ``depth``."""
    ranks_by_level = [
        np.concatenate((data, np.zeros(4 * depth, np.uint8))).astype(np.uint32)
    ]
    for width in (1 << level for level in range(depth.bit_length() - 1)):
        if width < 4:
            ranks_by_level.append(
                (ranks_by_level[-1][:-width] << np.uint32(8 * width))
                | ranks_by_level[-1][width:]
            )
            continue
        keys = _pair_ranks(ranks_by_level[-1], width)
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.zeros(len(keys), np.uint32)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)
        ranks_by_level.append(ranks)
    return ranks_by_level


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the nearest preceding smaller value for each non-negative value, or -1 if there is none.

    All positions ascend a range-minimum tree together until a left sibling contains a smaller value, then
    descend into that sibling, so even sorted runs take at most a logarithmic number of passes.
    """
    result = np.full(len(values), -1, values.dtype)
    min_tree = [values]
    pending = np.arange(len(values), dtype=values.dtype)
    while len(min_tree[-1]) > 1:
        nodes = pending >> (len(min_tree) - 1)
        has_smaller = (nodes & 1).astype(bool) & (
            min_tree[-1][nodes - 1] < values[pending]
        )
        positions = pending[has_smaller]
        nodes = nodes[has_smaller] - 1
        pending = pending[~has_smaller]
        query_values = values[positions]
        for child_level in reversed(min_tree[:-1]):
            nodes = 2 * nodes + (child_level[2 * nodes + 1] < query_values)
        result[positions] = values[nodes]
        level = (
            min_tree[-1]
            if len(min_tree[-1]) % 2 == 0
            else np.append(min_tree[-1], min_tree[-1][-1])
        )
        min_tree.append(np.minimum(level[0::2], level[1::2]))
    return result


def _common_prefix_lengths(
    ranks_by_level: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.intp)
    for level in reversed(range(len(ranks_by_level))):
        lengths += (
            ranks_by_level[level][left + lengths]
            == ranks_by_level[level][right + lengths]
        ) << level
    return lengths


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return each start's longest common prefix length with any earlier start, capped at ``depth`` bytes.

    Among earlier suffixes, the best match is the nearest one on either side in suffix order.
    ``starts`` must be ascending, and every start must be followed by at least ``depth`` bytes.
    """
    ranks_by_level = _rank_substrings(data, depth)
    order = np.argsort(
        _pair_ranks(ranks_by_level[-1], 1 << (len(ranks_by_level) - 1))[starts]
    )
    suffixes = starts[order]
    max_lcp = np.zeros(len(starts), np.intp)
    for earlier_starts in (
        find_previous_smaller(suffixes),
        find_previous_smaller(suffixes[::-1].copy())[::-1],
    ):
        max_lcp = np.maximum(
            max_lcp,
            _common_prefix_lengths(ranks_by_level, suffixes, earlier_starts)
            * (earlier_starts >= 0),
        )
    factors = np.empty_like(max_lcp)
    factors[order] = np.minimum(max_lcp, depth)
    return factors
