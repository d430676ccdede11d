"""A hierarchical index for Hamming search over fingerprints in Gray order (Tang et al., 2015)."""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_VISIT_BATCH_SIZE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each 64-bit code's rank in the reflected Gray sequence, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree index that groups consecutive fingerprints, which tend to be similar in Gray order.

    Each node stores the bits common to all fingerprints in its subtree, excluding those already covered
    by an ancestor. The masks on a root-to-leaf path therefore cover each bit exactly once, and the
    partial distances along the path sum to the leaf's Hamming distance.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        and_levels = [fingerprints]
        or_levels = [fingerprints]
        while len(and_levels[-1]) > 1:
            group_starts = np.arange(0, len(and_levels[-1]), _FAN_OUT)
            and_levels.append(np.bitwise_and.reduceat(and_levels[-1], group_starts))
            or_levels.append(np.bitwise_or.reduceat(or_levels[-1], group_starts))
        common_masks = [
            ~(and_bits ^ or_bits) for and_bits, or_bits in zip(and_levels, or_levels)
        ]
        self.patterns = and_levels
        self.masks = [
            child & ~np.repeat(parent, _FAN_OUT)[: len(child)]
            for child, parent in zip(common_masks, common_masks[1:])
        ]
        self.masks.append(common_masks[-1])

    def close_pairs(
        self, ends: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs ``i < j < ends[i]`` within Hamming distance ``max_distance``."""
        query_indices = np.flatnonzero(ends > np.arange(1, len(ends) + 1))
        stack = [
            (
                len(self.masks) - 1,
                query_indices,
                np.zeros_like(query_indices),
                np.zeros(len(query_indices), np.uint8),
            )
        ]
        while stack:
            level, *state = stack.pop()
            if len(state[0]) > _VISIT_BATCH_SIZE:
                stack.append((level, *(values[_VISIT_BATCH_SIZE:] for values in state)))
            query_indices, nodes, distances = (
                values[:_VISIT_BATCH_SIZE] for values in state
            )
            differing_bits = (
                self.fingerprints[query_indices] ^ self.patterns[level][nodes]
            ) & self.masks[level][nodes]
            distances = distances + np.bitwise_count(differing_bits)
            within_distance = distances <= max_distance
            query_indices = query_indices[within_distance]
            nodes = nodes[within_distance]
            distances = distances[within_distance]
            if level == 0:
                yield query_indices, nodes
                continue
            span = _FAN_OUT ** (level - 1)
            children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            overlaps_range = ((children + 1) * span > query_indices[:, None] + 1) & (
                children * span < ends[query_indices, None]
            )
            parents = np.nonzero(overlaps_range)[0]
            stack.append(
                (
                    level - 1,
                    query_indices[parents],
                    children[overlaps_range],
                    distances[parents],
                )
            )
