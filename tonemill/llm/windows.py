"""Sliding-window hashes and minima, computed in a logarithmic number of array passes."""

from collections.abc import Iterator

import numpy as np

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` unsigned symbols."""
    hashes = symbols * np.uint64(_GOLDEN_GAMMA)
    for level, step in enumerate(_doubling_steps(width)):
        combined = hashes[:-step] * np.uint64(
            pow(_GOLDEN_GAMMA, 5 ** (level + 1), 2**64) | 2
        )
        combined += hashes[step:]
        hashes = combined
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
