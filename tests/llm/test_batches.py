import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tonemill.llm.batches import (
    flatten_to_bytes,
    slice_texts_by_bytes,
    rebatch_by_group,
)
from tonemill.llm.windows import window_hashes, window_minima


@settings(max_examples=100)
@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebatching_preserves_groups_and_bounds_batch_size(keys, batch_size, limit):
    keys = sorted(keys)
    batches = pa.table({"key": keys}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", limit)
    ]
    assert sum(rebatched, []) == keys
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(rebatched, rebatched[1:])
    )
    assert all(len(batch) - batch.count(batch[-1]) < limit for batch in rebatched)


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["abc", None, "", "x" * 50, "é", "de"])
    slices = [texts[row_slice] for row_slice in slice_texts_by_bytes(texts, 4)]
    assert len(slices) > 1 and pa.concat_arrays(slices) == texts
    assert (
        b"".join(flatten_to_bytes(part)[0].tobytes() for part in slices)
        == f"abc{'x' * 50}éde".encode()
    )
    assert not list(slice_texts_by_bytes(texts[:0]))


@settings(max_examples=100)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_window_hashes_and_minima_match_brute_force(symbols, width):
    windows = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    values = np.array(symbols, np.uint8)
    hashes = window_hashes(values, width).tolist()
    assert window_minima(values, width).tolist() == list(map(min, windows))
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
