"""Word tokenization of text batches into NumPy arrays."""

import numpy as np
import pyarrow as pa
import xxhash

from tonemill.llm.batches import flatten_to_bytes, positions_to_item_indices
from tonemill.llm.spans import build_span_columns


class Words:
    """The hash, row index, line index and row-relative byte range of each word in a batch.

    Words are split on ASCII whitespace, and A-Z is lowercased before hashing.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_to_bytes(texts)
        data = np.insert(data, offsets[1:], ord("\n"))
        offsets = offsets + np.arange(len(offsets))
        is_space = (data == ord(" ")) | ((ord("\t") <= data) & (data <= ord("\r")))
        starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, data.tobytes().lower().split()),
            np.uint64,
            len(starts),
        )
        self.rows = positions_to_item_indices(offsets, starts)
        self.lines = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
        self.starts, self.ends = starts - offsets[self.rows], ends - offsets[self.rows]

    def spans(
        self, docs: pa.RecordBatch, start_indices: np.ndarray, word_counts: np.ndarray
    ) -> dict:
        """Build the ``SPAN_SCHEMA`` columns for runs of consecutive words."""
        return build_span_columns(
            docs,
            self.rows[start_indices],
            self.starts[start_indices],
            self.ends[start_indices + word_counts - 1],
        )
