"""Document fingerprints based on a homomorphic multiset hash of paragraphs (Bellare and Micciancio, 1997).

Each paragraph (a non-blank line) is hashed to a vector of ``LANES`` odd integers between -255 and 255.
A fingerprint is the sum of these vectors modulo 2**32, stored as ``4 * LANES`` bytes. It is independent
of paragraph order and can be updated incrementally without reading the rest of the document. Because the
vectors of different paragraphs are nearly orthogonal, the cosine similarity of two fingerprints also
estimates paragraph overlap. The hash is not designed to resist adversarial collisions.

All column functions are row-wise: duplicate rows get the same result, other columns are unchanged and empty
input gives empty output. A null text is treated as empty, and a null fingerprint as that of an empty text.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tonemill.functions.columns import ColumnOrName
from tonemill.llm.batches import to_binary_array, flatten_to_bytes

LANES = 128

_LANE_DTYPE = np.dtype("<i4")
_PARAGRAPH_BATCH_SIZE = 1 << 14


def _sum_paragraph_hashes(text: bytes) -> np.ndarray:
    paragraphs = [line for line in text.splitlines() if line.strip()]
    total = np.full(LANES, -255 * len(paragraphs))
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
        digests = b"".join(hashlib.shake_128(line).digest(LANES) for line in batch)
        total += 2 * np.frombuffer(digests, np.uint8).reshape(-1, LANES).sum(
            axis=0, dtype=np.int64
        )
    return total.astype(_LANE_DTYPE)


def _hash_texts_to_lanes(texts: pa.Array) -> np.ndarray:
    sums = [
        _sum_paragraph_hashes(text.as_py() or b"")
        for text in texts.cast(pa.large_binary())
    ]
    return np.array(sums, _LANE_DTYPE).reshape(-1, LANES)


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, _ = flatten_to_bytes(
        fingerprints.fill_null(bytes(LANES * _LANE_DTYPE.itemsize))
    )
    return data.view(_LANE_DTYPE).reshape(len(fingerprints), LANES)


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return to_binary_array(lanes.ravel(), np.arange(len(lanes) + 1) * LANES)


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of a text. Texts with the same multiset of paragraphs have the same fingerprint."""

    def compute(texts: pa.Array) -> pa.Array:
        return _pack_lanes(_hash_texts_to_lanes(texts))

    return arrow_udf(compute, "binary")(text)


def apply_edit(
    base_fingerprint: ColumnOrName, deleted: ColumnOrName, inserted: ColumnOrName
) -> Column:
    """Update a fingerprint by removing the paragraphs of the text ``deleted`` and adding those of ``inserted``."""

    def compute(
        fingerprints: pa.Array, deletions: pa.Array, insertions: pa.Array
    ) -> pa.Array:
        return _pack_lanes(
            _unpack_lanes(fingerprints)
            - _hash_texts_to_lanes(deletions)
            + _hash_texts_to_lanes(insertions)
        )

    return arrow_udf(compute, "binary")(base_fingerprint, deleted, inserted)


def combine_fingerprints(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fingerprint of the combined paragraphs of two documents."""

    def compute(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return _pack_lanes(_unpack_lanes(left_batch) + _unpack_lanes(right_batch))

    return arrow_udf(compute, "binary")(left, right)


def estimate_cosine_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cosine similarity of two documents' paragraph counts, in the range [0, 1].

    Equal fingerprints score exactly 1, and an empty text scores 0 against any non-empty text. The
    standard error is at most ``LANES ** -0.5``.
    """

    def compute(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left_vecs = _unpack_lanes(left_batch).astype(float)
        right_vecs = _unpack_lanes(right_batch).astype(float)
        norm_products = np.sqrt(
            np.vecdot(left_vecs, left_vecs) * np.vecdot(right_vecs, right_vecs)
        )
        cosine = np.clip(
            np.vecdot(left_vecs, right_vecs) / np.maximum(norm_products, 1), 0, 1
        )
        return pa.array(np.where((left_vecs == right_vecs).all(axis=1), 1.0, cosine))

    return arrow_udf(compute, "double")(left, right)
