"""Operations on sparse vectors, stored as parallel arrays of ascending indices and their weights.

Spark's array functions can express these operations, but are interpreted element by element.
Vectorized Arrow UDFs are about ten times faster.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from tonemill.functions.columns import ColumnOrName

# The increment, shifts and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def _cells(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into the row index and value of each element."""
    return pc.list_parent_indices(vectors).to_numpy(), vectors.flatten().to_numpy()


def _row_offsets(row_ids: np.ndarray, num_rows: int) -> np.ndarray:
    return np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32)


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    bits = (keys.astype(np.uint64) + 1) * _GOLDEN_GAMMA
    for shift, multiplier in _MIX_STEPS:
        bits = (bits ^ (bits >> shift)) * multiplier
    return (bits >> 11) / 2.0**53


def min_hashes(
    indices: ColumnOrName, weights: ColumnOrName, num_hashes: int, key_length: int
) -> Column:
    """Compute weighted MinHash keys: a vector's first ``key_length`` indices in each of ``num_hashes`` random orderings.

    Orderings favor higher weights. An index hashes identically in every vector, so similar vectors tend to share keys.
    """

    def compute_min_hashes(indices: pa.Array, weights: pa.Array) -> pa.Array:
        row_ids, terms = _cells(indices)
        squared_weights = weights.flatten().to_numpy() ** 2
        prefix_mask = (
            np.arange(len(row_ids)) - _row_offsets(row_ids, len(indices))[row_ids]
            < key_length
        )
        offsets = _row_offsets(row_ids[prefix_mask], len(indices))
        keys = []
        for hash_index in range(num_hashes):
            weighted_hashes = (
                -np.log1p(-_hash_to_uniform(terms * num_hashes + hash_index))
                / squared_weights
            )
            ranks = np.empty(len(row_ids), np.int64)
            ranks[np.argsort(weighted_hashes)] = np.arange(len(row_ids))
            keys.append(
                pa.ListArray.from_arrays(
                    offsets,
                    terms[np.argsort(row_ids * len(row_ids) + ranks)[prefix_mask]],
                )
            )
        row_major_order = (
            np.arange(num_hashes * len(indices)).reshape(num_hashes, -1).T.ravel()
        )
        outer_offsets = np.arange(len(indices) + 1, dtype=np.int32) * num_hashes
        return pa.ListArray.from_arrays(
            outer_offsets, pa.concat_arrays(keys).take(row_major_order)
        )

    return arrow_udf(compute_min_hashes, "array<array<bigint>>")(indices, weights)


def cumulative_norms(weights: ColumnOrName) -> Column:
    """Compute the L2 norm of each vector prefix, with an epsilon so that rounding never underestimates it."""

    def compute_norms(weights: pa.Array) -> pa.Array:
        row_ids, values = _cells(weights)
        offsets = _row_offsets(row_ids, len(weights))
        prefix_sums = np.concatenate([[0], np.cumsum(values**2)])
        return pa.ListArray.from_arrays(
            offsets, np.sqrt(prefix_sums[1:] - prefix_sums[offsets[row_ids]] + 1e-8)
        )

    return arrow_udf(compute_norms, "array<double>")(weights)


def map_indices_to_names(
    spark: SparkSession,
    indices: ColumnOrName,
    weights: ColumnOrName,
    names: pa.ChunkedArray,
) -> Column:
    """Map a vector's ``indices`` to entries of ``names``, sorted by code point with ``weights`` reordered to match."""
    broadcast_vocabulary = spark.sparkContext.broadcast(
        (names.combine_chunks(), np.argsort(pc.sort_indices(names).to_numpy()))
    )

    def lookup_names(indices: pa.Array, weights: pa.Array) -> pa.Array:
        (row_ids, term_ids), (terms, ranks) = (
            _cells(indices),
            broadcast_vocabulary.value,
        )
        order = np.argsort(row_ids * len(terms) + ranks[term_ids])
        flat_arrays = terms.take(term_ids[order]), weights.flatten().take(order)
        list_arrays = [
            pa.ListArray.from_arrays(_row_offsets(row_ids, len(indices)), array)
            for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "weights"])

    return arrow_udf(
        lookup_names, "struct<indices: array<string>, weights: array<double>>"
    )(indices, weights)


def interpolate(
    start: tuple[str, str],
    end: tuple[str, str],
    fraction: ColumnOrName,
    index_type: DataType,
) -> Column:
    """Return the ``indices`` and ``weights`` of the non-zero entries of ``start + fraction * (end - start)``.

    ``start`` and ``end`` are (indices, weights) pairs of column names. Indices may be numbers or strings.
    """

    def interpolate_batch(
        x_indices: pa.Array,
        x_weights: pa.Array,
        y_indices: pa.Array,
        y_weights: pa.Array,
        fractions: pa.Array,
    ) -> pa.Array:
        (x_row_ids, x_values), (y_row_ids, y_values) = _cells(x_weights), _cells(
            y_weights
        )
        encoded = pa.concat_arrays(
            [x_indices.flatten(), y_indices.flatten()]
        ).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        num_cols = max(len(order), 1)
        flat_indices = (
            np.concatenate([x_row_ids, y_row_ids]) * num_cols
            + np.argsort(order)[encoded.indices.to_numpy()]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        x_aligned, y_aligned = np.zeros((2, len(unique_indices)))
        x_aligned[inverse[: len(x_row_ids)]], y_aligned[inverse[len(x_row_ids) :]] = (
            x_values,
            y_values,
        )
        values = x_aligned + fractions.to_numpy()[unique_indices // num_cols] * (
            y_aligned - x_aligned
        )
        row_ids, col_ids = np.divmod(unique_indices[values != 0], num_cols)
        flat_arrays = encoded.dictionary.take(order[col_ids]), values[values != 0]
        list_arrays = [
            pa.ListArray.from_arrays(_row_offsets(row_ids, len(fractions)), array)
            for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "weights"])

    vector_schema = (
        StructType()
        .add("indices", ArrayType(index_type))
        .add("weights", ArrayType(DoubleType()))
    )
    return arrow_udf(interpolate_batch, vector_schema)(*start, *end, fraction)
