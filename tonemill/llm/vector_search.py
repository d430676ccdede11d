"""Exact top-k search by inner product, with branch and bound over columns (de Vries et al., 2002).

Queries and candidates are partitioned into bounded-size blocks, and each pair of query and candidate
blocks is processed in one task. Nothing is broadcast, so both sides can be arbitrarily large.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tonemill.functions.columns import ColumnOrName
from tonemill.llm.batches import concat_ranges
from tonemill.llm.frames import checkpoint_step
from tonemill.operators.ordering import top_n_per_group

BLOCK_BYTES = 16 << 20

_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2048
# Below this fraction of unpruned pairs, gathering them is cheaper than multiplying whole columns.
_COMPACTION_THRESHOLD = 0.04
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or exceeds 62 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


class _ColumnarVectors:
    """Vectors sorted by id in columnar layout, with the residual L2 norm after each block of dimensions."""

    def __init__(self, table: pa.Table, dimensions: int, dtype: type):
        table = table.sort_by("vec_id")
        vectors = table["vector"].combine_chunks()
        block_width = -(-dimensions // _DIMENSION_BLOCKS)
        values = np.zeros((len(table), _DIMENSION_BLOCKS * block_width), dtype)
        values[
            np.arange(values.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        self.ids = table["vec_id"].to_numpy()
        self.blocks = np.ascontiguousarray(values.T).reshape(
            _DIMENSION_BLOCKS, block_width, len(table)
        )
        squared_norms = np.array(
            [np.square(block, dtype=float).sum(axis=0) for block in self.blocks]
        )
        self.length = np.sqrt(squared_norms.sum(axis=0))
        self.remaining = np.sqrt(
            [
                squared_norms[block + 1 :].sum(axis=0)
                for block in range(_DIMENSION_BLOCKS)
            ]
        )


def _prune_candidates(
    queries: _ColumnarVectors,
    query_slice: slice,
    candidates: _ColumnarVectors,
    candidate_slice: slice,
    kth_scores: np.ndarray,
) -> tuple:
    """Return the query indices, candidate indices and scores of the pairs left after upper-bound pruning.

    The unprocessed dimensions add at most the product of the two residual norms (Cauchy-Schwarz).
    """
    tolerance = (
        1e-9 * queries.length[query_slice] * candidates.length[candidate_slice].max()
    )
    thresholds = kth_scores + 0.5 - tolerance
    scores = 0
    for block in range(_DIMENSION_BLOCKS):
        scores = (
            scores
            + queries.blocks[block, :, query_slice].T
            @ candidates.blocks[block, :, candidate_slice]
        )
        residual_bounds = np.outer(
            queries.remaining[block, query_slice],
            candidates.remaining[block, candidate_slice],
        )
        keep_mask = scores + residual_bounds >= thresholds[:, None]
        if np.count_nonzero(keep_mask) < _COMPACTION_THRESHOLD * keep_mask.size:
            break
    query_idx, candidate_idx = np.nonzero(keep_mask)
    query_idx, candidate_idx, scores, thresholds = (
        query_idx + query_slice.start,
        candidate_idx + candidate_slice.start,
        scores[keep_mask],
        thresholds[query_idx],
    )
    for block in range(block + 1, _DIMENSION_BLOCKS):
        scores += np.einsum(
            "ij,ij->j",
            queries.blocks[block][:, query_idx],
            candidates.blocks[block][:, candidate_idx],
        )
        keep_mask = (
            scores
            + queries.remaining[block, query_idx]
            * candidates.remaining[block, candidate_idx]
            >= thresholds
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
        thresholds = thresholds[keep_mask]
    return query_idx, candidate_idx, scores.astype(np.int64)


def _find_top_k(
    queries: _ColumnarVectors,
    query_slice: slice,
    candidates: _ColumnarVectors,
    k: int,
    exclude_self: bool,
) -> pa.RecordBatch:
    """Find the top ``k`` candidates for each query in ``query_slice``.

    Candidates are scanned in growing batches, so the pruning threshold is high before most are scored.
    They are also scanned in id order, so one that only ties with a query's k-th best score can be discarded.
    """
    batch_query_idx = np.arange(len(queries.ids))[query_slice]
    query_idx = candidate_idx = scores = np.zeros(0, np.int64)
    kth_scores = np.full(len(batch_query_idx), _NO_SCORE)
    start = 0
    while start < len(candidates.ids):
        candidate_slice = slice(
            start, start + min(max(start, 2 * k), _CANDIDATE_BATCH_SIZE)
        )
        matches = _prune_candidates(
            queries, query_slice, candidates, candidate_slice, kth_scores
        )
        keep_mask = matches[2] > kth_scores[matches[0] - query_slice.start]
        if exclude_self:
            keep_mask &= queries.ids[matches[0]] != candidates.ids[matches[1]]
        query_idx, candidate_idx, scores = (
            np.concatenate((old, new[keep_mask]))
            for old, new in zip((query_idx, candidate_idx, scores), matches)
        )
        order = np.lexsort((candidate_idx, -scores, query_idx))
        group_starts = np.searchsorted(query_idx[order], batch_query_idx)
        group_sizes = np.minimum(np.diff(group_starts, append=len(order)), k)
        kth_scores[group_sizes == k] = scores[
            order[group_starts[group_sizes == k] + k - 1]
        ]
        top_k_idx = order[concat_ranges(group_starts, group_sizes)]
        query_idx, candidate_idx, scores, start = (
            query_idx[top_k_idx],
            candidate_idx[top_k_idx],
            scores[top_k_idx],
            candidate_slice.stop,
        )
    return pa.record_batch(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": candidates.ids[candidate_idx],
            "score": scores,
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors.select(
        col("vec_id").cast("bigint"),
        col("vector").cast("array<bigint>"),
        squared_norm.alias("mass"),
    )
    return checkpoint_step(
        df.filter(
            col("vec_id").isNotNull() & (col("mass") < 2.0**63 * (1 - 1e-9))
        ).distinct()
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    count, dimensions, max_squared_norm = vectors.agg(
        F.count("*"), F.max(array_size("vector")), F.max("mass")
    ).first()
    return count, dimensions or 1, max_squared_norm or 0.0


def _replicate_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
):
    """Hash-partition vectors into blocks, replicate each for every block of the other side, and group by block pair."""
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    other_block_id = explode(sequence(lit(0), lit(num_other_blocks - 1)))
    return vectors.select(
        "vec_id",
        "vector",
        block_id.alias(block_col),
        other_block_id.alias(other_block_col),
    ).groupBy("asking", "offered")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` candidates (or all, if there are fewer) as ``query_id, rank, vec_id, score``.

    Both DataFrames must have ``vec_id`` and an integer array ``vector``; other columns are ignored. The score is
    the exact inner product, with ties broken by the smaller ``vec_id``. ``exclude_self`` skips candidates with
    the query's own id. ``block_bytes`` limits memory per task and does not affect the result.

    Rows with a null id, vector or component are dropped, as are vectors whose squared norm overflows
    64 bits. Vectors with fewer dimensions, including empty ones, are zero-padded. Duplicate rows count
    once, and different queries with the same id share one ranking. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    counts, max_dimensions, max_squared_norms = zip(
        _compute_vector_stats(queries), _compute_vector_stats(candidates)
    )
    dimensions = max(max_dimensions)
    # Doubles are much faster to multiply, and are exact as long as no partial sum can exceed 53 bits.
    dtype = np.float64 if max(max_squared_norms) < 2.0**52 else np.int64
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(count * dimensions * 8 / block_bytes)) for count in counts
    )
    num_candidate_blocks = max(
        num_candidate_blocks,
        queries.sparkSession.sparkContext.defaultParallelism // num_query_blocks,
    )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_vectors, candidate_vectors = (
            _ColumnarVectors(table, dimensions, dtype)
            for table in (query_table, candidate_table)
        )
        batch_starts = range(0, max(len(query_table), 1), _QUERY_BATCH_SIZE)
        return pa.Table.from_batches(
            _find_top_k(
                query_vectors,
                slice(i, i + _QUERY_BATCH_SIZE),
                candidate_vectors,
                k,
                exclude_self,
            )
            for i in batch_starts
        )

    block_pairs = _replicate_blocks(
        queries, "asking", num_query_blocks, "offered", num_candidate_blocks
    )
    block_pairs = block_pairs.cogroup(
        _replicate_blocks(
            candidates, "offered", num_candidate_blocks, "asking", num_query_blocks
        )
    )
    local_top_k = block_pairs.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_n_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
