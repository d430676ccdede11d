"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a byte string of the minimum match length, and its *anchor* is the minimum hash of the
shorter n-grams in it. Equal windows have equal anchors, which allows the corpus to be sharded:

1. A window whose anchor occurs only once cannot be a duplicate. Every other anchor gets a partition key,
   ``home``, derived from one of its occurrences. Adjacent windows with the same key are shuffled
   together as a *chunk* of text.
2. A suffix array is built for each shard of chunks and used to compute the longest previous factor of
   every window. A window whose factor covers its full length duplicates an earlier one.
3. A skewed key that is too large for one shard is salted across several. Its remaining windows are
   repartitioned by longer anchors, and finally by the whole window, until all equal ones are co-located.

Hashes are only used for partitioning; equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    length,
    pmod,
    struct,
    xxhash64,
)

from tonemill.llm.batches import (
    flatten_to_bytes,
    positions_to_item_indices,
    concat_ranges,
    find_run_starts,
    substrings,
    slice_texts_by_bytes,
    rebatch_by_group,
)
from tonemill.llm.frames import checkpoint_step
from tonemill.llm.spans import (
    DOCUMENT_KEY,
    SPAN_SCHEMA,
    remove_spans,
    select_keyed_texts,
    build_span_columns,
)
from tonemill.llm.suffix_array import longest_previous_factors
from tonemill.llm.windows import window_hashes, window_minima
from tonemill.operators.joins import lookup

MIN_BYTES = 100
SHARD_BYTES = 1 << 18

# Maximum windows per chunk, so that a very long document is also split across shards.
_CHUNK_WINDOWS = 1 << 14
_HASH_BATCH_BYTES = 1 << 17
_CHUNK_SCHEMA = f"{SPAN_SCHEMA}, home bigint, bytes binary"


class _Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as byte ranges into a batch of texts."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    holds_anchor_twice: np.ndarray


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> _Runs:
    hashes = window_hashes(data, anchor_bytes).view(np.int64)
    anchors = window_minima(hashes, window - anchor_bytes + 1)
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    block_counts = -(-window_counts // _CHUNK_WINDOWS)
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[
        np.repeat(offsets[:-1], block_counts)
        + concat_ranges(np.zeros_like(block_counts), block_counts) * _CHUNK_WINDOWS
    ] = True
    is_boundary[(offsets[:-1] + window_counts)[window_counts > 0]] = True
    boundaries = np.flatnonzero(is_boundary)
    has_repeated_anchor = np.zeros(len(boundaries) - 1, bool)
    has_repeated_anchor[
        positions_to_item_indices(
            boundaries,
            np.flatnonzero(
                (hashes[window - anchor_bytes :] == anchors) & ~is_boundary[:-1]
            ),
        )
    ] = True
    rows = positions_to_item_indices(offsets, boundaries[:-1])
    in_one_text = boundaries[:-1] < offsets[rows] + window_counts[rows]
    starts = boundaries[:-1][in_one_text]
    return _Runs(
        rows[in_one_text],
        starts,
        boundaries[1:][in_one_text] + window - 1,
        anchors[starts],
        has_repeated_anchor[in_one_text],
    )


def _emit_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in (
            batch[rows]
            for rows in slice_texts_by_bytes(batch["text"], _HASH_BATCH_BYTES)
        ):
            data, offsets = flatten_to_bytes(docs["text"])
            runs = _find_anchored_runs(data, offsets, window, anchor_bytes)
            spans = build_span_columns(
                docs,
                runs.rows,
                runs.starts - offsets[runs.rows],
                runs.ends - offsets[runs.rows],
            )
            yield pa.record_batch(
                spans | {"anchor": runs.anchors, "twice": runs.holds_anchor_twice}
            )


def _merge_adjacent_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent runs with the same partition key into chunks and attach their bytes."""
    for batch in batches:
        for docs in (batch[rows] for rows in slice_texts_by_bytes(batch["text"])):
            data, offsets = flatten_to_bytes(docs["text"])
            rows = np.repeat(
                np.arange(len(docs)), docs["runs"].value_lengths().to_numpy()
            )
            starts, ends, partition_keys = (
                field.to_numpy() for field in docs["runs"].flatten().flatten()
            )
            order = np.unique(offsets[rows] + starts, return_index=True)[1]
            rows, starts, ends, partition_keys = (
                rows[order],
                starts[order],
                ends[order],
                partition_keys[order],
            )
            island_ids = np.cumsum(starts != np.roll(ends, 1) - window + 1)
            first_runs = find_run_starts(
                rows, partition_keys, island_ids, starts // _CHUNK_WINDOWS
            )
            rows, starts, ends = (
                rows[first_runs],
                starts[first_runs],
                np.maximum.reduceat(ends, first_runs),
            )
            content = substrings(data, offsets[rows] + starts, offsets[rows] + ends)
            yield pa.record_batch(
                build_span_columns(docs, rows, starts, ends)
                | {"home": partition_keys[first_runs], "bytes": content}
            )


def _build_candidate_chunks(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Build chunks that contain each candidate duplicate window exactly once. Equal windows share a ``home`` key."""
    emit_runs = partial(_emit_runs, window=window, anchor_bytes=anchor_bytes)
    runs = texts.mapInArrow(emit_runs, f"{SPAN_SCHEMA}, anchor bigint, twice boolean")
    block_hash = xxhash64("doc_id", floor(col("start") / _CHUNK_WINDOWS))
    anchors = runs.groupBy("anchor").agg(
        F.min(block_hash).alias("home"), F.sum(1 + col("twice").cast("int")).alias("n")
    )
    repeated_anchors = checkpoint_step(anchors.filter(col("n") > 1).drop("n"))
    run = struct("start", "end", "home")
    candidate_runs = checkpoint_step(
        runs.join(repeated_anchors, "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(run).alias("runs"))
    )
    return texts.join(candidate_runs, DOCUMENT_KEY).mapInArrow(
        partial(_merge_adjacent_runs, window=window), _CHUNK_SCHEMA
    )


def _windows_to_byte_ranges(
    window_starts: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and byte range of each run of consecutive windows."""
    rows = positions_to_item_indices(offsets, window_starts)
    run_starts = find_run_starts(window_starts - np.arange(len(window_starts)), rows)
    return (
        rows[run_starts],
        window_starts[run_starts],
        window_starts[run_starts]
        + np.diff(run_starts, append=len(window_starts))
        + window
        - 1,
    )


def _search_shard(
    chunks: pa.RecordBatch, window: int, next_anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans (with null ``bytes``), then new chunks for unresolved windows of salted keys."""
    chunks = chunks.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    chunks = chunks.take(
        find_run_starts(*(chunks[name].to_numpy() for name in (*DOCUMENT_KEY, "start")))
    )
    data, offsets = flatten_to_bytes(chunks["bytes"])
    doc_offset_deltas = chunks["start"].to_numpy() - offsets[:-1]
    window_counts = np.diff(offsets) - window + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)
    is_duplicate = longest_previous_factors(data, window_starts, window) == window

    rows, starts, ends = _windows_to_byte_ranges(
        window_starts[is_duplicate], offsets, window
    )
    duplicate_spans = build_span_columns(
        chunks, rows, starts + doc_offset_deltas[rows], ends + doc_offset_deltas[rows]
    )
    yield pa.record_batch(
        duplicate_spans
        | {
            "home": pa.nulls(len(rows), pa.int64()),
            "bytes": pa.nulls(len(rows), pa.binary()),
        }
    )

    is_salted = np.repeat(
        chunks["is_salted"].to_numpy(zero_copy_only=False), window_counts
    )
    rows, starts, ends = _windows_to_byte_ranges(
        window_starts[is_salted & ~is_duplicate], offsets, window
    )
    data, offsets = flatten_to_bytes(substrings(data, starts, ends))
    runs = _find_anchored_runs(data, offsets, window, next_anchor_bytes)
    shift = (starts + doc_offset_deltas[rows] - offsets[:-1])[runs.rows]
    unresolved_spans = build_span_columns(
        chunks, rows[runs.rows], runs.starts + shift, runs.ends + shift
    )
    yield pa.record_batch(
        unresolved_spans
        | {"home": runs.anchors, "bytes": substrings(data, runs.starts, runs.ends)}
    )


def _search_shards(
    chunks: DataFrame, window: int, next_anchor_bytes: int, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batch in rebatch_by_group(batches, "shard", shard_bytes, "bytes"):
            yield from _search_shard(shard_batch, window, next_anchor_bytes)

    salt_counts = chunks.groupBy("home").agg(
        ceil(F.sum(length("bytes")) / shard_bytes).alias("salts")
    )
    position_hash = xxhash64("doc_id", "start")
    sharded = lookup(
        chunks, salt_counts.filter(col("salts") > 1), ["home"], position_hash, "left"
    )
    shard = xxhash64("home", pmod(position_hash, "salts")).alias("shard")
    sharded = sharded.select(
        *DOCUMENT_KEY,
        "start",
        "bytes",
        shard,
        col("salts").isNotNull().alias("is_salted"),
    )
    return (
        sharded.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search_partition, _CHUNK_SCHEMA)
    )


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset in the document. Substrings are matched
    on the input's UTF-8 bytes; they may overlap but never cross document boundaries. Every row is returned
    with ``removed`` (the maximal removed byte ranges) and ``kept`` (the remaining bytes, which may end
    mid-character), overwriting any existing columns with those names. ``shard_bytes`` limits the size of
    each suffix array and does not affect the result.

    A null text is treated as empty. Duplicate rows count as one document and get the same result;
    different texts with the same id are ordered by hash. Rows with a null id are kept intact and cause
    no removals in other rows. Empty input gives empty output.
    """
    if not 0 < 4 * min_bytes <= shard_bytes:
        raise ValueError(
            "min_bytes must be positive and at most a quarter of shard_bytes"
        )
    anchor_bytes = -(-min_bytes // 4)
    chunks = checkpoint_step(
        _build_candidate_chunks(select_keyed_texts(docs), min_bytes, anchor_bytes)
    )
    duplicate_dfs = []
    while not duplicate_dfs or not chunks.isEmpty():
        anchor_bytes = min(3 * anchor_bytes, min_bytes)
        search_results = checkpoint_step(
            _search_shards(chunks, min_bytes, anchor_bytes, shard_bytes)
        )
        duplicate_dfs.append(search_results.filter(col("home").isNull()))
        chunks = search_results.filter(col("home").isNotNull())
    return remove_spans(docs, reduce(DataFrame.union, duplicate_dfs))
