"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so any number of exact copies collapses to one entry. The distinct
fingerprints are partitioned into bounded-size cells (buckets) such that every pair within the Hamming
distance threshold shares a cell. Each cell is searched with a ``GrayIndex``, and the matching pairs are
grouped into connected components. The search is exact: no pair within the threshold is missed.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from tonemill.functions.columns import ColumnOrName, collection_literal
from tonemill.llm.batches import map_texts, rebatch_by_group
from tonemill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_components,
)
from tonemill.llm.frames import (
    checkpoint_step,
    checkpoint_narrow_step,
    unique_column_name,
)
from tonemill.llm.gray_index import GrayIndex, gray_rank

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_SIZE = 1 << 18
HASH_SEED = 42

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A
    text shorter than one shingle is treated as a single shingle. Null texts and texts without words hash to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [
                _compute_fingerprint(content or b"", shingle_words)
                for content in contents
            ],
            pa.int64(),
        )

    return map_texts(text, lambda: fingerprint_batch, "bigint")


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    """Split the mask's unset bits into ``num_bands`` disjoint bands and return the mask extended by each."""
    unset_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    return [
        mask | sum(1 << bit for bit in unset_bits[band::num_bands])
        for band in range(num_bands)
    ]


def _cells(fingerprints: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Replicate distinct fingerprints into cells of at most ``cell_size`` so that near-duplicates share a cell.

    Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit bands. A
    cell holds the fingerprints that match on one band. Oversized cells are split recursively on the remaining bits.
    """
    num_bands = max_distance + 1
    masks, result, pending = (
        [0],
        None,
        fingerprints.select("fingerprint", lit(0).alias("mask_no")),
    )
    while True:
        masks = [
            child_mask for mask in masks for child_mask in _refine_mask(mask, num_bands)
        ]
        mask = collection_literal(
            np.array(masks, np.uint64).view(np.int64).tolist(), "array<bigint>"
        )[col("mask_no")]
        child_mask_indices = sequence(
            col("mask_no") * num_bands, col("mask_no") * num_bands + max_distance
        )
        assigned = pending.select(
            "fingerprint", explode(child_mask_indices).alias("mask_no")
        )
        assigned = assigned.withColumn(
            "cell", xxhash64("mask_no", col("fingerprint").bitwiseAND(mask))
        )
        oversized = checkpoint_narrow_step(
            assigned.groupBy("cell")
            .count()
            .filter(col("count") > max(cell_size, 2**num_bands))
        )
        is_last = oversized.isEmpty()
        within_limit = (
            assigned if is_last else assigned.join(oversized, "cell", "left_anti")
        )
        result = within_limit if result is None else result.unionByName(within_limit)
        if is_last:
            return result.select("cell", "fingerprint")
        pending = checkpoint_narrow_step(assigned.join(oversized, "cell", "left_semi"))


def _link_fingerprints_in_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int, cell_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "cell", cell_size):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        fingerprints = fingerprints[np.lexsort((gray_rank(fingerprints), cells))]
        roots = np.arange(len(cells))
        for left, right in GrayIndex(fingerprints).close_pairs(
            np.searchsorted(cells, cells, "right"), max_distance
        ):
            roots = union_components(roots, left, right)
        yield build_star_edges(fingerprints.view(np.int64), roots)


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``doc_id`` and its connected component as ``group``."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    distinct = checkpoint_narrow_step(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    cells = (
        _cells(distinct, max_distance, cell_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges = cells.mapInArrow(
        partial(
            _link_fingerprints_in_cells, max_distance=max_distance, cell_size=cell_size
        ),
        EDGE_SCHEMA,
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    group = coalesce("component", "fingerprint").alias("group")
    return distinct.join(components, "fingerprint", "left").select(
        "fingerprint", "doc_id", group
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return checkpoint_step(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are linked when they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. ``cell_size`` limits the index size per task and does not affect the result.

    Null and empty texts have fingerprint zero and are linked like any other. Duplicate rows are preserved
    and get the same result. Rows with a null id are included, and a group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    grouped = checkpoint_narrow_step(
        _group_fingerprints(fingerprints, max_distance, cell_size)
    )
    component_ids = checkpoint_narrow_step(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    component_lookup = grouped.join(component_ids, "group").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``, with all its columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id are dropped.
    """
    grouped = _group_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance, cell_size
    )
    canonical_docs = docs.join(
        grouped.groupBy("group").agg(F.min("doc_id").alias("doc_id")),
        "doc_id",
        "left_semi",
    )
    rank_col = unique_column_name(docs, "place")
    canonical_docs = canonical_docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    )
    return canonical_docs.filter(canonical_docs[rank_col] == 1).select(docs["*"])
