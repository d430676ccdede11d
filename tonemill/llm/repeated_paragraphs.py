"""Exact and near-duplicate paragraph removal using MinHash LSH banding.

Identical paragraphs map to one node. Nodes that collide in a band are verified by exact Jaccard similarity.
The verified edges form connected components, and only the earliest paragraph of each component is kept.

Banding misses a passage embedded in otherwise different paragraphs, because their similarity stays low.
A second pass with the exact matching in ``tonemill.llm.passages`` handles that case.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, col

from tonemill.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts
from tonemill.llm.components import connected_components
from tonemill.llm.frames import checkpoint_step
from tonemill.llm.minhash import (
    TILE_SIZE,
    Banding,
    find_candidate_buckets,
    find_verified_edges,
)
from tonemill.llm.passages import find_repeated_passages
from tonemill.llm.spans import (
    DOCUMENT_KEY,
    SPAN_SCHEMA,
    find_duplicate_spans,
    remove_spans,
    slice_document_batches,
    select_keyed_texts,
    map_first_spans,
)
from tonemill.llm.windows import mix64, window_hashes
from tonemill.llm.words import Words


@dataclass(frozen=True)
class ParagraphRules:
    """Configuration for paragraph and passage deduplication.

    A paragraph is a non-blank line. Words are split on ASCII whitespace and compared with A-Z lowercased.
    Two paragraphs are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``similarity``. The bands are tuned, within ``max_hashes``, to detect such a
    pair with probability at least ``recall``. A paragraph shorter than ``shingle_words`` is a single
    shingle, so it only matches exact duplicates. Any sequence of ``passage_words`` words with an earlier
    occurrence is also a duplicate, regardless of its position; None disables that check.

    Passages are indexed by n-grams of at most ``anchor_words`` words, and ``tile_size`` limits a task's
    work on one bucket. Neither affects the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    anchor_words: int = 30
    passage_words: int | None = 50
    recall: float = 0.999
    max_hashes: int = 64
    tile_size: int = TILE_SIZE

    def __post_init__(self):
        if not 0 < self.shingle_words <= (self.passage_words or self.shingle_words):
            raise ValueError(
                "shingle_words and passage_words must be positive and must not fall"
            )
        if self.anchor_words < 1:
            raise ValueError("anchor_words must be positive")


def _shingle_paragraphs(
    words: Words, rules: ParagraphRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each paragraph's first word index and word count, the flattened shingle hashes, and their offsets."""
    first_words = find_run_starts(words.lines)
    word_counts = np.diff(first_words, append=len(words.lines))
    widths = np.minimum(word_counts, rules.shingle_words)
    shingle_counts = word_counts - widths + 1
    offsets = lengths_to_offsets(shingle_counts)
    shingles = np.empty(offsets[-1], np.uint64)
    for width in np.unique(widths).tolist():
        indices = np.flatnonzero(widths == width)
        hashes = window_hashes(words.hashes, width)[
            concat_ranges(first_words[indices], shingle_counts[indices])
        ]
        # Mix in the width; otherwise "a b c" and "a b b c" would have the same hash.
        shingles[concat_ranges(offsets[indices], shingle_counts[indices])] = mix64(
            hashes + np.uint64(width)
        )
    return first_words, word_counts, shingles, offsets


def _emit_paragraphs(
    batches: Iterator[pa.RecordBatch], rules: ParagraphRules, banding: Banding
) -> Iterator:
    for docs in slice_document_batches(batches):
        words = Words(docs["text"])
        first_words, word_counts, shingles, offsets = _shingle_paragraphs(words, rules)
        nodes = np.add.reduceat(shingles, offsets[:-1]).view(np.int64)
        band_keys = banding.keys(shingles, offsets[:-1])
        bands = pa.ListArray.from_arrays(
            np.arange(len(offsets), dtype=np.int32) * banding.bands, band_keys.ravel()
        )
        yield pa.record_batch(
            words.spans(docs, first_words, word_counts)
            | {"node": nodes, "bands": bands}
        )


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], rules: ParagraphRules
) -> Iterator[pa.RecordBatch]:
    for excerpts in slice_document_batches(batches):
        nodes, first_indices = np.unique(excerpts["node"].to_numpy(), return_index=True)
        _, _, shingles, offsets = _shingle_paragraphs(
            Words(excerpts["text"].take(first_indices)), rules
        )
        shingle_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        yield pa.record_batch({"node": nodes, "shingles": shingle_lists})


def _build_shingle_sets(
    texts: DataFrame, paragraphs: DataFrame, rules: ParagraphRules
) -> DataFrame:
    """Build the shingle set of each node in ``paragraphs`` from one of its occurrences."""
    emit_shingles = partial(_emit_shingles, rules=rules)
    node_shingles = map_first_spans(
        texts, paragraphs, "node", emit_shingles, "node bigint, shingles array<bigint>"
    )
    return checkpoint_step(
        node_shingles.withColumn("shingles", array_distinct("shingles"))
    )


def _cluster_paragraphs(texts: DataFrame, rules: ParagraphRules) -> DataFrame:
    banding = Banding.for_recall(rules.similarity, rules.recall, rules.max_hashes)
    emit_paragraphs = partial(_emit_paragraphs, rules=rules, banding=banding)
    paragraphs = checkpoint_step(
        texts.mapInArrow(
            emit_paragraphs, f"{SPAN_SCHEMA}, node bigint, bands array<bigint>"
        )
    )
    buckets = find_candidate_buckets(paragraphs)
    shingle_sets = _build_shingle_sets(
        texts, paragraphs.join(buckets, "node", "left_semi"), rules
    )
    components = connected_components(
        find_verified_edges(buckets, shingle_sets, rules.similarity, rules.tile_size)
    )
    cluster = coalesce("component", "node").alias("cluster")
    return checkpoint_step(
        paragraphs.join(components, "node", "left").select(
            *DOCUMENT_KEY, "start", "end", cluster
        )
    )


def remove_repeated_paragraphs(
    docs: DataFrame, rules: ParagraphRules = ParagraphRules()
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence; see ``ParagraphRules``.

    Occurrences are ordered by ``doc_id``, then by position in the document. Every row is returned with
    ``removed`` (the removed byte ranges) and ``kept`` (the remaining text), overwriting any existing
    columns with those names. Removed ranges start and end on word boundaries and exclude the surrounding
    whitespace. Words, shingles, paragraphs and passages are compared as 64-bit hashes.

    A null text is treated as empty. Duplicate rows count as one document and get the same result;
    different texts with the same id are ordered by hash. Rows with a null id are kept intact and cause
    no removals in other rows. Empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    duplicate_spans = find_duplicate_spans(_cluster_paragraphs(texts, rules), "cluster")
    if rules.passage_words:
        anchor_words = min(rules.anchor_words, rules.passage_words)
        duplicate_spans = duplicate_spans.union(
            find_repeated_passages(texts, rules.passage_words, anchor_words)
        )
    return remove_spans(docs, duplicate_spans).withColumn(
        "kept", col("kept").cast("string")
    )
