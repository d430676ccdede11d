"""Exact duplicate passage detection, regardless of a passage's position within its paragraph.

Emitting one row per passage would produce one row per word, so candidates are pruned in three stages.

1. Winnowing (Schleimer et al., 2003) assigns each passage an *anchor*: the shorter word n-gram in it
   with the minimum hash. Consecutive passages that share an anchor form an *anchored span*, whose hash
   is the ``stretch`` column. If no other span has that anchor, none of its passages is a duplicate.
2. A span that equals an earlier one is a duplicate in its entirety. This handles duplicate documents
   and the interior of long duplicate regions.
3. Individual passages are compared only when an anchor maps to different spans, which happens at the
   boundaries of a duplicate region.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tonemill.llm.batches import find_run_starts
from tonemill.llm.frames import checkpoint_step, checkpoint_narrow_step
from tonemill.llm.spans import (
    SPAN_SCHEMA,
    find_duplicate_spans,
    slice_document_batches,
    map_first_spans,
    build_span_columns,
)
from tonemill.llm.windows import mix64, window_hashes, window_minima
from tonemill.llm.words import Words


def _passage_hashes(words: Words, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``passage_words``-word window and a mask of those contained in a single text."""
    hashes = mix64(window_hashes(words.hashes, passage_words))
    return hashes, words.rows[: len(hashes)] == words.rows[passage_words - 1 :]


def _emit_anchored_spans(
    batches: Iterator[pa.RecordBatch], passage_words: int, anchor_words: int
) -> Iterator:
    for docs in slice_document_batches(batches):
        words = Words(docs["text"])
        passage_hashes, in_one_text = _passage_hashes(words, passage_words)
        ngram_hashes = window_hashes(words.hashes, anchor_words)
        anchors = window_minima(ngram_hashes, passage_words - anchor_words + 1)
        # In periodic text, an anchor leaving the window is followed by an equal one, which starts a new span.
        anchor_expires = ngram_hashes[: len(anchors)] == anchors
        first_words = find_run_starts(
            anchors, in_one_text, np.cumsum(anchor_expires) - anchor_expires
        )
        word_counts = np.diff(first_words, append=len(anchors)) + passage_words - 1
        span_hashes = np.add.reduceat(passage_hashes, first_words)
        first_words, word_counts, span_hashes = (
            values[in_one_text[first_words]]
            for values in (first_words, word_counts, span_hashes)
        )
        keys = {
            "anchor": anchors[first_words].view(np.int64),
            "stretch": span_hashes.view(np.int64),
        }
        yield pa.record_batch(words.spans(docs, first_words, word_counts) | keys)


def _emit_passages(
    batches: Iterator[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    for excerpts in slice_document_batches(batches):
        words = Words(excerpts["text"])
        passage_hashes, in_one_text = _passage_hashes(words, passage_words)
        first_words = np.flatnonzero(in_one_text)
        rows = words.rows[first_words]
        excerpt_offsets = excerpts["start"].to_numpy()[rows]
        starts = excerpt_offsets + words.starts[first_words]
        ends = excerpt_offsets + words.ends[first_words + passage_words - 1]
        yield pa.record_batch(
            build_span_columns(excerpts, rows, starts, ends)
            | {"passage": passage_hashes[first_words].view(np.int64)}
        )


def find_repeated_passages(
    texts: DataFrame, passage_words: int, anchor_words: int
) -> DataFrame:
    """Return spans covering exactly the ``passage_words``-word passages that have an earlier occurrence.

    ``texts`` is the output of ``select_keyed_texts``. ``anchor_words`` must be at most ``passage_words``;
    it controls how work is split across the stages and does not affect the result.
    """
    emit_spans = partial(
        _emit_anchored_spans, passage_words=passage_words, anchor_words=anchor_words
    )
    spans = texts.mapInArrow(
        emit_spans, f"{SPAN_SCHEMA}, anchor bigint, stretch bigint"
    )
    repeated_anchors = checkpoint_narrow_step(
        spans.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    spans = checkpoint_step(spans.join(repeated_anchors, "anchor", "left_semi"))
    boundary_anchors = (
        spans.groupBy("anchor")
        .agg((F.min("stretch") != F.max("stretch")).alias("varies"))
        .filter("varies")
    )
    boundary_spans = spans.join(
        checkpoint_narrow_step(boundary_anchors), "anchor", "left_semi"
    )
    emit_passages = partial(_emit_passages, passage_words=passage_words)
    passages = checkpoint_step(
        map_first_spans(
            texts,
            boundary_spans,
            "stretch",
            emit_passages,
            f"{SPAN_SCHEMA}, passage bigint",
        )
    )
    return find_duplicate_spans(spans, "stretch").union(
        find_duplicate_spans(passages, "passage")
    )
