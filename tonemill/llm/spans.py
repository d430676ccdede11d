"""Utilities for deduplicating, extracting and removing spans (byte ranges) of documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    octet_length,
    struct,
)

from tonemill.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    positions_to_item_indices,
    substrings,
    slice_texts_by_bytes,
)
from tonemill.llm.frames import (
    checkpoint_narrow_step,
    unique_column_name,
    with_struct_fields,
)

# Duplicate rows count as one document. ``variant`` distinguishes rows with the same id but different text.
DOCUMENT_KEY = ["doc_id", "variant"]
SPAN_SCHEMA = "doc_id bigint, variant int, start int, end int"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text`` for rows with a non-null id."""
    keyed = docs.select(
        col("doc_id").cast("bigint"), F.hash("text").alias("variant"), "text"
    )
    return keyed.filter(col("doc_id").isNotNull())


def build_span_columns(
    documents: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Build the ``SPAN_SCHEMA`` columns for byte ranges in the given rows."""
    keys = {name: documents[name].take(row_indices) for name in DOCUMENT_KEY}
    return keys | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}


def slice_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the number of ``text`` bytes in each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"])
    )


def find_duplicate_spans(spans: DataFrame, key: str) -> DataFrame:
    """Return all spans except the first occurrence of each ``key``."""
    position = struct(*DOCUMENT_KEY, "start")
    key_stats = spans.groupBy(key).agg(
        F.min(position).alias("first"), count("*").alias("size")
    )
    duplicates = spans.join(
        checkpoint_narrow_step(key_stats.filter(col("size") > 1)), key
    )
    return checkpoint_narrow_step(
        duplicates.filter(position > col("first")).select(*DOCUMENT_KEY, "start", "end")
    )


def _extract_span_texts(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for docs in slice_document_batches(batches):
        data, offsets = flatten_to_bytes(docs["text"])
        row_indices = np.repeat(
            np.arange(len(docs)), docs["wanted"].value_lengths().to_numpy()
        )
        keys, starts, ends = (
            field.to_numpy() for field in docs["wanted"].flatten().flatten()
        )
        texts = substrings(
            data, offsets[row_indices] + starts, offsets[row_indices] + ends
        )
        yield pa.record_batch(
            build_span_columns(docs, row_indices, starts, ends)
            | {key: keys, "text": texts}
        )


def map_first_spans(
    texts: DataFrame, spans: DataFrame, key: str, map_func: Callable, schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to the first span for each integer ``key``, passing the span's bytes as ``text``.

    If a document row is duplicated, its spans are passed once per copy.
    """
    first_spans = spans.groupBy(key).agg(
        F.min(struct(*DOCUMENT_KEY, "start", "end")).alias("place")
    )
    spans_by_doc = first_spans.select(key, "place.*").groupBy(*DOCUMENT_KEY)
    spans_by_doc = spans_by_doc.agg(
        collect_list(struct(key, "start", "end")).alias("wanted")
    )
    return texts.join(spans_by_doc, DOCUMENT_KEY).mapInArrow(
        lambda batches: map_func(_extract_span_texts(batches, key)), schema
    )


def _merge_ranges(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent byte ranges in a batch without crossing row boundaries."""
    order = np.argsort(starts)
    row_indices = row_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > max_ends[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return starts[is_new_range], max_ends[np.roll(is_new_range, -1)]


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    row_indices = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = _merge_ranges(
        row_indices,
        *(
            offsets[row_indices] + bound.to_numpy()
            for bound in spans.flatten().flatten()
        )
    )
    row_indices, span_offsets = positions_to_item_indices(
        offsets, starts
    ), np.searchsorted(starts, offsets)
    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    bounds = [
        (bound - offsets[row_indices]).astype(np.int32) for bound in (starts, ends)
    ]
    removed_spans = pa.ListArray.from_arrays(
        span_offsets.astype(np.int32),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays([removed_spans, kept_bytes], ["removed", "kept"])


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for row_slice in slice_texts_by_bytes(texts):
            yield _remove_spans_from_texts(texts[row_slice], spans[row_slice])


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed``, the merged byte ranges covered by ``spans``, and ``kept``, the remaining bytes of the text."""
    spans_col_name = unique_column_name(docs, "cuts")
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    doc_spans = col(spans_col_name)
    join_condition = (col("doc_id") == doc_spans["doc_id"]) & (
        F.hash("text") == doc_spans["variant"]
    )
    joined = docs.join(
        spans_by_doc.select(struct("*").alias(spans_col_name)), join_condition, "left"
    )
    remove_udf = arrow_udf(
        _remove_spans_from_batches,
        "removed array<struct<start: int, end: int>>, kept binary",
    )
    return with_struct_fields(
        joined, remove_udf("text", doc_spans["spans"]), ["removed", "kept"]
    ).drop(spans_col_name)


def removal_count_columns() -> list[Column]:
    """Return the ``n_bytes``, ``n_removed`` and ``n_spans`` columns for the output of ``remove_spans``."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return [
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept")).alias("n_removed"),
        array_size("removed").cast("bigint").alias("n_spans"),
    ]
