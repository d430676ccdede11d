"""Arrow and NumPy helpers that keep task memory bounded regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tonemill.functions.columns import ColumnOrName

SLICE_BYTES = 1 << 20


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` bytes each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    text: ColumnOrName,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    data_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Transform a text column slice by slice in an Arrow UDF, calling ``make_transform`` once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            for row_slice in slice_texts_by_bytes(texts, target_bytes):
                yield transform(texts[row_slice])

    return arrow_udf(apply, data_type)(text)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    target_size: int,
    sizing_column: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the integer ``key``.

    Size is measured in rows, or in bytes of ``sizing_column`` if given. A batch exceeds ``target_size``
    by at most one group.
    """
    buffer, buffered_size, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        sizes = (
            pc.binary_length(batch[sizing_column]).to_numpy()
            if sizing_column
            else np.ones(len(keys), np.int64)
        )
        row_offsets = lengths_to_offsets(sizes)
        group_starts = find_run_starts(keys)[int(keys[0] == last_key) :]
        group_offsets = row_offsets[group_starts]
        cursor = 0
        while (
            split_index := np.searchsorted(
                group_offsets, row_offsets[cursor] + target_size - buffered_size
            )
        ) < len(group_starts):
            yield pa.concat_batches(
                [*buffer, batch[cursor : group_starts[split_index]]]
            )
            buffer = []
            buffered_size = 0
            cursor = group_starts[split_index]
        buffer.append(batch[cursor:])
        buffered_size = buffered_size + row_offsets[-1] - row_offsets[cursor]
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data of any item size. Inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_to_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including index 0."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)
