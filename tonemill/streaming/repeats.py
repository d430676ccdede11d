"""Streaming deduplication without a watermark."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonemill.operators.messages import RECORD_KEY

_BLOCK_BITS = 12
_BLOCK_SIZE = 2**_BLOCK_BITS


def drop_local_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so without this one all copies of a heavily
    duplicated key would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(list(keys))
                .append_column("_row", pa.array(np.arange(len(batch))))
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def _filter_unseen_offsets(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(_BLOCK_SIZE // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    for pdf in arrivals:
        bit_positions, first_indices = np.unique(
            pdf["msg_offset"].to_numpy() % _BLOCK_SIZE, return_index=True
        )
        yield pdf.iloc[first_indices[seen[bit_positions] == 0]]
        seen[bit_positions] = 1
    state.update((np.packbits(seen).tobytes(),))


def deduplicate_by_offset(records_df: DataFrame) -> DataFrame:
    """Deduplicate a topic stream by partition and offset, with no limit on lateness.

    ``dropDuplicates`` would keep a state row per record indefinitely. Offsets are nearly consecutive,
    so a bitmap per block of offsets stores the same information in one bit per record. Select only
    the required columns first, since all input columns are shuffled.
    """
    # Convert sent_at to epoch microseconds so the session time zone cannot affect the pandas round trip.
    df = drop_local_duplicates(
        records_df.withColumn("sent_at", unix_micros("sent_at")), RECORD_KEY
    )
    df = df.withColumn("_block", shiftright("msg_offset", _BLOCK_BITS))
    deduplicated_df = df.groupBy("partition_no", "_block").applyInPandasWithState(
        _filter_unseen_offsets,
        df.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.withColumn("sent_at", timestamp_micros("sent_at")).drop(
        "_block"
    )
