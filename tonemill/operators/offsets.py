"""Offset gap detection and arrival time estimation for captured topic records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    when,
)

from tonemill.operators.joins import lookup

# Offset runs are merged within progressively larger blocks; the last level covers a whole partition.
_BLOCK_BITS = (16, 40, None)


def _find_offset_runs(records_df: DataFrame) -> DataFrame:
    """Return runs of consecutive offsets from ``low`` to ``high``, split at every multiple of 64.

    Each task packs its offsets into 64-bit bitmap words, so only one row per word is shuffled.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("msg_offset", lit(64)).cast("int")
    )
    grouped_by_word = records_df.groupBy(
        "partition_no", shiftright("msg_offset", 6).alias("word")
    )
    bitmap = col("bits")
    base_offset = col("word") * 64

    def find_boundary_offsets(neighbor_bits: Column) -> Column:
        boundary_bits = bitmap.bitwiseAND(bitwise_not(neighbor_bits))
        return F.filter(
            sequence(base_offset, base_offset + 63),
            lambda _, i: bit_get(boundary_bits, i) == 1,
        )

    run_starts = when(bitmap == -1, array(base_offset)).otherwise(
        find_boundary_offsets(shiftleft(bitmap, 1))
    )
    run_ends = when(bitmap == -1, array(base_offset + 63)).otherwise(
        find_boundary_offsets(shiftrightunsigned(bitmap, 1))
    )
    runs = inline(arrays_zip(run_starts, run_ends)).alias("low", "high")
    return grouped_by_word.agg(bit_or(bit_mask).alias("bits")).select(
        "partition_no", runs
    )


def find_offset_gaps(records_df: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing offsets between each partition's minimum and maximum offset.

    To avoid sorting a whole partition, gaps are first detected within small blocks of offsets. Each block
    is then reduced to its minimum and maximum offset, and the search is repeated across blocks.
    """
    ranges_df = _find_offset_runs(records_df)
    gaps_df = None
    for block_bits in _BLOCK_BITS:
        blocked_df = ranges_df.withColumn(
            "block", shiftright("low", block_bits) if block_bits else lit(0)
        )
        lagged_df = blocked_df.withColumn(
            "previous",
            lag("high").over(
                Window.partitionBy("partition_no", "block").orderBy("low")
            ),
        )
        block_gaps_df = lagged_df.filter(col("previous") + 1 < col("low")).select(
            "partition_no",
            (col("previous") + 1).alias("first_missing"),
            (col("low") - 1).alias("last_missing"),
        )
        gaps_df = (
            block_gaps_df if gaps_df is None else gaps_df.unionByName(block_gaps_df)
        )
        ranges_df = blocked_df.groupBy("partition_no", "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return gaps_df.withColumn("missing", col("last_missing") - col("first_missing") + 1)


def with_arrival_period(
    records_df: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Add ``period``, the number of cutoffs the record's partition had reached when the record arrived.

    A partition reaches a cutoff at the lowest offset sent at or after that time. Late-arriving
    records are therefore assigned to the period in which they arrived rather than were sent.
    """
    start_offsets = [
        F.min(when(col("sent_at") >= lit(cutoff), col("msg_offset")))
        for cutoff in cutoffs
    ]
    starts_df = records_df.groupBy("partition_no").agg(
        array(*start_offsets).cast("array<bigint>").alias("_starts")
    )
    period = size(F.filter("_starts", lambda start: start <= col("msg_offset")))
    return (
        lookup(records_df, starts_df, ["partition_no"], "msg_offset")
        .withColumn("period", period)
        .drop("_starts")
    )


def with_estimated_arrival(records_df: DataFrame) -> DataFrame:
    """Estimate a missing ``arrived_at`` column as the running maximum of ``sent_at`` by offset in each partition.

    The maximum is computed within blocks of offsets and then across them, so no task sorts a whole partition.
    """
    block_keys = ["partition_no", "_block"]
    blocked_df = records_df.withColumn(
        "_block", shiftright("msg_offset", _BLOCK_BITS[0])
    )
    prior_blocks_window = (
        Window.partitionBy("partition_no")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_df = blocked_df.groupBy(*block_keys).agg(
        F.max(F.max("sent_at")).over(prior_blocks_window).alias("_clock")
    )
    block_running_max = F.max("sent_at").over(
        Window.partitionBy(*block_keys).orderBy("msg_offset")
    )
    joined_df = lookup(blocked_df, prior_max_df, block_keys, "msg_offset")
    return joined_df.withColumn(
        "arrived_at", greatest("_clock", block_running_max)
    ).drop("_block", "_clock")
