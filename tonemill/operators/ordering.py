"""Ranking and running totals that avoid sorting a whole table or skewed group in a single task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from tonemill.functions.columns import ColumnOrName, collection_literal
from tonemill.session import materialize

# Number of low bits that monotonically_increasing_id uses for a row's position within its partition.
_ROW_POSITION_BITS = 33


def _sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_range``, row position ``_place`` and ``_amount_before``.

    ``_amount_before`` sums ``amount`` over preceding partitions. Only one total per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_position = monotonically_increasing_id() % 2**_ROW_POSITION_BITS
    sorted_df = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_place": row_position})
    )
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(amount)).collect())
    prefix_sums = itertools.accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return sorted_df.withColumn(
        "_amount_before",
        collection_literal(list(prefix_sums), "array<bigint>")[col("_range")],
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers as ``output_col``. The sort key must be unique."""
    sorted_df = _sort_into_range_partitions(df, order_by, lit(1))
    return sorted_df.select(
        *df.columns, (col("_amount_before") + col("_place")).alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``amount_col`` over preceding rows as ``output_col``. The sort key must be unique."""
    running_sum = F.sum(amount_col).over(Window.partitionBy("_range").orderBy("_place"))
    sorted_df = _sort_into_range_partitions(df, order_by, col(amount_col))
    return sorted_df.select(
        *df.columns,
        (col("_amount_before") + running_sum - col(amount_col)).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a one-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, which reduces the data shuffled for skewed groups.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, with a one-based rank in ``rank_col``."""
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_df.select(posexplode("entries.row")).select(
        (col("pos") + 1).alias(rank_col), "col.*"
    )
