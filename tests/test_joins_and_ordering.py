import itertools

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64

from tests.samples import make_df, get_executed_plan, rows
from tonemill.operators.joins import fits_broadcast, lookup
from tonemill.operators.ordering import (
    with_row_number,
    with_running_total,
    top_n,
    top_n_per_group,
)
from tonemill.session import session_settings


@pytest.fixture
def unmerged(spark):
    """Disable AQE partition coalescing so that small test partitions are not merged into one."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_matches_standard_join(spark, either_size, how):
    fact_df = spark.range(300).withColumn(
        "key", when(col("id") < 100, 0).when(col("id") < 290, col("id") % 40)
    )
    lookup_df = spark.range(30).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = lookup(fact_df, lookup_df, ["key"], "id", how)
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == (
        either_size == "broadcast"
    )
    assert rows(joined_df) == rows(fact_df.join(lookup_df, "key", how))


def test_hot_key_is_distributed_across_partitions(spark, beyond_broadcast, unmerged):
    skewed_df = spark.range(8000).withColumn(
        "key", when(col("id") < 6000, 0).otherwise(col("id") % 50)
    )
    joined_df = lookup(skewed_df, spark.range(50).toDF("key"), ["key"], "id")
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4000
    )


def test_lookup_rows_are_shuffled_once_without_hot_keys(spark, beyond_broadcast):
    def count_shuffled_rows(plan) -> int:
        node_rows = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_rows + sum(
            count_shuffled_rows(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    fact_df = spark.range(50_000).withColumn("key", col("id") % 10_000)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(fact_df, spark.range(10_000).toDF("key"), ["key"], "id")
        assert len(joined_df.collect()) == 50_000
    assert count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan()) == 60_000


def test_broadcast_size_check_includes_nested_values(spark, beyond_broadcast):
    schema = "cells array<struct<word:string>>"
    assert fits_broadcast(make_df(spark, [([{"word": "short"}],)], schema))
    assert not fits_broadcast(make_df(spark, [([{"word": "long" * 50}],)], schema))


def test_row_numbers_and_running_totals_span_partitions(spark, unmerged):
    df = spark.range(500).select(
        xxhash64("id").alias("key"), (col("id") % 7).alias("amount")
    )
    assert [
        row_number for _, _, row_number in rows(with_row_number(df, ["key"], "place"))
    ] == list(range(500))
    _, amounts, totals = zip(*rows(with_running_total(df, ["key"], "amount", "before")))
    assert list(totals) == list(itertools.accumulate(amounts[:-1], initial=0))
    assert rows(with_row_number(df.limit(0), ["key"], "place")) == []


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("group", col("id") % 2),
        ["group"],
        [desc("id")],
        2,
        "rank",
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_global_top_n(spark):
    assert rows(top_n(spark.range(100), [-col("id")], 2, "rank")) == [(1, 99), (2, 98)]
    assert rows(top_n(spark.range(0), [col("id")], 2, "rank")) == []
