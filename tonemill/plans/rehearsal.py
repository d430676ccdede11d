"""Harness for running a streaming job end to end with an isolated topic, stores and checkpoints."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from tonemill.operators.offsets import with_arrival_period
from tonemill.session import new_workspace
from tonemill.sources.stores import Collection, KeyedTable, result_table
from tonemill.sources.tables import Tables
from tonemill.sources.topics import (
    BATCH_BYTES_PER_CORE,
    CapturedTopic,
    FolderTopic,
    Subscription,
    Topic,
    get_batch_bytes,
)
from tonemill.streaming.runner import ROCKSDB_STATE_CONFIG, StreamSettings

DEFAULT_BATCH_COUNT = 3

_ARRIVAL_ORDER = ("arrived_at", "partition_no", "msg_offset")
_STATE_IN_MEMORY_BYTES = 256 * 1024 * 1024


class StreamHarness:
    """Everything is kept in a fresh folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, from_latest: bool = False):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self._folder = new_workspace(spark)
        self.topic = FolderTopic(
            spark, self.path("topic"), subscription=Subscription(from_latest)
        )

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def settings(self, source_table: str = "review_messages") -> StreamSettings:
        """Return settings to process available data and stop, choosing partitions and state store by source size."""
        size_bytes = self.tables.size_in_bytes(source_table)
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(self.tables.tasks_for(size_bytes))
        }
        state_config = (
            ROCKSDB_STATE_CONFIG if size_bytes > _STATE_IN_MEMORY_BYTES else {}
        )
        return StreamSettings(
            self.path("checkpoint"),
            interval=None,
            session=shuffle_config | state_config,
        )

    def collection(self, name: str, schema: str) -> Collection:
        return Collection(self.spark, self.path(name), schema)

    def copy_of_results(self) -> KeyedTable:
        table = result_table(self.spark, self.path("results"))
        table.write(self.tables.spread("stored_results"))
        return table

    def capture_in_periods(
        self, num_periods: int = DEFAULT_BATCH_COUNT
    ) -> list[DataFrame]:
        """Split the captured records into consecutive arrival periods with roughly equal row counts."""
        quantiles = [i / num_periods for i in range(1, num_periods)]
        boundaries = (
            self.tables.read("review_messages")
            .agg(percentile_approx("sent_at", quantiles, 100))
            .first()[0]
        )
        records = with_arrival_period(
            self.tables.spread("review_messages"), boundaries or []
        )
        return [
            records.filter(col("period") == period).drop("period")
            for period in range(num_periods)
        ]

    def _files_per_batch(
        self, num_files: int, min_batches: int, source_table: str = "review_messages"
    ) -> int:
        """Return the files per batch for ``min_batches`` batches, reduced if needed to fit the batch byte limit."""
        return math.ceil(
            num_files
            / max(
                min_batches,
                self.tables.size_in_bytes(source_table) / get_batch_bytes(self.spark),
            )
        )

    def arrive(self, *dfs: DataFrame) -> FolderTopic:
        """Publish captured records to the topic, to be consumed in at least one micro-batch per DataFrame."""
        num_files = sum(self.topic.restore(df) for df in dfs)
        self.topic.subscription = replace(
            self.topic.subscription,
            batch_limit=self._files_per_batch(num_files, len(dfs)),
        )
        return self.topic

    def replay_by_arrival(
        self,
        records: DataFrame,
        source_table: str,
        min_batches: int = DEFAULT_BATCH_COUNT,
    ) -> FolderTopic:
        """Replay captured records in ``arrived_at`` order, in at least ``min_batches`` micro-batches."""
        size_bytes = self.tables.size_in_bytes(source_table)
        num_files = max(
            min_batches * self.tables.tasks_for(size_bytes // min_batches),
            math.ceil(size_bytes / BATCH_BYTES_PER_CORE),
        )
        batch_limit = self._files_per_batch(
            self.topic.restore(records.repartitionByRange(num_files, *_ARRIVAL_ORDER)),
            min_batches,
            source_table,
        )
        self.topic.subscription = replace(
            self.topic.subscription, batch_limit=batch_limit
        )
        return self.topic

    def replay_capture(self) -> Topic:
        """Replay all captured records in several micro-batches, with no ordering guarantee.

        The data is copied only if it has too few files to use every core in every batch.
        """
        num_files = len(self.tables.read("review_messages").inputFiles())
        if (
            num_files
            >= DEFAULT_BATCH_COUNT * self.spark.sparkContext.defaultParallelism
        ):
            return CapturedTopic(
                self.spark,
                self.tables.path("review_messages"),
                self._files_per_batch(num_files, DEFAULT_BATCH_COUNT),
            )
        return self.arrive(*self.capture_in_periods())


def split_in_half(df: DataFrame, order_column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows at the approximate median of a numeric column, so a job can be stopped between the halves."""
    median = lit(df.agg(percentile_approx(order_column, 0.5, 100)).first()[0])
    return df.filter(col(order_column) <= median), df.filter(col(order_column) > median)
