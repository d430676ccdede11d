"""The review topic, backed by Kafka or by a directory when no broker is available.

Publishers provide ``msg_key``, ``msg_value`` and ``headers``. Subscribers receive those columns plus
``partition_no``, ``msg_offset``, ``sent_at`` and ``arrived_at`` (null if the arrival time was not recorded).
"""

import logging
from dataclasses import dataclass
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tonemill.errors import DeliveryError, TonemillError
from tonemill.sources.folders import Folder, NumberedFolders

logger = logging.getLogger(__name__)

TOPIC_NAME = "product-reviews"
RECORD_SCHEMA = (
    "partition_no bigint, msg_offset bigint, sent_at timestamp, msg_key binary, msg_value binary, "
    "headers array<struct<key:string,value:binary>>, arrived_at timestamp"
)
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024

_SEGMENT = "segment"
_START_MARKER = "topic-start"
_END_MARKER = "_end-offset"
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class Subscription:
    """Options for reading a topic.

    ``from_latest`` skips existing records on the first start only; a restart always resumes from its
    checkpoint. ``batch_limit`` counts records for Kafka and files for a file-based topic. If it is unset,
    a file-based micro-batch is limited to ``BATCH_BYTES_PER_CORE`` per core.
    """

    from_latest: bool = True
    fail_on_data_loss: bool = False
    batch_limit: int | None = None


class Topic(Protocol):
    name: str

    def subscribe(self, checkpoint: str) -> DataFrame:
        """Return a stream of records for the query whose checkpoint location is ``checkpoint``."""


class WritableTopic(Topic, Protocol):
    def send(self, messages: DataFrame) -> None:
        """Send all messages in parallel, raising if any delivery fails."""


def publish(messages: DataFrame, topic: WritableTopic) -> int:
    """Send messages and return the count. Raises ``DeliveryError`` if delivery fails after all retries."""
    observation = Observation()
    try:
        topic.send(messages.observe(observation, F.count("*").alias("messages")))
    except (Py4JJavaError, PySparkException) as error:
        logger.error("Delivery to topic %s failed: %s", topic.name, error)
        raise DeliveryError(f"Not all messages reached topic {topic.name}") from error
    count = observation.get.get("messages", 0)
    logger.info("Delivered %d messages to topic %s", count, topic.name)
    return count


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    subscription: Subscription = Subscription()

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.compression.type": "snappy",
            "kafka.acks": "all",
        }

    def reader_options(self) -> dict[str, str]:
        limit = self.subscription.batch_limit
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                "latest" if self.subscription.from_latest else "earliest"
            ),
            "failOnDataLoss": str(self.subscription.fail_on_data_loss).lower(),
            "includeHeaders": "true",
        } | ({"maxOffsetsPerTrigger": str(limit)} if limit else {})

    def send(self, messages: DataFrame) -> None:
        to_kafka_columns(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def subscribe(self, checkpoint: str) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    return messages.select(
        col("msg_key").alias("key"), col("msg_value").alias("value"), "headers"
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "headers",
        lit(None).cast("timestamp").alias("arrived_at"),
    )


def get_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _file_stream(spark: SparkSession, files_per_batch: int | None):
    rate_limit = (
        ("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else ("maxBytesPerTrigger", get_batch_bytes(spark))
    )
    return spark.readStream.option(*rate_limit)


class FolderTopic:
    """A topic stored as Parquet files and read with Spark's file stream source."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = TOPIC_NAME,
        subscription: Subscription = Subscription(),
    ):
        self.spark = spark
        self.name = name
        self.subscription = subscription
        self._segments = NumberedFolders(spark, path, _SEGMENT)

    def create(self) -> None:
        """Create the topic directory so that subscribers can start before the first message is published."""
        self._segments.folder.create()

    def _end_offset(self) -> int:
        latest = self._segments.latest()
        return (
            0
            if latest is None
            else int(
                Folder(self.spark, self._segments.path_of(latest)).read_text(
                    _END_MARKER
                )
            )
        )

    def send(self, messages: DataFrame) -> None:
        """Append messages without a shuffle: each task acts as a topic partition and assigns its own offsets."""
        metadata_columns = {
            "partition_no": spark_partition_id().cast("bigint"),
            "msg_offset": monotonically_increasing_id() % _ROWS_PER_TASK
            + self._end_offset(),
            "sent_at": current_timestamp(),
        }
        self.restore(messages.withColumns(metadata_columns))

    def restore(self, records: DataFrame) -> int:
        """Append captured records with their original partitions, offsets and timestamps, and return the file count.

        Subscribers read the DataFrame's partitions in order.
        """

        def write_segment(path: str) -> None:
            observation = Observation()
            segment = Folder(self.spark, path)
            max_offset = greatest(F.max("msg_offset"), lit(self._end_offset() - 1))
            records.observe(observation, max_offset.alias("highest")).write.parquet(
                path
            )
            segment.write_text(
                _END_MARKER,
                str(observation.get.get("highest", self._end_offset() - 1) + 1),
            )
            segment.date_in_name_order("*.parquet")

        return len(
            Folder(
                self.spark, self._segments.path_of(self._segments.add(write_segment))
            ).names("*.parquet")
        )

    def read(self) -> DataFrame:
        """Return all records currently in the topic."""
        return self._from(self.spark.read).drop(_SEGMENT)

    def subscribe(self, checkpoint: str) -> DataFrame:
        reader = _file_stream(self.spark, self.subscription.batch_limit)
        records = self._from(
            reader.option("ignoreMissingFiles", not self.subscription.fail_on_data_loss)
        )
        return records.filter(col(_SEGMENT) >= self._start(checkpoint)).drop(_SEGMENT)

    def _from(self, reader) -> DataFrame:
        folder = self._segments.folder
        if not folder.exists():
            raise TonemillError(f"There is no topic in {folder.path}")
        return reader.schema(f"{RECORD_SCHEMA}, {_SEGMENT} bigint").parquet(folder.path)

    def _start(self, checkpoint: str) -> int:
        """Return the subscriber's starting segment, which is saved to the checkpoint on its first start."""
        folder = Folder(self.spark, checkpoint)
        if not folder.exists(_START_MARKER):
            last_skipped_segment = (
                self._segments.latest() if self.subscription.from_latest else None
            )
            folder.write_text(
                _START_MARKER,
                str(0 if last_skipped_segment is None else last_skipped_segment + 1),
            )
        return int(folder.read_text(_START_MARKER))


@dataclass(frozen=True)
class CapturedTopic:
    """A Parquet table of captured records, streamed in place in order of file modification time."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    name: str = TOPIC_NAME

    def subscribe(self, checkpoint: str) -> DataFrame:
        return (
            _file_stream(self.spark, self.files_per_batch)
            .schema(RECORD_SCHEMA)
            .parquet(self.path)
        )
