"""Streaming scorer: read the review topic, score each message once, and write each batch to every sink."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lit,
    replace,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.hashing import record_id
from tonemill.functions.labels import UNSCORED
from tonemill.learning.model import Classifier, SentimentModel
from tonemill.learning.storage import load_model, model_versions
from tonemill.operators.messages import RECORD_KEY, decode, is_valid
from tonemill.sources.folders import Folder
from tonemill.sources.stores import Store
from tonemill.sources.topics import TOPIC_NAME, Topic
from tonemill.streaming.runner import (
    BatchHandler,
    StreamSettings,
    run_stream,
    start_stream,
)

DOCUMENT_SCHEMA = (
    "asin string, reviewText string, prediction string, processingTime timestamp"
)
TRACED_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, partition_no bigint, msg_offset bigint, model_name string"
)
QUARANTINE_SCHEMA = "partition_no bigint, msg_offset bigint, sent_at timestamp, reason string, msg_value binary"

# Escape backslashes first, since the other escapes add backslashes.
_CELL_ESCAPES = {"\\": "\\\\", "|": "\\|", "\n": "\\n", "\r": "\\r"}


def label_records(records_df: DataFrame, model: Classifier) -> DataFrame:
    """Decode topic records and add ``model_name`` and ``prediction``, which is empty for invalid records."""
    scored_df = model.classify(decode(records_df))
    prediction = when(is_valid(), col("prediction")).otherwise(UNSCORED)
    return scored_df.withColumns(
        {"prediction": prediction, "model_name": lit(model.name)}
    )


@dataclass(frozen=True)
class Sink:
    """An output store and a function that selects the rows and columns of a scored batch to write to it."""

    store: Store
    select: Callable[[DataFrame], DataFrame]


def _format_header(df: DataFrame) -> str:
    return f"|{'|'.join(name.translate(str.maketrans(_CELL_ESCAPES)) for name in df.columns)}|"


def _format_rows(df: DataFrame) -> DataFrame:
    """Format each row as a pipe-delimited ``line`` of escaped, untruncated values."""
    cells = [coalesce(df[name].cast("string"), lit("NULL")) for name in df.columns]
    for char, escaped in _CELL_ESCAPES.items():
        cells = [replace(cell, lit(char), lit(escaped)) for cell in cells]
    return df.select(concat_ws("|", lit(""), *cells, lit("")).alias("line"))


@dataclass(frozen=True)
class TextFileWriter:
    """Writes one line per row from the executors to text files under ``<path>/batch=<tag>``.

    Writes are atomic and idempotent per batch tag. Only the tag, header and output path are printed.
    """

    path: str

    def write(self, df: DataFrame, tag: str | None = None) -> None:
        tag = tag or uuid.uuid4().hex
        folder = Folder(df.sparkSession, self.path)
        batch_dir = f"batch={tag}"
        if not folder.exists(batch_dir):
            folder.move(folder.stage(_format_rows(df).write.text), batch_dir)
        print(f"Batch {tag}: {_format_header(df)} in {folder.path}/{batch_dir}")


@dataclass(frozen=True)
class ConsoleWriter:
    """Prints rows in ``TextFileWriter`` format. Intended for local use, since all rows pass through the driver.

    Rows are fetched one partition at a time. If set, ``limit`` caps the number of rows printed per batch.
    """

    limit: int | None = None

    def write(self, df: DataFrame, tag: str | None = None) -> None:
        print(f"Batch {tag}")
        print(_format_header(df))
        lines_df = _format_rows(df)
        rows = (
            lines_df.toLocalIterator(prefetchPartitions=True)
            if self.limit is None
            else lines_df.take(self.limit)
        )
        for row in rows:
            print(row.line)


def documents(store: Store, traced: bool = False) -> Sink:
    """Build a sink that writes valid messages as result documents; ``traced`` adds partition, offset and model name."""

    def select(batch_df: DataFrame) -> DataFrame:
        text = col("review_text").alias("reviewText")
        time = col("processing_time").alias("processingTime")
        trace_columns = (*RECORD_KEY, "model_name") if traced else ()
        return batch_df.filter(is_valid()).select(
            "asin", text, "prediction", time, *trace_columns
        )

    return Sink(store, select)


def build_result_sink(store: Store, topic_name: str = TOPIC_NAME) -> Sink:
    """Build a sink that writes valid messages to the result table, keyed by record ID."""

    def select(batch_df: DataFrame) -> DataFrame:
        key = record_id(topic_name).alias("id")
        return batch_df.filter(is_valid()).select(
            key, "asin", "review_text", "prediction", "processing_time"
        )

    return Sink(store, select)


def quarantine(store: Store) -> Sink:
    """Build a sink that writes invalid records with their raw bytes and rejection reason."""

    def select(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(~is_valid()).select(
            *RECORD_KEY, "sent_at", col("status").alias("reason"), "msg_value"
        )

    return Sink(store, select)


class ModelReloader:
    """Caches the model stored at a path and reloads it when the latest saved version changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = model_versions(spark, path)
        self._version = self._versions.latest()
        self._model = load_model(spark, path, self._version)

    def current(self) -> SentimentModel:
        version = self._versions.latest()
        if version != self._version:
            self._model, self._version = (
                load_model(self._spark, self._path, version),
                version,
            )
        return self._model


def _build_scoring_plan(
    topic: Topic,
    model: Classifier | ModelReloader,
    sinks: Sequence[Sink],
    settings: StreamSettings,
) -> tuple[DataFrame, BatchHandler]:
    """Return the stream and its batch handler.

    A static, broadcast model is applied in the streaming query plan. Any other is applied per micro-batch.
    """
    stream = (
        topic.subscribe(settings.checkpoint)
        .drop("headers")
        .withColumn("processing_time", current_timestamp())
    )
    score_in_plan = not isinstance(model, ModelReloader) and model.scores_in_place

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if not score_in_plan:
            batch_df = label_records(
                batch_df, model.current() if isinstance(model, ModelReloader) else model
            )
        if len(sinks) > 1:
            batch_df.persist()
        try:
            for sink in sinks:
                sink.store.write(sink.select(batch_df), tag)
        finally:
            batch_df.unpersist()

    return label_records(stream, model) if score_in_plan else stream, process_batch


def run_scorer(
    topic: Topic,
    model: Classifier | ModelReloader,
    sinks: Sequence[Sink],
    settings: StreamSettings,
) -> None:
    """Score a topic until the query terminates. All rows in a batch share the same ``processing_time``."""
    run_stream(*_build_scoring_plan(topic, model, sinks, settings), settings)


def start_scorer(
    topic: Topic,
    model: Classifier | ModelReloader,
    sinks: Sequence[Sink],
    settings: StreamSettings,
) -> StreamingQuery:
    """Like :func:`run_scorer`, but in the background and without restarts."""
    return start_stream(*_build_scoring_plan(topic, model, sinks, settings), settings)
