"""Continuously updated aggregate tables over the scored topic.

A monitor is a streaming aggregation in update mode, so each micro-batch writes only the rows it changes.
Records are deduplicated and counted regardless of lateness. Spark's partial aggregation before the
shuffle keeps a hot key (a product or hour) from overloading the task that holds its state.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    unix_micros,
    when,
    window,
)

from tonemill.functions.columns import utc_date
from tonemill.functions.labels import (
    NEGATIVE,
    UNSCORED,
    label_counts,
    rating_to_sentiment,
)
from tonemill.learning.model import SentimentModel
from tonemill.operators.messages import RECORD_KEY, message_rating
from tonemill.operators.projection import with_computed
from tonemill.sources.stores import Collection, KeyedTable, Store
from tonemill.sources.topics import Topic
from tonemill.streaming.repeats import deduplicate_by_offset, drop_local_duplicates
from tonemill.streaming.runner import StreamSettings, run_stream
from tonemill.streaming.scorer import Sink, label_records, run_scorer, start_scorer

MAX_LATENESS = timedelta(hours=1)
ALERT_MIN_NEGATIVE = 3
ALERT_MIN_SHARE = 0.5
ALERT_WINDOW, ALERT_SLIDE = "24 hours", "6 hours"

_LABEL_COUNTS = "negative bigint, neutral bigint, positive bigint"
PRODUCT_SCHEMA = f"asin string, {_LABEL_COUNTS}, last_sent_at timestamp"
HOURLY_SCHEMA = (
    f"hour_start timestamp, received bigint, rejected bigint, {_LABEL_COUNTS}"
)
ALERT_SCHEMA = (
    "asin string, window_start timestamp, message_count bigint, negative bigint"
)
CONFUSION_SCHEMA = (
    "utc_date date, sentiment string, prediction string, message_count bigint"
)


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation keyed by ``keys``.

    ``aggregate`` receives records with ``sent_at``, ``prediction`` and the columns listed in ``needs``.
    Rows matching ``withdrawn`` are filtered out on read but remain stored, since they may qualify again.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    schema: str
    keys: Sequence[str]
    needs: Sequence[str] = ()
    withdrawn: Callable[[], Column] | None = None

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(spark, path, self.schema, self.keys)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        df = self.table(spark, path).read()
        return df.filter(~self.withdrawn()) if self.withdrawn else df


def _scored(records: DataFrame) -> DataFrame:
    return records.filter(col("prediction") != UNSCORED)


def product_counts(records: DataFrame) -> DataFrame:
    return (
        _scored(records)
        .groupBy("asin")
        .agg(*label_counts(), F.max("sent_at").alias("last_sent_at"))
    )


def hourly_counts(records: DataFrame) -> DataFrame:
    counts = records.groupBy(window("sent_at", "1 hour")).agg(
        count("*").alias("received"),
        count_if(col("prediction") == UNSCORED).alias("rejected"),
        *label_counts(),
    )
    return counts.select(col("window.start").alias("hour_start"), *counts.columns[1:])


def negative_bursts(records: DataFrame) -> DataFrame:
    """Return each product's sliding windows with enough negative reviews for an alert, regardless of their share."""
    counts = (
        _scored(records)
        .groupBy("asin", window("sent_at", ALERT_WINDOW, ALERT_SLIDE))
        .agg(
            count("*").alias("message_count"),
            count_if(col("prediction") == NEGATIVE).alias("negative"),
        )
    )
    bursts = counts.filter(col("negative") >= ALERT_MIN_NEGATIVE)
    return bursts.select(
        "asin", col("window.start").alias("window_start"), "message_count", "negative"
    )


def _is_below_alert_share() -> Column:
    return col("negative") < ALERT_MIN_SHARE * col("message_count")


def daily_confusion(records: DataFrame) -> DataFrame:
    rated_df = _scored(records).filter(col("sentiment").isNotNull())
    grouped = rated_df.groupBy(
        utc_date("sent_at").alias("utc_date"), "sentiment", "prediction"
    )
    return grouped.agg(count("*").alias("message_count"))


MONITORS = {
    "products": Monitor(product_counts, PRODUCT_SCHEMA, ["asin"], needs=["asin"]),
    "hours": Monitor(hourly_counts, HOURLY_SCHEMA, ["hour_start"]),
    "alerts": Monitor(
        negative_bursts,
        ALERT_SCHEMA,
        ["asin", "window_start"],
        needs=["asin"],
        withdrawn=_is_below_alert_share,
    ),
    "confusion": Monitor(
        daily_confusion,
        CONFUSION_SCHEMA,
        ["utc_date", "sentiment", "prediction"],
        ["sentiment"],
    ),
}


@contextmanager
def _labelled_stream(
    topic: Topic, model: SentimentModel, needs: Sequence[str], settings: StreamSettings
) -> Iterator[DataFrame]:
    """Yield a stream of the topic's records with predictions added and payloads dropped.

    A model that requires joins cannot be part of a stateful plan. In that case, a separate scoring query
    writes the labels to a subdirectory of the checkpoint location, and the stream reads from there.
    """

    def select_columns(df: DataFrame) -> DataFrame:
        if "sentiment" in needs:
            df = with_computed(df, "overall", message_rating())
            df = df.withColumn(
                "sentiment",
                when(col("overall").isNotNull(), rating_to_sentiment("overall")),
            )
        return df.select(*RECORD_KEY, "sent_at", "prediction", *needs)

    if model.scores_in_place:
        yield select_columns(label_records(topic.subscribe(settings.checkpoint), model))
        return
    string_fields = ", ".join(f"{name} string" for name in ("prediction", *needs))
    schema = (
        f"partition_no bigint, msg_offset bigint, sent_at timestamp, {string_fields}"
    )
    label_store = Collection(
        model.vocabulary.spark, f"{settings.checkpoint}/labels", schema
    )
    scorer_args = (
        topic,
        model,
        [Sink(label_store, select_columns)],
        settings.for_stage("scorer"),
    )
    if settings.interval is None:
        run_scorer(*scorer_args)
        yield label_store.stream()
        return
    scorer_query = start_scorer(*scorer_args)
    try:
        yield label_store.stream()
    finally:
        scorer_query.stop()


def run_monitor(
    monitor: Monitor,
    topic: Topic,
    model: SentimentModel,
    path: str,
    settings: StreamSettings,
) -> None:
    """Keep the monitor's table at ``path`` up to date until the stream ends."""
    with _labelled_stream(topic, model, monitor.needs, settings) as records:
        table = monitor.table(records.sparkSession, path)
        run_stream(
            monitor.aggregate(deduplicate_by_offset(records)),
            table.write,
            settings,
            mode="update",
        )


@dataclass(frozen=True)
class _OnTimeRecords:
    """A topic wrapper that drops duplicate and late records, independently of the model."""

    topic: Topic
    lateness: timedelta

    @property
    def name(self) -> str:
        return self.topic.name

    @property
    def watermark_delay(self) -> str:
        """The allowed lateness plus 1 ms, because Spark also drops records exactly at the watermark."""
        return f"{self.lateness // timedelta(milliseconds=1) + 1} milliseconds"

    def subscribe(self, checkpoint: str) -> DataFrame:
        arrival_time = coalesce("arrived_at", "sent_at")
        delay_micros = unix_micros(arrival_time) - unix_micros("sent_at")
        records = self.topic.subscribe(checkpoint).filter(
            delay_micros <= self.lateness // timedelta(microseconds=1)
        )
        records = records.select(
            *RECORD_KEY, least("sent_at", arrival_time).alias("sent_at"), "msg_value"
        )
        watermarked_df = drop_local_duplicates(records, RECORD_KEY).withWatermark(
            "sent_at", self.watermark_delay
        )
        return watermarked_df.dropDuplicates([*RECORD_KEY, "sent_at"])


def run_finalized_hourly_counts(
    topic: Topic,
    model: SentimentModel,
    store: Store,
    settings: StreamSettings,
    max_lateness: timedelta = MAX_LATENESS,
) -> None:
    """Append each hourly window's counts once, when event time passes its end by more than ``max_lateness``.

    Records arriving more than ``max_lateness`` after they were sent are dropped. Event time is capped at
    arrival time, so clock skew cannot close a window early. Both rules apply per record, so the counts
    do not depend on micro-batch boundaries as long as records are processed in arrival order.
    If a topic has no ``arrived_at``, the maximum ``sent_at`` from earlier batches is used instead.

    State for closed windows is evicted. Windows still open when the stream stops are written by a later run.
    """
    on_time_topic = _OnTimeRecords(topic, max_lateness)
    with _labelled_stream(on_time_topic, model, [], settings) as records:
        if not model.scores_in_place:
            records = records.withWatermark("sent_at", on_time_topic.watermark_delay)
        run_stream(hourly_counts(records), store.write, settings)
