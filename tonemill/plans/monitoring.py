"""Queries that replay input through streaming jobs and return the tables those jobs maintain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.jobs.loading import INVALID_FILE_SCHEMA
from tonemill.learning.storage import load_catalog_model
from tonemill.operators.offsets import with_estimated_arrival
from tonemill.operators.vocabulary import document_frequencies, with_idf
from tonemill.plans import sql_parts as sql
from tonemill.plans.files import LOADED_REVIEWS_SQL
from tonemill.plans.rehearsal import DEFAULT_BATCH_COUNT, StreamHarness, split_in_half
from tonemill.sources.review_files import write_lines_as_files, read_line_stream
from tonemill.streaming.ingest import TRAINING_SCHEMA, ingest_training_reviews
from tonemill.streaming.learning import frequency_table, update_frequencies
from tonemill.streaming.monitors import (
    HOURLY_SCHEMA,
    MONITORS,
    run_finalized_hourly_counts,
    run_monitor,
)
from tonemill.streaming.page_feed import PAGE_REVIEW_SCHEMA, score_new_reviews

_SCORED = sql.with_predictions(sql.DISTINCT_MESSAGES)


def _run_monitor(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    harness = StreamHarness(spark, data_dir)
    model = load_catalog_model(harness.tables)
    topic = harness.replay_capture()
    run_monitor(MONITORS[name], topic, model, harness.path(name), harness.settings())
    return MONITORS[name].read(spark, harness.path(name))


def stream_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's message counts by the live model's prediction, and its latest send time."""
    return _run_monitor(spark, data_dir, "products")


PRODUCT_COUNTS_SQL = f"SELECT asin, {sql.LABEL_COUNTS}, max(sent_at) AS last_sent_at FROM {_SCORED} GROUP BY asin"


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, rejected and labelled messages per event-time hour. Late records update their original hour."""
    return _run_monitor(spark, data_dir, "hours")


HOURLY_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(record.sent_at) / 3600) * 3600) AS hour_start, count(*) AS received,
       count(*) - count(prediction) AS rejected, {sql.LABEL_COUNTS}
FROM (SELECT DISTINCT * FROM review_messages) AS record LEFT JOIN {_SCORED} USING (partition_no, msg_offset)
GROUP BY 1"""


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 24-hour sliding windows in which at least three, and at least half, of a product's messages are negative."""
    return _run_monitor(spark, data_dir, "alerts")


NEGATIVE_ALERTS_SQL = f"""
SELECT asin, to_timestamp((floor(epoch(sent_at) / 21600) - earlier) * 21600) AS window_start, count(*) AS message_count,
       count(*) FILTER (prediction = 'Negative') AS negative
FROM (SELECT *, unnest([0, 1, 2, 3]) AS earlier FROM {_SCORED})
GROUP BY 1, 2 HAVING negative >= 3 AND 2 * negative >= message_count"""


def stream_live_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily confusion matrix of the live model's predictions against the replayed messages' star ratings."""
    return _run_monitor(spark, data_dir, "confusion")


DAILY_CONFUSION_SQL = f"""
SELECT {sql.utc_date("sent_at")} AS utc_date, {sql.SENTIMENT} AS sentiment, prediction, count(*) AS message_count
FROM {_SCORED} WHERE overall IS NOT NULL GROUP BY ALL"""


def _run_closed_hour_counts(
    harness: StreamHarness, records: DataFrame, source: str, batches: int
) -> DataFrame:
    model = load_catalog_model(harness.tables)
    sink = harness.collection("hours", HOURLY_SCHEMA)
    run_finalized_hourly_counts(
        harness.replay_by_arrival(records, source, batches),
        model,
        sink,
        harness.settings(source),
    )
    return sink.read()


def _closed_hours_sql(source: str, arrival_expr: str) -> str:
    return f"""
WITH timely AS (
    SELECT DISTINCT partition_no, msg_offset, epoch_ms(least(sent_at, arrival)) AS moment
    FROM (SELECT *, {arrival_expr} AS arrival FROM {source}) WHERE epoch_us(arrival) - epoch_us(sent_at) <= 3600e6)
SELECT to_timestamp(moment // 3600000 * 3600) AS hour_start, count(*) AS received,
       count(*) - count(prediction) AS rejected, {sql.LABEL_COUNTS}
FROM timely LEFT JOIN {sql.with_predictions(f"(SELECT DISTINCT * FROM {sql.decoded(source)} WHERE status = 'valid')")}
     USING (partition_no, msg_offset)
WHERE (moment // 3600000 + 2) * 3600000 < (SELECT max(moment) FROM timely)
GROUP BY 1"""


def stream_closed_hourly_counts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Return final counts for closed hourly windows, using estimated arrival times.

    A record is dropped as late if it was sent over an hour before one at a lower offset in the same partition.
    """
    harness = StreamHarness(spark, data_dir)
    records = with_estimated_arrival(harness.tables.read("review_messages"))
    return _run_closed_hour_counts(harness, records, "review_messages", batches)


CLOSED_HOURS_SQL = _closed_hours_sql(
    "review_messages",
    "max(sent_at) OVER (PARTITION BY partition_no ORDER BY msg_offset)",
)


def stream_closed_hours_by_arrival(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Return final counts for closed hourly windows, dropping records that reached the broker over an hour late."""
    harness = StreamHarness(spark, data_dir)
    return _run_closed_hour_counts(
        harness, harness.tables.read("timed_messages"), "timed_messages", batches
    )


CLOSED_HOURS_BY_ARRIVAL_SQL = _closed_hours_sql("timed_messages", "arrived_at")


def stream_update_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the topic's messages to the corpus and return the updated document frequencies and IDF."""
    harness = StreamHarness(spark, data_dir)
    analyzer = harness.tables.analyzer()
    frequencies = frequency_table(spark, harness.path("frequencies"))
    frequencies.write(document_frequencies(harness.tables.spread("reviews"), analyzer))
    update_frequencies(
        harness.replay_capture(), frequencies, analyzer, harness.settings()
    )
    return with_idf(frequencies.read())


_ALL_DOCUMENTS = f"""(
    SELECT [review_id] AS document, review_text FROM reviews
    UNION ALL SELECT [partition_no, msg_offset], review_text FROM {sql.DISTINCT_MESSAGES})"""

CURRENT_IDF_SQL = f"SELECT term, df, idf FROM {sql.idf(_ALL_DOCUMENTS, 'document')}"


def stream_new_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review on the polled pages once, restarting the job halfway through."""
    harness = StreamHarness(spark, data_dir)
    model = load_catalog_model(harness.tables)
    reviews = harness.collection("reviews", PAGE_REVIEW_SCHEMA)
    fetched_pages = harness.collection("pages", "page_id bigint, html string")
    for pages in split_in_half(harness.tables.spread("product_pages"), "page_id"):
        fetched_pages.write(pages)
        score_new_reviews(
            fetched_pages.stream(), model, reviews, harness.settings("product_pages")
        )
    return reviews.read()


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON Lines files from a watched directory, restarting halfway through, and return the training table."""
    harness = StreamHarness(spark, data_dir)
    table = harness.collection("training", TRAINING_SCHEMA)
    settings = harness.settings("review_lines")
    rejections = harness.collection("rejections", INVALID_FILE_SCHEMA)
    input_dir = harness.path("inbox")
    review_lines = harness.tables.read("review_lines").withColumn(
        "arrival", F.hash("file_name")
    )
    for lines in split_in_half(review_lines, "arrival"):
        write_lines_as_files(lines, input_dir)
        ingest_training_reviews(
            read_line_stream(spark, input_dir), table, settings, rejections
        )
    return table.read()


TRAINING_TABLE_SQL = f"""
SELECT file_name, asin, review_text, overall, {sql.SENTIMENT} AS sentiment
FROM ({LOADED_REVIEWS_SQL}) JOIN review_lines USING (line_id)"""
