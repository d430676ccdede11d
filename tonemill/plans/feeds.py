"""Queries that publish to the topic, and two end-to-end pipelines from raw input to stored results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from tonemill.functions.json_text import extract_string_fields
from tonemill.jobs.feeding import feed_pages, feed_replay_files, publish_review_rows
from tonemill.learning.storage import load_catalog_model
from tonemill.operators.messages import (
    MESSAGE_FIELDS,
    check_replay_files,
    header,
    payload_text,
)
from tonemill.operators.projection import with_computed
from tonemill.plans import sql_parts as sql
from tonemill.plans.rehearsal import StreamHarness
from tonemill.sources.csv_export import export_csv, read_export
from tonemill.sources.stores import RESULT_SCHEMA, result_table
from tonemill.sources.tables import Tables
from tonemill.sources.topics import FolderTopic
from tonemill.streaming.scorer import (
    DOCUMENT_SCHEMA,
    documents,
    build_result_sink,
    run_scorer,
)

_ELEMENTS = f"json_extract({sql.json_of_type('file_text', 'ARRAY')}, '$[*]')"


def _read_topic_messages(topic: FolderTopic, payload: Column) -> DataFrame:
    """Read the topic with keys and values decoded as strings and ``payload`` flattened into columns."""
    string_cols = {
        "msg_key": col("msg_key").cast("string"),
        "msg_value": payload_text(),
    }
    messages = with_computed(topic.read(), "payload", payload).withColumns(string_cols)
    return messages.select("*", "payload.*").withColumnRenamed(
        "reviewText", "review_text"
    )


def validate_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the producer: count the messages each file would publish and how many would be scored."""
    return check_replay_files(Tables(spark, data_dir).spread("replay_files"))


REPLAY_FILE_CHECKS_SQL = f"""
SELECT file_id, file_name, items IS NOT NULL AS readable, coalesce(len(items), 0) AS message_count,
       coalesce(len([x FOR x IN items IF (x ->> '$.asin') <> '' AND (x ->> '$.reviewText') <> '']), 0) AS valid_count
FROM (SELECT *, {_ELEMENTS} AS items FROM replay_files)"""


def publish_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each element of the JSON array files without a key and return the topic's messages."""
    harness = StreamHarness(spark, data_dir)
    feed_replay_files(harness.tables.spread("replay_files"), harness.topic)
    headers = header("file_id").cast("bigint").alias("file_id"), header(
        "element_no"
    ).cast("int").alias("element_no")
    messages = _read_topic_messages(
        harness.topic, extract_string_fields(payload_text(), MESSAGE_FIELDS)
    )
    return messages.select(*headers, "msg_key", "msg_value", "asin", "review_text")


def publish_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each review from the stored pages, keyed by product ID, and return the topic's messages."""
    harness = StreamHarness(spark, data_dir)
    feed_pages(harness.tables.spread("product_pages"), harness.topic)
    headers = header("page_id").cast("bigint").alias("page_id"), header(
        "review_no"
    ).cast("int").alias("review_no")
    messages = _read_topic_messages(
        harness.topic, from_json(payload_text(), "asin string, reviewText string")
    )
    return messages.select(*headers, "asin", "review_text", "msg_key", "msg_value")


def publish_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the entire review table without keys and return the topic's messages."""
    harness = StreamHarness(spark, data_dir)
    publish_review_rows(harness.tables.spread("reviews"), harness.topic)
    payload = from_json(
        payload_text(),
        "review_id bigint, asin string, reviewText string, overall double",
    )
    messages = _read_topic_messages(harness.topic, payload)
    return messages.select(
        "review_id", "msg_key", "msg_value", "asin", "review_text", "overall"
    )


def replay_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the replay files to the topic, run the scorer and return the result collection."""
    harness = StreamHarness(spark, data_dir)
    model = load_catalog_model(harness.tables)
    results = harness.collection("results", DOCUMENT_SCHEMA)
    feed_replay_files(harness.tables.spread("replay_files"), harness.topic)
    run_scorer(
        harness.topic, model, [documents(results)], harness.settings("replay_files")
    )
    return results.read()


_REPLAYED_REVIEWS = f"""(
    SELECT element ->> '$.asin' AS asin, element ->> '$.reviewText' AS review_text
    FROM (SELECT unnest({_ELEMENTS}) AS element FROM replay_files)
    WHERE asin <> '' AND review_text <> '')"""

UNTIMED_REPLAY_RESULTS_SQL = f"SELECT asin, review_text AS reviewText, prediction FROM {sql.with_predictions(_REPLAYED_REVIEWS)}"


def pages_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reviews from the stored pages, score them into a keyed table and return its CSV export."""
    harness = StreamHarness(spark, data_dir)
    model = load_catalog_model(harness.tables)
    table = result_table(spark, harness.path("results"))
    feed_pages(harness.tables.spread("product_pages"), harness.topic)
    run_scorer(
        harness.topic,
        model,
        [build_result_sink(table)],
        harness.settings("product_pages"),
    )
    export_csv(table.read(), harness.path("export"))
    return read_export(spark, harness.path("export"), RESULT_SCHEMA)
