import pytest
from pyspark.sql.functions import lit

from tests.samples import START, make_folder_topic, make_df, rows
from tonemill.errors import DeliveryError, TonemillError
from tonemill.jobs.feeding import UNREADABLE_FILE_SCHEMA, feed_replay_files
from tonemill.operators.messages import (
    header,
    build_page_review_messages,
    filter_valid_reviews,
)
from tonemill.sources.addresses import open_topic
from tonemill.sources.stores import Collection
from tonemill.sources.topics import (
    FolderTopic,
    Subscription,
    from_kafka_columns,
    to_kafka_columns,
)


def _files(spark, *texts: str):
    records = [(file_id, f"file{file_id}", text) for file_id, text in enumerate(texts)]
    return make_df(spark, records, "file_id bigint, file_name string, file_text string")


def test_published_messages_have_unique_partition_offsets(spark, tmp_path):
    topic = make_folder_topic(spark, tmp_path)
    rejected_store = Collection(spark, f"{tmp_path}/rejected", UNREADABLE_FILE_SCHEMA)
    assert feed_replay_files(_files(spark, "[]"), topic) == 0
    assert (
        feed_replay_files(
            _files(spark, "[1,1]", "[null]", "{}", "[1"), topic, rejected_store
        )
        == 3
    )
    assert feed_replay_files(_files(spark, '["1"]'), topic) == 1
    assert len(set(rows(topic.read(), "partition_no", "msg_offset"))) == 4
    assert rows(topic.read(), "msg_value") == [(b'"1"',), (b"1",), (b"1",), (b"null",)]
    assert rows(rejected_store.read(), "file_name") == [("file2",), ("file3",)]


def test_publishing_empty_input_succeeds(spark, tmp_path):
    assert (
        feed_replay_files(
            _files(spark).repartition(3), make_folder_topic(spark, tmp_path)
        )
        == 0
    )


def test_delivery_failure_is_logged_and_raised(spark, tmp_path, caplog):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(DeliveryError):
        feed_replay_files(
            _files(spark, "[1]"), FolderTopic(spark, f"{tmp_path}/file/topic")
        )
    assert "Delivery to topic product-reviews failed" in caplog.text


def test_subscribing_to_missing_topic_raises(spark, tmp_path):
    with pytest.raises(TonemillError, match="no topic"):
        make_folder_topic(spark, tmp_path).subscribe(f"{tmp_path}/checkpoint")


def test_kafka_options(spark):
    # The hosts are placeholders; no connection is opened.
    topic = open_topic(spark, "kafka://a.example:9092,b.example:9092")
    server_options = {"kafka.bootstrap.servers": "a.example:9092,b.example:9092"}
    assert topic.writer_options() == server_options | {
        "topic": "product-reviews",
        "kafka.compression.type": "snappy",
        "kafka.acks": "all",
    }
    assert topic.reader_options() == server_options | {
        "subscribe": "product-reviews",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
    }
    strict_options = open_topic(
        spark, "kafka://a.example:9092/other", Subscription(False, True, 500)
    ).reader_options()
    actual = [
        strict_options[name]
        for name in (
            "subscribe",
            "startingOffsets",
            "failOnDataLoss",
            "maxOffsetsPerTrigger",
        )
    ]
    assert actual == ["other", "earliest", "true", "500"]


def test_messages_round_trip_through_kafka_columns(spark):
    reviews_df = make_df(
        spark,
        [(4, 0, "A", "fine")],
        "page_id bigint, review_no int, asin string, review_text string",
    )
    kafka_metadata = {
        "partition": lit(1),
        "offset": lit(2**40),
        "timestamp": lit(START),
    }
    received_df = filter_valid_reviews(
        from_kafka_columns(
            to_kafka_columns(build_page_review_messages(reviews_df)).withColumns(
                kafka_metadata
            )
        )
    )
    actual_df = received_df.select(
        "partition_no",
        "msg_offset",
        "sent_at",
        "msg_key",
        "review_text",
        header("page_id"),
    )
    assert rows(actual_df) == [(1, 2**40, START, b"A", "fine", "4")]
