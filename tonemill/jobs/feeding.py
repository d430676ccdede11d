"""Jobs that publish to the review topic. Each returns the number of messages delivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tonemill.jobs.loading import report_rejected_files
from tonemill.operators.messages import (
    build_page_review_messages,
    parse_replay_files,
    build_replay_messages,
    review_messages,
)
from tonemill.operators.pages import page_reviews
from tonemill.session import materialize
from tonemill.sources.stores import Store
from tonemill.sources.topics import WritableTopic, publish

UNREADABLE_FILE_SCHEMA = "file_id bigint, file_name string, status string"


def feed_replay_files(
    files: DataFrame,
    topic: WritableTopic,
    rejection_store: Store | None = None,
    unread: DataFrame | None = None,
) -> int:
    """Publish every element of each JSON array file, and report all other files as rejected."""
    parsed = materialize(parse_replay_files(files))
    invalid_files = parsed.filter(col("elements").isNull()).select(
        "file_id", "file_name"
    )
    report_rejected_files(
        invalid_files.withColumn("status", lit("not_a_json_array")),
        rejection_store,
        unread=unread,
    )
    return publish(build_replay_messages(parsed), topic)


def feed_pages(pages: DataFrame, topic: WritableTopic) -> int:
    """Publish every review found on the pages, keyed by product."""
    return publish(build_page_review_messages(page_reviews(pages)), topic)


def publish_review_rows(reviews: DataFrame, topic: WritableTopic) -> int:
    """Publish every row of a review table."""
    return publish(review_messages(reviews), topic)
