"""Streaming ingestion of JSON Lines files into the labelled training table."""

from pyspark.sql import DataFrame

from tonemill.jobs.loading import load_reviews
from tonemill.learning.training import with_sentiment
from tonemill.sources.review_files import number_lines
from tonemill.sources.stores import Store
from tonemill.streaming.runner import StreamSettings, run_stream

TRAINING_SCHEMA = "file_name string, asin string, review_text string, overall double, sentiment string"


def ingest_training_reviews(
    lines: DataFrame,
    table: Store,
    settings: StreamSettings,
    rejections: Store | None = None,
) -> None:
    """Append labelled reviews from the valid files in a stream of lines, and report the rejected files."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        reviews = load_reviews(number_lines(batch_df), rejections, tag)
        table.write(with_sentiment(reviews).drop("line_id", "line_no"), tag)

    run_stream(lines, process_batch, settings)
