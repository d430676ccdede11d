"""Helpers for building small test inputs. All products, people and texts are fictional."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.functions.text import Analyzer
from tonemill.learning.model import LinearScorer, SentimentModel
from tonemill.learning.training import with_sentiment
from tonemill.operators.page_markup import BODY_CLASSES
from tonemill.operators.vocabulary import Vocabulary
from tonemill.sources.topics import FolderTopic, Subscription
from tonemill.streaming.runner import StreamSettings

START = datetime(2024, 3, 4, tzinfo=UTC)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_review_rows(texts_and_ratings) -> list[dict]:
    return [
        {"review_id": 7 * index - 20, "review_text": text, "overall": rating}
        for index, (text, rating) in enumerate(texts_and_ratings)
    ]


def make_labelled_df(spark: SparkSession, reviews: list[dict]) -> DataFrame:
    return with_sentiment(
        make_df(spark, reviews, "review_id bigint, review_text string, overall double")
    )


def make_df(spark: SparkSession, data: list, schema: str) -> DataFrame:
    """Create a DataFrame from one Arrow table, which is much faster than sending Python objects to the JVM."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def make_keyword_model(
    spark: SparkSession, bad: str = "bad", neutral: str = "okay", good: str = "good"
) -> SentimentModel:
    """Build a model with one keyword per label that predicts Positive when no keyword matches."""
    terms = [
        (bad, 1.0, [4.0, 0.0, 0.0]),
        (neutral, 2.0, [0.0, 4.0, 0.0]),
        (good, 3.0, [0.0, 0.0, 4.0]),
    ]
    vocabulary = Vocabulary.of(
        make_df(spark, terms, "term string, idf double, coefficients array<double>"),
        Analyzer(),
    )
    return SentimentModel(LinearScorer(vocabulary, [0.0, 0.0, 0.5]), name="words")


def make_record(
    offset: int,
    text: str | bytes | None,
    asin: str = "A",
    hours: float = 0,
    partition: int = 0,
    **extra_fields,
) -> tuple:
    """Build a topic record. If ``text`` is bytes or None, it is used as the raw payload."""
    payload = (
        json.dumps({"asin": asin, "reviewText": text, **extra_fields}).encode()
        if isinstance(text, str)
        else text
    )
    return partition, offset, START + timedelta(hours=hours), None, payload


def make_records_df(spark: SparkSession, *records: tuple) -> DataFrame:
    schema = "partition_no bigint, msg_offset bigint, sent_at timestamp, msg_key binary, msg_value binary"
    return make_df(spark, list(records), schema)


def make_folder_topic(
    spark: SparkSession, base_dir, **subscription_options
) -> FolderTopic:
    return FolderTopic(
        spark,
        f"{base_dir}/topic",
        subscription=Subscription(**{"from_latest": False} | subscription_options),
    )


def once(base_dir, name: str = "checkpoint", restarts: int = 0) -> StreamSettings:
    return StreamSettings(
        f"{base_dir}/{name}", None, restarts, {"spark.sql.shuffle.partitions": "2"}
    )


def make_review_html(text: str = "Fine.", reviewer_name: str | None = "Sam") -> str:
    profile = (
        f'<span class="a-profile-name">{reviewer_name}</span>' if reviewer_name else ""
    )
    return f'<li class="review aok-relative">{profile}<div class="{BODY_CLASSES}"><span>{text}</span></div></li>'


def make_page_html(asin: str, *review_blocks: str) -> str:
    return (
        f'<input id="ASIN" name="ASIN" value="{asin}"><ul>{"".join(review_blocks)}</ul>'
    )
