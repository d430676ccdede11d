"""Queries over the stored product pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, posexplode_outer

from tonemill.functions.labels import UNSCORED, label_counts
from tonemill.learning.storage import load_catalog_model
from tonemill.operators.pages import (
    REVIEW_COLUMNS,
    summarize_extraction_health,
    get_latest_review_texts,
    page_reviews,
    with_product_id,
)
from tonemill.sources.tables import Tables


def extract_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product ID from each page, or an empty string if it has none."""
    return with_product_id(Tables(spark, data_dir).spread("product_pages")).select(
        "page_id", "asin"
    )


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's author, date, title and text, stopping at a page's first malformed block."""
    reviews = page_reviews(Tables(spark, data_dir).spread("product_pages"))
    return reviews.select("page_id", "review_no", "asin", *REVIEW_COLUMNS)


def page_extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages with incomplete extraction per day, to detect blocked requests and layout changes."""
    return summarize_extraction_health(Tables(spark, data_dir).spread("product_pages"))


def latest_page_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live model's predicted labels for the reviews on each product's latest page."""
    tables = Tables(spark, data_dir)
    page_columns = ["asin", "page_id", "fetched_at"]
    latest_pages = get_latest_review_texts(tables.spread("product_pages"))
    reviews = latest_pages.select(
        *page_columns, posexplode_outer("texts").alias("review_no", "review_text")
    )
    unscored_count = count_if(
        col("review_no").isNotNull() & (col("prediction") == UNSCORED)
    )
    return (
        load_catalog_model(tables)
        .predict(reviews)
        .groupBy(*page_columns)
        .agg(*label_counts(), unscored_count.alias("unscored"))
    )
