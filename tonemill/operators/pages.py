"""Extract product IDs and reviews from a table of stored pages (``page_id``, ``fetched_at``, ``html``).

Pages are parsed in small Arrow batches by the tasks that read them, so the HTML is never shuffled.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    posexplode,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from tonemill.functions.columns import utc_date
from tonemill.operators.ordering import top_n_per_group
from tonemill.operators.page_markup import find_product_id, find_reviews
from tonemill.operators.projection import with_computed
from tonemill.session import use_small_batches

REVIEW_COLUMNS = ("customer_name", "review_date", "review_title", "review_text")

_REVIEW_TYPE = pa.struct([(name, pa.string()) for name in REVIEW_COLUMNS])
_PAGE_TYPE = pa.struct(
    [
        ("asin", pa.string()),
        ("block_count", pa.int32()),
        ("reviews", pa.list_(_REVIEW_TYPE)),
    ]
)


def _extract_product_ids(pages: pa.Array) -> pa.Array:
    return pa.array([find_product_id(html.as_py()) for html in pages], pa.string())


def _extract_page_contents(pages: pa.Array) -> pa.Array:
    return pa.array([find_reviews(html.as_py()) for html in pages], _PAGE_TYPE)


def with_product_id(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``asin``, which is empty if the page has no product ID."""
    use_small_batches(pages.sparkSession)
    return with_computed(
        pages, "asin", arrow_udf(_extract_product_ids, "string")("html")
    ).drop("html")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``asin``, ``block_count`` and the ``reviews`` array."""
    use_small_batches(pages.sparkSession)
    parsed_df = with_computed(
        pages,
        "_page",
        arrow_udf(_extract_page_contents, from_arrow_type(_PAGE_TYPE))("html"),
    )
    return parsed_df.select("*", "_page.*").drop("html", "_page")


def page_reviews(pages: DataFrame) -> DataFrame:
    """Return one row per extracted review, with its position on the page in ``review_no``."""
    reviews_df = parse_pages(pages).select(
        "*", posexplode("reviews").alias("review_no", "_review")
    )
    return reviews_df.select("*", "_review.*").drop("block_count", "reviews", "_review")


def get_latest_review_texts(pages: DataFrame) -> DataFrame:
    """Return ``asin``, ``page_id``, ``fetched_at`` and the review ``texts`` from each product's latest fetch.

    Ties on ``fetched_at`` are broken by the highest ``page_id``, which is the page stored last.
    """
    parsed_df = parse_pages(pages).where(col("asin") != "")
    texts_df = parsed_df.select(
        "asin", "page_id", "fetched_at", col("reviews.review_text").alias("texts")
    )
    return top_n_per_group(
        texts_df, ["asin"], [desc("fetched_at"), desc("page_id")], 1, "_age"
    ).drop("_age")


def summarize_extraction_health(pages: DataFrame) -> DataFrame:
    """Return extraction metrics per UTC day, including pages without a product ID or reviews, and skipped blocks."""
    extracted_count = size("reviews")
    skipped_count = col("block_count") - extracted_count
    return (
        parse_pages(pages)
        .groupBy(utc_date("fetched_at").alias("utc_date"))
        .agg(
            count("*").alias("page_count"),
            count_if(col("asin") == "").alias("without_id"),
            count_if(col("block_count") == 0).alias("without_blocks"),
            count_if(skipped_count > 0).alias("stopped_early"),
            F.sum(extracted_count).alias("review_count"),
            F.sum(skipped_count).alias("lost_blocks"),
        )
    )
