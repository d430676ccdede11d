"""Product-level reports on scored reviews (``asin``, ``prediction``, ``processing_time``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, unix_date

from tonemill.functions.columns import utc_date
from tonemill.functions.labels import LABELS, NEGATIVE, label_counts
from tonemill.functions.text import coerce_text, has_text
from tonemill.operators.ordering import top_n

DAYS_PER_WEEK = 7


def summarize_sentiment(results_df: DataFrame) -> DataFrame:
    """Return label counts, net sentiment (-1 to 1) and the latest scoring time for each product."""
    counts_df = results_df.groupBy(coerce_text("asin").alias("asin")).agg(
        *label_counts(),
        count("*").alias("rows"),
        F.max("processing_time").alias("last_scored"),
    )
    scored_count = col("negative") + col("neutral") + col("positive")
    return counts_df.select(
        "asin",
        "negative",
        "neutral",
        "positive",
        (col("rows") - scored_count).alias("unscored"),
        try_divide(col("positive") - col("negative"), scored_count).alias(
            "net_sentiment"
        ),
        "last_scored",
    )


def _count_negative_results(results_df: DataFrame, *group_by: Column) -> DataFrame:
    valid_df = results_df.filter(has_text("asin") & col("prediction").isin(*LABELS))
    negative_count = count_if(col("prediction") == NEGATIVE)
    return valid_df.groupBy("asin", *group_by).agg(
        count("*").alias("result_count"), negative_count.alias("negative")
    )


def compute_daily_trend(results_df: DataFrame) -> DataFrame:
    """Return result counts per product and UTC day, with the negative share over a trailing 7-day window.

    The window runs over daily aggregates, so even a high-volume product contributes only one row per day.
    """
    timestamped_df = results_df.filter(col("processing_time").isNotNull())
    daily_df = _count_negative_results(
        timestamped_df, utc_date("processing_time").alias("utc_date")
    )
    week_window = (
        Window.partitionBy("asin").orderBy("day").rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    week_count = F.sum("result_count").over(week_window)
    return daily_df.withColumn("day", unix_date("utc_date")).select(
        *daily_df.columns,
        week_count.alias("week_count"),
        (F.sum("negative").over(week_window) / week_count).alias("week_negative_share"),
    )


def rank_most_negative_products(
    results_df: DataFrame, n: int = 100, min_results: int = 5
) -> DataFrame:
    """Return the top ``n`` products by negative share, breaking ties by higher result count, then lower ``asin``."""
    products_df = _count_negative_results(results_df).filter(
        col("result_count") >= min_results
    )
    shares_df = products_df.withColumn(
        "negative_share", col("negative") / col("result_count")
    )
    return top_n(
        shares_df,
        [-col("negative_share"), -col("result_count"), col("asin")],
        n,
        "product_rank",
    )
