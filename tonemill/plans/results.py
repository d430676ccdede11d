"""Reports on the stored results, and maintenance jobs that run on a copy of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tonemill.jobs.rescoring import backfill, backfill_missing_predictions
from tonemill.learning.storage import CANDIDATE, load_catalog_model
from tonemill.operators.products import (
    compute_daily_trend,
    rank_most_negative_products,
    summarize_sentiment,
)
from tonemill.operators.results import reconcile
from tonemill.plans import sql_parts as sql
from tonemill.plans.rehearsal import StreamHarness
from tonemill.sources.csv_export import export_csv, read_export
from tonemill.sources.stores import (
    RESULT_COLUMNS,
    RESULT_SCHEMA,
    current_write_timestamp,
)
from tonemill.sources.tables import Tables
from tonemill.sources.topics import TOPIC_NAME

_LABELLED_RESULTS = "stored_results WHERE asin <> '' AND prediction IN ('Negative', 'Neutral', 'Positive')"


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stored prediction counts and net sentiment per product."""
    return summarize_sentiment(Tables(spark, data_dir).read("stored_results"))


PRODUCT_SUMMARY_SQL = f"""
SELECT coalesce(asin, '') AS asin, {sql.LABEL_COUNTS}, count(*) - negative - neutral - positive AS unscored,
       (positive - negative) / nullif(negative + neutral + positive, 0) AS net_sentiment,
       max(processing_time) AS last_scored
FROM stored_results GROUP BY 1"""


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily negative count and rolling 7-day negative share."""
    return compute_daily_trend(Tables(spark, data_dir).read("stored_results"))


DAILY_TREND_SQL = f"""
WITH days AS (
    SELECT asin, {sql.utc_date("processing_time")} AS utc_date, count(*) AS result_count,
           count(*) FILTER (prediction = 'Negative') AS negative
    FROM {_LABELLED_RESULTS} AND processing_time IS NOT NULL GROUP BY ALL)
SELECT *, (sum(result_count) OVER trailing_week)::BIGINT AS week_count,
       sum(negative) OVER trailing_week / week_count AS week_negative_share
FROM days WINDOW trailing_week AS (PARTITION BY asin ORDER BY utc_date RANGE INTERVAL 6 DAYS PRECEDING)"""


def most_negative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products by negative share, among those with at least five results."""
    return rank_most_negative_products(Tables(spark, data_dir).read("stored_results"))


MOST_NEGATIVE_SQL = f"""
SELECT (row_number() OVER (ORDER BY negative_share DESC, result_count DESC, asin))::INT AS product_rank, *
FROM (SELECT asin, count(*) AS result_count, count(*) FILTER (prediction = 'Negative') AS negative,
             negative / result_count AS negative_share
      FROM {_LABELLED_RESULTS} GROUP BY asin HAVING result_count >= 5)
QUALIFY product_rank <= 100"""


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the result table to CSV and read it back."""
    harness = StreamHarness(spark, data_dir)
    export_csv(
        harness.tables.spread("stored_results").select(*RESULT_COLUMNS),
        harness.path("export"),
    )
    return read_export(spark, harness.path("export"), RESULT_SCHEMA)


STORED_RESULTS_SQL = (
    "SELECT id, asin, review_text, prediction, processing_time FROM stored_results"
)


def repair_blank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions left blank by failed batches using the live model, and return the result table."""
    harness = StreamHarness(spark, data_dir)
    table = harness.copy_of_results()
    start_time = current_write_timestamp()
    backfill_missing_predictions(table, load_catalog_model(harness.tables))
    return table.read_with_times().select(
        *RESULT_COLUMNS, (col("last_write") > start_time).alias("repaired")
    )


REPAIRED_RESULTS_SQL = f"""
SELECT id, asin, review_text, CASE WHEN repaired THEN prediction ELSE held END AS prediction, processing_time, repaired
FROM (SELECT *, coalesce(held, '') = '' AND coalesce(review_text, '') <> '' AS repaired
      FROM {sql.with_predictions("(SELECT * RENAME (prediction AS held) FROM stored_results)")})"""


def backfill_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the whole result table with the candidate model and return the old and new predictions."""
    harness = StreamHarness(spark, data_dir)
    table = harness.copy_of_results()
    changes = backfill(table, load_catalog_model(harness.tables, CANDIDATE))
    results = (
        table.read()
        .join(changes.withColumn("changed", lit(True)), "id", "left")
        .fillna({"changed": False})
    )
    old_prediction = when(col("changed"), col("old_prediction")).otherwise(
        col("prediction")
    )
    return results.select(
        "id", old_prediction.alias("old_prediction"), "prediction", "changed"
    )


BACKFILLED_RESULTS_SQL = f"""
SELECT *, prediction IS DISTINCT FROM old_prediction AS changed
FROM (SELECT id, old_prediction, CASE WHEN review_text <> '' THEN prediction ELSE '' END AS prediction
      FROM {sql.with_predictions("(SELECT * RENAME (prediction AS old_prediction) FROM stored_results)", "candidate")})"""


def reconcile_topic_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid topic record reached the result table unchanged."""
    tables = Tables(spark, data_dir)
    return reconcile(
        tables.spread("review_messages"), tables.read("stored_results"), TOPIC_NAME
    )


RECONCILIATION_SQL = f"""
SELECT id, partition_no, msg_offset,
       CASE WHEN held.id IS NULL THEN 'missing' WHEN sent.id IS NULL THEN 'store_only'
            WHEN sent.asin = held.asin AND sent.review_text = held.review_text THEN 'match' ELSE 'differs' END AS status
FROM (SELECT *, {sql.RECORD_ID} AS id FROM {sql.DISTINCT_MESSAGES}) sent FULL JOIN stored_results held USING (id)"""
