"""Batch queries over the topic records captured in the ``review_messages`` table."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.learning.inspection import count_label_transitions
from tonemill.learning.storage import (
    CANDIDATE,
    LIVE,
    load_catalog_model,
    read_catalog_terms,
)
from tonemill.operators.messages import RECORD_KEY, decode, filter_valid_reviews
from tonemill.operators.offsets import find_offset_gaps
from tonemill.operators.term_reports import (
    compute_daily_drift,
    find_frequent_unknown_terms,
)
from tonemill.plans import sql_parts as sql
from tonemill.sources.tables import Tables


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record as the scorer does and report its validation status."""
    records = Tables(spark, data_dir).spread("review_messages")
    return decode(records).select(*RECORD_KEY, "asin", "review_text", "status")


DECODED_MESSAGES_SQL = f"SELECT partition_no, msg_offset, asin, review_text, status FROM {sql.DECODED_MESSAGES}"


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets, which a scorer that tolerates data loss skips silently."""
    return find_offset_gaps(Tables(spark, data_dir).read("review_messages"))


OFFSET_GAPS_SQL = """
SELECT partition_no, lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing
FROM review_messages QUALIFY missing > 0"""


def model_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label transitions from the live model to the candidate model on captured traffic."""
    tables = Tables(spark, data_dir)
    messages = filter_valid_reviews(tables.spread("review_messages"))
    return count_label_transitions(
        messages,
        load_catalog_model(tables, LIVE),
        load_catalog_model(tables, CANDIDATE),
    )


LABEL_CHANGES_SQL = f"""
WITH pairs AS (
    SELECT live.asin, live.prediction AS live_prediction, candidate.prediction AS candidate_prediction
    FROM {sql.with_predictions(sql.DISTINCT_MESSAGES)} AS live
    JOIN {sql.with_predictions(sql.DISTINCT_MESSAGES, "candidate")} AS candidate USING (partition_no, msg_offset)
), grid AS (
    SELECT *, unnest(['Negative', 'Neutral', 'Positive']) AS candidate_prediction
    FROM {sql.LABEL_LIST} known(live_prediction))
SELECT live_prediction, candidate_prediction, count(asin) AS message_count, count(DISTINCT asin) AS product_count
FROM grid LEFT JOIN pairs USING (live_prediction, candidate_prediction) GROUP BY ALL"""


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's daily out-of-vocabulary rate, which indicates when it needs retraining."""
    tables = Tables(spark, data_dir)
    return compute_daily_drift(
        filter_valid_reviews(tables.spread("review_messages")),
        load_catalog_model(tables).vocabulary,
    )


DAILY_DRIFT_SQL = f"""
WITH counted AS (
    SELECT partition_no, msg_offset, count(*) AS terms, count(idf) AS known
    FROM {sql.terms(sql.DISTINCT_MESSAGES)} LEFT JOIN {sql.model_terms("live")} USING (term) GROUP BY ALL)
SELECT {sql.utc_date("sent_at")} AS utc_date, count(*) AS message_count,
       coalesce(sum(terms), 0)::BIGINT AS term_count, coalesce(sum(terms - known), 0)::BIGINT AS unknown_count,
       unknown_count / nullif(term_count, 0) AS unknown_share,
       count(*) FILTER (coalesce(known, 0) = 0) AS blind_messages
FROM {sql.DISTINCT_MESSAGES} LEFT JOIN counted USING (partition_no, msg_offset) GROUP BY 1"""


def approx_frequent_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent message terms missing from the live model's vocabulary, with approximate counts."""
    tables = Tables(spark, data_dir)
    messages = filter_valid_reviews(tables.spread("review_messages"))
    return find_frequent_unknown_terms(
        messages, read_catalog_terms(tables, LIVE), tables.analyzer()
    )
