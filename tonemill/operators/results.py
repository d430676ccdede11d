"""Reconcile the keyed result table against the source topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tonemill.functions.hashing import content_digest, record_id
from tonemill.operators.messages import (
    RECORD_KEY,
    deduplicate_records,
    filter_valid_reviews,
)


def reconcile(
    records_df: DataFrame, results_df: DataFrame, topic_name: str
) -> DataFrame:
    """Return a ``status`` for every ID on either side: ``match``, ``differs``, ``missing`` or ``store_only``.

    Rows are compared by a digest of the product ID and review text to avoid shuffling the text.
    """
    digest = content_digest("asin", "review_text")
    source_df = deduplicate_records(
        filter_valid_reviews(records_df), digest.alias("sent")
    ).withColumn("id", record_id(topic_name))
    target_df = results_df.select("id", digest.alias("stored"))
    status = (
        when(col("stored").isNull(), "missing")
        .when(col("sent").isNull(), "store_only")
        .when(col("sent") == col("stored"), "match")
        .otherwise("differs")
    )
    return source_df.join(target_df, "id", "full").select(
        "id", *RECORD_KEY, status.alias("status")
    )
