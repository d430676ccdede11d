"""Tests for the physical plan properties that determine job cost at scale."""

import re

from pyspark.sql.functions import col

from tests.samples import get_executed_plan
from tonemill.learning.inspection import find_rating_mismatches
from tonemill.learning.storage import load_catalog_model
from tonemill.operators.messages import is_valid
from tonemill.operators.pages import page_reviews
from tonemill.plans import results, traffic
from tonemill.sources.tables import Tables
from tonemill.streaming.scorer import label_records


def test_scoring_stays_in_jvm_and_parses_each_message_once(spark, tiny_tables):
    tables = Tables(spark, tiny_tables)
    labelled_df = label_records(
        tables.read("review_messages"), load_catalog_model(tables)
    )
    plan = get_executed_plan(
        labelled_df.where(is_valid() & (col("prediction") == "Negative"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert (plan.count("from_json("), plan.count("regexp_extract_all(")) == (1, 1)


def test_confidence_filter_does_not_recompute_scores(spark, tiny_tables):
    tables = Tables(spark, tiny_tables)
    assert (
        get_executed_plan(
            find_rating_mismatches(tables.read("reviews"), load_catalog_model(tables))
        ).count("regexp_extract_all(")
        == 1
    )


def test_pages_are_parsed_once_without_shuffle(spark, tiny_tables):
    plan = get_executed_plan(
        page_reviews(Tables(spark, tiny_tables).read("product_pages")).where(
            "asin != ''"
        )
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_reports_prune_text_columns(spark, tiny_tables):
    assert "msg_value" not in get_executed_plan(
        traffic.topic_offset_gaps(spark, tiny_tables)
    )
    plan = get_executed_plan(results.most_negative_products(spark, tiny_tables))
    assert (
        "review_text" not in plan
        and "TakeOrderedAndProject" in plan
        and "PushedFilters: [IsNotNull(asin)" in plan
    )


def test_table_with_enough_files_is_read_without_shuffle(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, 100_000, numPartitions=parallelism).toDF("review_id").write.parquet(
        f"{tmp_path}/reviews.parquet"
    )
    assert "Exchange" not in get_executed_plan(
        Tables(spark, str(tmp_path)).spread("reviews")
    )
