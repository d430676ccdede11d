"""Compare each query that can be expressed in SQL with its reference SQL, run in DuckDB."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tonemill.plans import feeds, files, monitoring, results, serving, text
from tonemill.plans.rehearsal import StreamHarness
from tonemill.sources.topics import CapturedTopic


@pytest.fixture(scope="module")
def running(request, spark, small_tables):
    """Run the selected queries concurrently to save time, and return their futures keyed by query."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn=query: query_fn(spark, small_tables).toArrow()
            )
            for query in selected_queries
        }


@pytest.mark.parametrize(
    ("query", "statement", "batches"),
    [
        pytest.param(serving.stream_score, serving.UNTIMED_RESULTS_SQL, 3, id="topic"),
        pytest.param(
            feeds.replay_to_results,
            feeds.UNTIMED_REPLAY_RESULTS_SQL,
            1,
            id="replay files",
        ),
    ],
)
def test_collection_matches_sql_and_has_one_timestamp_per_batch(
    spark, small_tables, query, statement, batches
):
    actual = query(spark, small_tables).toArrow()
    assert_same_rows(
        actual.drop_columns("processingTime"), run_sql(statement, small_tables)
    )
    assert actual["processingTime"].null_count == 0
    assert len(actual["processingTime"].unique()) == batches


def test_upsert_matches_sql_and_preserves_timestamps_of_untouched_rows(
    spark, small_tables
):
    actual = serving.upsert_keyed_results(spark, small_tables).toArrow()
    assert_same_rows(
        actual.drop_columns("processing_time"),
        run_sql(serving.UNTIMED_KEYED_RESULTS_SQL, small_tables),
    )
    original_timestamps = {
        row["id"]: row["processing_time"]
        for row in run_sql("FROM stored_results", small_tables).to_pylist()
    }
    for row in actual.to_pylist():
        assert (row["processing_time"] == original_timestamps.get(row["id"])) == (
            row["origin"] == "kept"
        )


def test_multi_file_capture_is_streamed_in_place(spark, small_tables, tmp_path):
    for name in ("stop_words", "sentiment_models", "model_terms"):
        shutil.copy(f"{small_tables}/{name}.parquet", tmp_path)
    capture_df = spark.read.parquet(f"{small_tables}/review_messages.parquet")
    capture_df.repartition(3 * spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/review_messages.parquet"
    )
    assert isinstance(
        StreamHarness(spark, str(tmp_path)).replay_capture(), CapturedTopic
    )
    actual_df = monitoring.stream_product_counts(spark, str(tmp_path))
    assert_matches_sql(actual_df, monitoring.PRODUCT_COUNTS_SQL, small_tables)
