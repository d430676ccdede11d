"""Tests for how much data jobs shuffle, collect to the driver and send to Python workers per batch."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, rpad, udf

from tests.samples import (
    make_folder_topic,
    make_df,
    make_labelled_df,
    once,
    get_executed_plan,
    make_record,
    make_records_df,
    make_review_rows,
    rows,
)
from tonemill.functions.text import Analyzer
from tonemill.learning.storage import load_model
from tonemill.learning.training import Recipe, train_model
from tonemill.operators.pages import page_reviews, with_product_id
from tonemill.operators.vocabulary import Vocabulary
from tonemill.session import BATCH_BYTES_SETTING, listing_settings
from tonemill.sources.review_files import read_line_stream
from tonemill.sources.stores import Collection
from tonemill.streaming.learning import RATED_SCHEMA, retrain_continuously
from tonemill.streaming.runner import start_stream


@pytest.fixture
def default_batches(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.fixture
def collected(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each table subsequently collected with ``toArrow``."""
    sizes = []
    original_to_arrow = type(spark.range(0)).toArrow

    def to_arrow_spy(self):
        sizes.append((table := original_to_arrow(self)).nbytes)
        return table

    monkeypatch.setattr(type(spark.range(0)), "toArrow", to_arrow_spy)
    return sizes


def _with_read_counter(reviews_df):
    read_counter = reviews_df.sparkSession.sparkContext.accumulator(0)

    def count_read(text):
        read_counter.add(1)
        return text

    return (
        reviews_df.withColumn("review_text", udf(count_read)("review_text")),
        read_counter,
    )


def _max_batch_megabytes(spark) -> int:
    """Return the size in MB of the largest Arrow batch sent to Python for 24 rows of 1 MB each."""
    large_rows_df = spark.range(0, 24, numPartitions=1).select(
        rpad(col("id").cast("string"), 2**20, "x")
    )
    sizes_df = large_rows_df.mapInArrow(
        lambda batches: (pa.record_batch({"size": [len(batch)]}) for batch in batches),
        "size long",
    )
    return max(rows(sizes_df))[0]


def test_maps_unkeyed_vectors_to_terms_without_shuffle_when_broadcast(
    spark, either_size
):
    terms_df = make_df(
        spark,
        [("zebra", 1.0), ("éclair", 2.0), ("apple", 3.0)],
        "term string, idf double",
    )
    data = [([0, 1, 2], [0.1, 0.2, 0.3])] * 2 + [([], [])]
    vectors_df = make_df(spark, data, "indices array<bigint>, weights array<double>")
    decoded_df = Vocabulary.of(terms_df, Analyzer()).spell(vectors_df)
    assert ("Exchange" in get_executed_plan(decoded_df)) == (either_size == "joined")
    assert (
        rows(decoded_df)
        == [([], [])] + [(["apple", "zebra", "éclair"], [0.3, 0.1, 0.2])] * 2
    )


def test_retraining_reads_each_corpus_text_once(spark, tmp_path):
    corpus_df, read_counter = _with_read_counter(
        make_labelled_df(
            spark, make_review_rows([("The BAD one!", 1.0), ("good", 5.0), (None, 5.0)])
        )
    )
    topic = make_folder_topic(spark, tmp_path)
    rated_collection = Collection(spark, f"{tmp_path}/rated", RATED_SCHEMA)
    topic.restore(make_records_df(spark, make_record(0, "The worst.", overall=1)))
    analyzer = Analyzer(("the",))
    config = Recipe(rebalance=False, max_iterations=1)
    model_path = f"{tmp_path}/model"
    retrain_continuously(
        topic, corpus_df, rated_collection, model_path, analyzer, once(tmp_path), config
    )
    vocabulary = load_model(spark, model_path).vocabulary
    assert rows(vocabulary.table, "term") == [("bad",), ("good",), ("one",), ("worst",)]
    assert vocabulary.analyzer == analyzer
    assert read_counter.value == 3


def test_training_limits_arrow_batch_size(spark, default_batches):
    corpus_df = make_labelled_df(spark, make_review_rows([("bad", 1.0), ("good", 5.0)]))
    train_model(
        corpus_df,
        {"Negative": 1, "Positive": 1},
        Analyzer(),
        Recipe(rebalance=False, max_iterations=1),
    )
    assert _max_batch_megabytes(spark) <= 5


@pytest.mark.parametrize("parse", [page_reviews, with_product_id])
def test_page_parsing_limits_arrow_batch_size(spark, default_batches, parse):
    parse(make_df(spark, [("<html>",)], "html string")).collect()
    assert _max_batch_megabytes(spark) <= 5


def test_training_reads_each_text_once(spark):
    corpus_df, read_counter = _with_read_counter(
        make_labelled_df(spark, make_review_rows([("bad", 1.0), ("good", 5.0)]))
    )
    train_model(
        corpus_df, {"Negative": 1, "Positive": 1}, Analyzer(), Recipe(max_iterations=1)
    )
    assert read_counter.value == 2


def test_file_stream_listing_uses_one_task_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    batch_counts = []
    for index in range(num_files := 4 * num_cores + 40):
        (subdir := tmp_path / "inbox" / str(index)).mkdir(parents=True)
        (subdir / "lines.jsonl").write_text("{}\n")
    for key in listing_settings(spark):
        spark.conf.unset(key)
    lines_df = read_line_stream(spark, f"{tmp_path}/inbox")
    query = start_stream(
        lines_df,
        lambda batch_df, _: batch_counts.append(batch_df.count()),
        once(tmp_path),
    )
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    assert sum(batch_counts) == num_files
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        <= 2 * num_cores
    )
