from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    make_folder_topic,
    once,
    make_record,
    make_records_df,
    rows,
    make_keyword_model,
)
from tonemill.learning.storage import save_model
from tonemill.plans.serving import FailOnceStore, stream_score
from tonemill.sources.stores import Collection, result_table
from tonemill.streaming import scorer
from tonemill.streaming.scorer import documents, run_scorer


@pytest.fixture
def results(spark, tmp_path):
    return Collection(spark, f"{tmp_path}/results", scorer.TRACED_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path):
    """Return a topic with two batches, including one duplicate and one deliberately malformed record."""
    topic = make_folder_topic(spark, tmp_path, batch_limit=1)
    topic.restore(
        make_records_df(
            spark,
            make_record(0, "bad " * 30),
            make_record(1, b"\xff"),
            make_record(2, "okay"),
        ).coalesce(1)
    )
    topic.restore(
        make_records_df(spark, make_record(2, "okay"), make_record(9, " ")).coalesce(1)
    )
    return topic


EXPECTED = [(0, "Negative"), (2, "Neutral"), (2, "Neutral"), (9, "Positive")]


def test_each_batch_is_routed_to_all_sinks(
    spark, tmp_path, topic, results, capsys, either_size
):
    table = result_table(spark, f"{tmp_path}/table")
    quarantine_store = Collection(
        spark, f"{tmp_path}/quarantine", scorer.QUARANTINE_SCHEMA
    )
    console_sink = documents(scorer.ConsoleWriter())
    sinks = [
        documents(results, traced=True),
        console_sink,
        scorer.build_result_sink(table),
        scorer.quarantine(quarantine_store),
    ]
    run_scorer(topic, make_keyword_model(spark), sinks, once(tmp_path))
    assert rows(results.read(), "msg_offset", "prediction") == EXPECTED
    assert rows(table.read(), "prediction") == [
        ("Negative",),
        ("Neutral",),
        ("Positive",),
    ]
    assert rows(quarantine_store.read(), "msg_offset", "reason", "msg_value") == [
        (1, "malformed", b"\xff")
    ]
    stdout = capsys.readouterr().out
    processing_times = {
        time for (time,) in rows(results.read().selectExpr("string(processingTime)"))
    }
    assert len(processing_times) == 2 and all(
        time in stdout for time in processing_times
    )
    assert "bad " * 30 in stdout


@pytest.mark.parametrize(("limit", "count"), [(None, 1500), (7, 7)])
def test_console_output_matches_stored_rows_for_large_batch(
    spark, tmp_path, results, capsys, limit, count
):
    topic = make_folder_topic(spark, tmp_path)
    topic.restore(
        make_records_df(
            spark, *(make_record(offset, f"bad|\n{offset}") for offset in range(1500))
        ).repartition(4)
    )
    sinks = [documents(results, traced=True), documents(scorer.ConsoleWriter(limit))]
    run_scorer(topic, make_keyword_model(spark), sinks, once(tmp_path))
    stored_rows = rows(
        results.read().selectExpr("msg_offset", "string(processingTime)")
    )
    _, header, *lines = capsys.readouterr().out.splitlines()
    assert (
        header == "|asin|reviewText|prediction|processingTime|"
        and len(lines) == len(set(lines)) == count
    )
    assert set(lines) <= {
        f"|A|bad\\|\\n{offset}|Negative|{time}|" for offset, time in stored_rows
    }


def test_stream_score_writes_console_output_only_from_executors(
    spark, tmp_path, tiny_tables, capsys, monkeypatch
):
    monkeypatch.setattr(
        "tonemill.plans.rehearsal.new_workspace", lambda _: str(tmp_path)
    )
    scored_df = stream_score(spark, tiny_tables)
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.split("\n")) == 0
    )
    escapes = str.maketrans({"\\": "\\\\", "|": "\\|", "\n": "\\n", "\r": "\\r"})
    scored_rows = rows(
        scored_df.selectExpr(
            "asin", "reviewText", "prediction", "string(processingTime)"
        )
    )
    expected = [
        f"|{'|'.join(cell.translate(escapes) for cell in row)}|".encode()
        for row in scored_rows
    ]
    actual = [
        line
        for part_file in tmp_path.glob("console/batch=*/part-*")
        for line in part_file.read_bytes().splitlines()
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_text_file_writer_writes_one_line_per_row_and_is_idempotent(spark, tmp_path):
    batch_df = spark.createDataFrame(
        [("a\\|b\r\n", None), ("é" * 30_000, 1)] * 2, "text string, number int"
    )
    for _ in range(2):
        scorer.TextFileWriter(f"{tmp_path}/console").write(batch_df, "first")
    expected = [(r"|a\\\|b\r\n|NULL|",), (f"|{'é' * 30_000}|1|",)] * 2
    assert rows(spark.read.text(f"{tmp_path}/console"), "value") == sorted(expected)


def test_restart_after_failure_does_not_duplicate_batch(
    spark, tmp_path, topic, results
):
    run_scorer(
        topic,
        make_keyword_model(spark),
        [documents(FailOnceStore(results), traced=True)],
        once(tmp_path, restarts=1),
    )
    assert rows(results.read(), "msg_offset", "prediction") == EXPECTED


def test_job_fails_when_restarts_are_exhausted(spark, tmp_path, topic, results):
    fail_twice_sink = documents(FailOnceStore(FailOnceStore(results)), traced=True)
    with pytest.raises(StreamingQueryException):
        run_scorer(
            topic,
            make_keyword_model(spark),
            [fail_twice_sink],
            once(tmp_path, restarts=1),
        )
    assert rows(results.read(), "msg_offset", "prediction") == EXPECTED[:2]
    assert spark.streams.active == []


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(
    spark, tmp_path, topic, results
):
    for checkpoint in ("one", "one", "two"):
        run_scorer(
            topic,
            make_keyword_model(spark),
            [documents(results, traced=True)],
            once(tmp_path, checkpoint),
        )
    assert rows(results.read(), "msg_offset", "prediction") == sorted(EXPECTED * 2)


def test_only_first_run_starts_from_latest_offset(spark, tmp_path, results):
    topic = make_folder_topic(spark, tmp_path, from_latest=True)
    for offset in (0, 10, 20):
        topic.restore(make_records_df(spark, make_record(offset, "good")))
        run_scorer(
            topic,
            make_keyword_model(spark),
            [documents(results, traced=True)],
            once(tmp_path),
        )
    assert rows(results.read(), "msg_offset") == [(10,), (20,)]


def test_updated_model_is_reloaded_between_batches(spark, tmp_path, results):
    topic = make_folder_topic(spark, tmp_path)
    model_path = f"{tmp_path}/model"
    save_model(make_keyword_model(spark), model_path)
    topic.restore(make_records_df(spark, make_record(0, "good")))
    run_config = replace(once(tmp_path), interval="100 milliseconds")
    query = scorer.start_scorer(
        topic,
        scorer.ModelReloader(spark, model_path),
        [documents(results, traced=True)],
        run_config,
    )
    try:
        query.processAllAvailable()
        save_model(make_keyword_model(spark, bad="good", good="bad"), model_path)
        topic.restore(make_records_df(spark, make_record(1, "good")))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(results.read(), "model_name", "prediction") == [
        ("v0", "Positive"),
        ("v1", "Negative"),
    ]
