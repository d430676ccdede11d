"""Each list of records below is one micro-batch, and the stream is restarted between batches."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.samples import (
    START,
    make_folder_topic,
    once,
    make_record,
    make_records_df,
    rows,
    make_keyword_model,
)
from tonemill.functions.text import Analyzer
from tonemill.plans import monitoring
from tonemill.plans.serving import FailOnceStore
from tonemill.sources.stores import Collection
from tonemill.streaming.learning import frequency_table, update_frequencies
from tonemill.streaming.monitors import (
    HOURLY_SCHEMA,
    MONITORS,
    run_finalized_hourly_counts,
    run_monitor,
)


def _collect_batch_states(
    spark, base_dir, monitor_name: str, *batches: list[tuple]
) -> list[list[tuple]]:
    topic = make_folder_topic(spark, base_dir)
    model = make_keyword_model(spark)
    states = []
    for batch in batches:
        topic.restore(make_records_df(spark, *batch))
        run_monitor(
            MONITORS[monitor_name], topic, model, f"{base_dir}/table", once(base_dir)
        )
        states.append(rows(MONITORS[monitor_name].read(spark, f"{base_dir}/table")))
    return states


def _at(hours: float):
    return START + timedelta(hours=hours)


def test_records_are_deduplicated_regardless_of_lateness(spark, tmp_path, either_size):
    first = [
        make_record(-1, "bad", hours=9),
        make_record(4095, "bad"),
        make_record(4095, "bad"),
        make_record(4096, "good", "B"),
    ]
    second = [
        make_record(-1, "bad", hours=9),
        make_record(-1, "okay", partition=1),
        make_record(2**40, "bad"),
        make_record(5, None),
    ]
    assert _collect_batch_states(spark, tmp_path, "products", first, second) == [
        [("A", 2, 0, 0, _at(9)), ("B", 0, 0, 1, START)],
        [("A", 3, 1, 0, _at(9)), ("B", 0, 0, 1, START)],
    ]


def test_late_record_updates_its_event_time_window(spark, tmp_path):
    first = [make_record(0, "bad", hours=0.99), make_record(1, "good", hours=100)]
    late = [make_record(2, None)]
    assert _collect_batch_states(spark, tmp_path, "hours", first, late)[-1] == [
        (START, 2, 1, 1, 0, 0),
        (_at(100), 1, 0, 0, 0, 1),
    ]


def test_alerts_are_raised_cleared_and_raised_again(spark, tmp_path):
    negative_batch = [make_record(offset, "bad") for offset in range(3)]
    positive_batch = [make_record(offset, "good", hours=6) for offset in range(3, 7)]
    raised, partly_cleared, raised_again = _collect_batch_states(
        spark,
        tmp_path,
        "alerts",
        negative_batch,
        positive_batch,
        [make_record(7, "bad", hours=18)],
    )
    assert raised == [("A", _at(start), 3, 3) for start in (-18, -12, -6, 0)]
    assert partly_cleared == [("A", _at(-18), 3, 3)]
    assert raised_again == [("A", _at(-18), 3, 3), ("A", START, 8, 4)]


def test_only_numeric_ratings_are_compared(spark, tmp_path):
    batch = [
        make_record(offset, "bad", overall=rating)
        for offset, rating in enumerate([1, 4.5, "1", None, True])
    ]
    assert _collect_batch_states(
        spark, tmp_path, "confusion", [*batch, make_record(9, "bad")]
    ) == [
        [
            (START.date(), "Negative", "Negative", 1),
            (START.date(), "Positive", "Negative", 1),
        ]
    ]


def test_finalized_window_is_written_once_and_never_updated(spark, tmp_path):
    topic = make_folder_topic(spark, tmp_path)
    hourly_store = Collection(spark, f"{tmp_path}/hours", HOURLY_SCHEMA)
    duplicate = make_record(1, "good", hours=1.2)
    batches = [
        ([make_record(0, "bad"), duplicate], []),
        (
            [
                make_record(2, "okay", hours=0.5),
                duplicate,
                make_record(3, None, hours=2.5),
            ],
            [(START, 2, 0, 1, 1, 0)],
        ),
        (
            [make_record(4, "bad", hours=0.1), make_record(5, "good", hours=3.1)],
            [(_at(1), 1, 0, 0, 0, 1)],
        ),
    ]
    expected = []
    for batch, newly_finalized in batches:
        topic.restore(make_records_df(spark, *batch))
        run_finalized_hourly_counts(
            topic, make_keyword_model(spark), hourly_store, once(tmp_path)
        )
        expected += newly_finalized
        assert rows(hourly_store.read()) == expected


def test_backlog_drops_same_late_records_regardless_of_model_size(
    spark, tmp_path, either_size
):
    topic = make_folder_topic(spark, tmp_path, batch_limit=1)
    hourly_store = Collection(spark, f"{tmp_path}/hours", HOURLY_SCHEMA)
    for offset, sent_hour in enumerate([0, 2.5, 2.6, 0.5]):
        topic.restore(
            make_records_df(
                spark, make_record(offset, "bad", hours=sent_hour)
            ).coalesce(1)
        )
    run_finalized_hourly_counts(
        topic, make_keyword_model(spark), hourly_store, once(tmp_path)
    )
    assert rows(hourly_store.read()) == [(START, 1, 0, 1, 0, 0)]


@pytest.mark.parametrize("batch_limit", [1, 9])
def test_arrival_time_determines_lateness_regardless_of_batch_size(
    spark, tmp_path, batch_limit
):
    topic = make_folder_topic(spark, tmp_path, batch_limit=batch_limit)
    future_dated = (999, 0.25)
    at_threshold = (0.5, 1.5)
    too_late = (0.49, 1.5)
    for offset, (sent_hour, arrival_hour) in enumerate(
        [future_dated, (1.5, 1.5), too_late, at_threshold, (2.1, 2.1)]
    ):
        batch_df = make_records_df(
            spark, make_record(offset, "bad", hours=sent_hour)
        ).withColumn("arrived_at", lit(_at(arrival_hour)))
        topic.restore(batch_df.coalesce(1))
    hourly_store = Collection(spark, f"{tmp_path}/hours", HOURLY_SCHEMA)
    run_finalized_hourly_counts(
        topic, make_keyword_model(spark), hourly_store, once(tmp_path)
    )
    assert rows(hourly_store.read()) == [(START, 2, 0, 2, 0, 0)]


def test_finalized_hourly_counts_match_per_record_lateness_reference(
    spark, small_tables
):
    messages = brute_force.read_table(small_tables, "review_messages")
    max_event_times = {}
    on_time_hours = []
    late_count = 0
    for partition, _, sent_at in sorted(
        {(row["partition_no"], row["msg_offset"], row["sent_at"]) for row in messages}
    ):
        max_event_times[partition] = max(
            max_event_times.get(partition, sent_at), sent_at
        )
        if max_event_times[partition] - sent_at > timedelta(hours=1):
            late_count += 1
        else:
            on_time_hours.append(sent_at.replace(minute=0, second=0, microsecond=0))
    expected = Counter(
        hour
        for hour in on_time_hours
        if max(max_event_times.values()) - hour > timedelta(hours=2)
    )
    actual_df = monitoring.stream_closed_hourly_counts(spark, small_tables, batches=5)
    assert (
        late_count > 0 and dict(rows(actual_df, "hour_start", "received")) == expected
    )


def test_frequencies_count_each_record_once_despite_duplicates_and_failure(
    spark, tmp_path
):
    topic = make_folder_topic(spark, tmp_path)
    frequencies = frequency_table(spark, f"{tmp_path}/frequencies")
    duplicate = make_record(0, "the lamp, the LAMP")
    for batch in (
        [duplicate, make_record(1, "?")],
        [duplicate, make_record(2, "lamp oil")],
    ):
        topic.restore(make_records_df(spark, *batch))
        update_frequencies(
            topic,
            FailOnceStore(frequencies),
            Analyzer(("the",)),
            once(tmp_path, restarts=1),
        )
    assert rows(frequencies.read()) == [("", 3), ("lamp", 2), ("oil", 1)]
