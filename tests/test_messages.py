import json
import random
from datetime import timedelta

from tests import brute_force
from tests.samples import START, make_df, make_record, make_records_df, rows
from tonemill.functions.hashing import record_id
from tonemill.operators.messages import decode, review_messages
from tonemill.operators.offsets import find_offset_gaps, with_arrival_period
from tonemill.operators.results import reconcile
from tonemill.plans import feeds

# Synthetic payloads, some of them deliberately invalid.
PAYLOADS = [
    (b'{"asin":"A","reviewText":"ok","overall":5}', "A", "ok", "valid"),
    (b'{"asin":"A","reviewText":" "}', "A", " ", "valid"),
    (
        b'{"asin":12,"reviewText":{"b": 1, "a": [true]}}',
        "12",
        '{"b":1,"a":[true]}',
        "valid",
    ),
    (
        b'{"asin":"A","reviewText":"caf\xe9"}',
        "A",
        "caf\N{REPLACEMENT CHARACTER}",
        "valid",
    ),
    (b'{"asin":"A"}', "A", "", "no_text"),
    (b'{"asin":"A","review_text":"ok"}', "A", "", "no_text"),
    (b'{"asin":null,"reviewText":"ok"}', "", "ok", "no_asin"),
    (b'{"ASIN":"A","reviewText":"ok"}', "", "ok", "no_asin"),
    (b"{}", "", "", "no_asin"),
    (b'[{"asin":"A","reviewText":"ok"}]', "", "", "malformed"),
    (b'{"asin":"A","reviewText":"ok"', "", "", "malformed"),
    (b'{"asin":"A","reviewText":"ok"} more', "", "", "malformed"),
    (b"null", "", "", "malformed"),
    (b" ", "", "", "malformed"),
    (b"", "", "", "empty"),
    (None, "", "", "empty"),
]


def test_decode_reports_validation_status(spark):
    records_df = make_records_df(
        spark,
        *[make_record(offset, payload[0]) for offset, payload in enumerate(PAYLOADS)]
    )
    actual = rows(decode(records_df), "msg_offset", "asin", "review_text", "status")
    assert [row[1:] for row in actual] == [payload[1:] for payload in PAYLOADS]


def test_review_messages_serialize_explicit_nulls(spark):
    data = [
        (1, None, "", float("nan")),
        (2, "A", 'a"\x00\n👍', float("-inf")),
        (3, "", None, 2.5),
    ]
    reviews_df = make_df(
        spark, data, "review_id bigint, asin string, review_text string, overall double"
    )
    assert [
        (key, json.loads(value))
        for key, value in rows(review_messages(reviews_df), "msg_key", "msg_value")
    ] == [
        (None, {"review_id": 1, "asin": None, "reviewText": "", "overall": None}),
        (
            None,
            {"review_id": 2, "asin": "A", "reviewText": 'a"\x00\n👍', "overall": None},
        ),
        (None, {"review_id": 3, "asin": "", "reviewText": None, "overall": 2.5}),
    ]


def test_published_reviews_round_trip(spark, small_tables):
    published_by_id = {
        row.review_id: row
        for row in feeds.publish_review_table(spark, small_tables).collect()
    }
    reviews = brute_force.read_table(small_tables, "reviews")
    assert len(published_by_id) == len(reviews)
    for review in reviews:
        row, rating = published_by_id[review["review_id"]], review["overall"]
        expected = (
            None,
            review["asin"],
            review["review_text"],
            rating if rating == rating else None,
        )
        assert (row.msg_key, row.asin, row.review_text, row.overall) == expected


def test_publishes_all_elements_of_json_array_files(spark, small_tables):
    files = brute_force.read_table(small_tables, "replay_files")
    arrays = {
        file["file_id"]: brute_force.parse_strict_json(file["file_text"])
        for file in files
    }
    actual = feeds.publish_replay_files(spark, small_tables).collect()
    expected_keys = [
        (file_id, index)
        for file_id, array in arrays.items()
        if isinstance(array, list)
        for index in range(len(array))
    ]
    assert sorted((row.file_id, row.element_no) for row in actual) == sorted(
        expected_keys
    )
    for row in actual:
        element = arrays[row.file_id][row.element_no]
        fields = element.items() if isinstance(element, dict) else ()
        string_fields = {
            name: value for name, value in fields if isinstance(value, str)
        }
        assert json.loads(row.msg_value) == element
        assert (row.msg_key, row.asin, row.review_text) == (
            None,
            string_fields.get("asin"),
            string_fields.get("reviewText"),
        )


def test_finds_offset_gaps_across_blocks_of_any_size(spark):
    rng = random.Random(5)
    boundaries = [-(2**41), 0, 2**16, 2**17, 2**40, 2**41, 2**62]
    offsets = {
        partition: [
            boundary + rng.randrange(-4, 4) for boundary in boundaries for _ in range(6)
        ]
        for partition in (0, 1)
    }
    offsets |= {
        2: [5, 6, 6, 7],
        3: [9],
        4: [*range(-130, 192), *range(256, 400), 2**63 - 1],
    }
    records_df = make_records_df(
        spark,
        *[
            make_record(offset, None, partition=partition)
            for partition, values in offsets.items()
            for offset in values
        ]
    )
    expected = [
        (partition, low + 1, high - 1, high - low - 1)
        for partition, values in offsets.items()
        for low, high in zip(sorted(values), sorted(values)[1:])
        if high - low > 1
    ]
    assert rows(find_offset_gaps(records_df)) == expected


def test_late_record_is_assigned_to_arrival_period(spark):
    records = [
        make_record(offset, "x", hours=hour) for offset, hour in enumerate([0, 5, 1, 9])
    ]
    records_df = make_records_df(spark, *records, make_record(9, "x", partition=1))
    periods_df = with_arrival_period(
        records_df, [START + timedelta(hours=5), START + timedelta(hours=8)]
    )
    assert rows(periods_df, "msg_offset", "period") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
        (9, 0),
    ]


def test_reconcile_reports_each_mismatch_type(spark):
    records_df = make_records_df(
        spark,
        make_record(0, "a"),
        make_record(0, "a"),
        make_record(1, "b"),
        make_record(2, "c"),
        make_record(3, None),
    )
    ids_by_offset = dict(records_df.select("msg_offset", record_id("topic")).collect())
    results = [
        (ids_by_offset[0], "A", "a"),
        (ids_by_offset[1], "A", None),
        (ids_by_offset[3], "A", "d"),
    ]
    stored_df = make_df(spark, results, "id string, asin string, review_text string")
    actual = rows(reconcile(records_df, stored_df, "topic"), "msg_offset", "status")
    assert actual == [
        (None, "store_only"),
        (0, "match"),
        (1, "differs"),
        (2, "missing"),
    ]
