"""Query tests on synthetic tables small enough to verify by hand."""

import math

import pytest

from tests.samples import make_df, make_record, make_records_df, rows
from tonemill.plans import evaluation, feeds, serving, text
from tonemill.sources.tables import SCHEMAS

# IDF over five reviews: "bad" and "lamp" each appear in two, "good" in one.
COMMON = math.log(6 / 3) + 1
RARE = math.log(6 / 2) + 1
TABLES = {
    "reviews": [
        (1, "A", "Bad, BAD lamp", 1.0),
        (2, "A", "the  bad", 2.0),
        (3, "B", "good lamp", 5.0),
        (4, "B", "42!", 1.0),
        (5, None, None, 1.0),
    ],
    "stop_words": [("the",)],
    "sentiment_models": [("live", 0.0, 0.1, 0.0), ("candidate", 0.0, 0.0, 0.1)],
    "model_terms": [
        ("live", "bad", 2.0, 5.0, 0.0, -5.0),
        ("live", "lamp", 3.0, 1.0, 0.0, 0.5),
        ("candidate", "lamp", 1.0, 0.0, 9.0, 0.0),
    ],
    "replay_files": [
        (1, "mixed", '[{"asin":"A","reviewText":"x"}, {"asin":"A"}, null]'),
        (2, "none", "[]"),
        (3, "cut", '[{"asin":"A"'),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    for name, values in TABLES.items():
        make_df(spark, values, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    records = [
        make_record(0, "bad", hours=95.9),
        make_record(1, "bad", hours=96),
        make_record(2, None),
        make_record(3, "lamp", hours=97),
    ]
    make_records_df(spark, *records).write.parquet(
        f"{data_dir}/review_messages.parquet"
    )
    return str(data_dir)


def _approx_rows(*expected: tuple) -> list:
    return [pytest.approx(row) for row in expected]


def test_cleaning_impact(spark, tables):
    assert rows(text.cleaning_impact(spark, tables)) == [
        (1, "lowercase", 1, 0, 0),
        (2, "strip_punctuation", 2, 0, 2),
        (3, "strip_digits", 1, 1, 2),
        (4, "collapse_whitespace", 1, 0, 1),
    ]


def test_vocabulary(spark, tables):
    expected = _approx_rows(
        ("bad", 0, 2, COMMON), ("good", 1, 1, RARE), ("lamp", 2, 2, COMMON)
    )
    assert rows(text.vocabulary_idf(spark, tables)) == expected


def test_complaint_terms(spark, tables):
    expected = _approx_rows(
        ("A", 1, "bad", 2, 2 / math.sqrt(5) + 1), ("A", 2, "lamp", 1, 1 / math.sqrt(5))
    )
    assert rows(text.product_complaint_terms(spark, tables)) == expected


def test_influential_terms(spark, tables):
    # The first review's vector is (2 * 2, 3) / 5, and the next two have one known term each.
    expected = _approx_rows(
        ("Negative", 1, "bad", 2, 9.0),
        ("Negative", 2, "lamp", 2, 1.6),
        ("Positive", 1, "lamp", 2, 0.8),
    )
    assert rows(evaluation.top_model_terms(spark, tables)) == expected


def test_explanations(spark, tables, either_size):
    expected = _approx_rows(
        (1, 1, "bad", 4.0), (1, 2, "lamp", 0.6), (2, 1, "bad", 5.0), (3, 1, "lamp", 1.0)
    )
    result_df = evaluation.explain_predictions(spark, tables)
    assert rows(result_df, "review_id", "term_rank", "term", "contribution") == expected


def test_replay_file_validation(spark, tables):
    expected = [
        (1, "mixed", True, 3, 1),
        (2, "none", True, 0, 0),
        (3, "cut", False, 0, 0),
    ]
    assert rows(feeds.validate_replay_files(spark, tables)) == expected


def test_model_switch(spark, tables):
    assert rows(
        serving.stream_model_switch(spark, tables),
        "msg_offset",
        "model_name",
        "prediction",
    ) == [
        (0, "live", "Negative"),
        (1, "candidate", "Positive"),
        (3, "candidate", "Neutral"),
    ]
