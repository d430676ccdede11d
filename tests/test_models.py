import math

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import greatest

from tests.samples import (
    make_df,
    make_labelled_df,
    make_review_rows,
    rows,
    make_keyword_model,
)
from tonemill.errors import ModelNotFoundError, TonemillError
from tonemill.learning.inspection import explain
from tonemill.learning.model import LinearScorer, SentimentModel
from tonemill.learning.storage import load_catalog_model, load_model, save_model
from tonemill.operators.python_model import (
    KeywordModel,
    summarize_failed_batches,
    score_with_python,
)
from tonemill.plans import evaluation
from tonemill.sources.tables import SCHEMAS, Tables


def _make_reviews_df(spark, *texts):
    return make_labelled_df(spark, make_review_rows((text, 5.0) for text in texts))


def _collect_predictions(scored_df) -> list[str]:
    return [label for _, label in rows(scored_df, "review_id", "prediction")]


def test_predictions_and_probabilities(spark, either_size):
    model = make_keyword_model(spark)
    reviews_df = _make_reviews_df(
        spark, "BAD bad, okay, okay!", "bad", "bad", " ", "", None
    )
    assert _collect_predictions(model.classify(reviews_df)) == [
        "Neutral",
        "Negative",
        "Negative",
        "Positive",
        "Positive",
        "Positive",
    ]
    actual = rows(
        model.predict(reviews_df),
        "review_id",
        "prediction",
        "confidence",
        "p_negative",
        "p_neutral",
        "p_positive",
    )
    exp_scores = [math.exp(score) for score in (4 / 5**0.5, 8 / 5**0.5, 0.5)]
    assert actual[0][2:] == pytest.approx(
        [value / sum(exp_scores) for value in (exp_scores[1], *exp_scores)]
    )
    assert actual[3][1] == "Positive"
    assert actual[4][1:] == actual[5][1:] == ("", None, None, None, None)


def test_ties_resolve_to_first_label_and_large_scores_do_not_overflow(spark):
    model = SentimentModel(
        LinearScorer(make_keyword_model(spark).vocabulary, [0.0, 900.0, 900.0])
    )
    assert rows(
        model.predict(_make_reviews_df(spark, "unknown")), "prediction", "p_neutral"
    ) == [("Neutral", 0.5)]


def test_explain_returns_only_terms_with_positive_contribution(spark, either_size):
    actual = rows(
        explain(
            _make_reviews_df(spark, "bad okay", "unknown", None),
            make_keyword_model(spark),
        )
    )
    assert actual == [(-20, 1, "Neutral", "okay", pytest.approx(8 / 5**0.5))]


def test_save_and_load_preserves_predictions(spark, tmp_path, either_size):
    model = make_keyword_model(spark)
    reviews_df = _make_reviews_df(spark, "bad okay good", "okay", None)
    save_model(model, str(tmp_path))
    assert rows(load_model(spark, str(tmp_path)).predict(reviews_df)) == rows(
        model.predict(reviews_df)
    )


def test_load_model_defaults_to_latest_complete_version(spark, tmp_path):
    first_version = save_model(make_keyword_model(spark), str(tmp_path))
    save_model(make_keyword_model(spark, bad="good", good="bad"), str(tmp_path))
    (tmp_path / "_staging-unfinished").mkdir()
    latest_model = load_model(spark, str(tmp_path))
    first_model = load_model(spark, str(tmp_path), first_version)
    assert (
        latest_model.name,
        _collect_predictions(latest_model.classify(_make_reviews_df(spark, "good"))),
    ) == ("v1", ["Negative"])
    assert (
        first_model.name,
        _collect_predictions(first_model.classify(_make_reviews_df(spark, "good"))),
    ) == ("v0", ["Positive"])


def test_missing_model_raises_error(spark, tmp_path, tiny_tables):
    with pytest.raises(ModelNotFoundError):
        load_model(spark, f"{tmp_path}/absent")
    with pytest.raises(ModelNotFoundError):
        load_catalog_model(Tables(spark, tiny_tables), "absent")


def test_catalog_model_ignores_stop_words_and_phrases(spark, tmp_path):
    tables = {
        "stop_words": [("the",)],
        "sentiment_models": [("live", 0.0, 1.0, 0.0)],
        "model_terms": [
            ("live", term, 1.0, 9.0, 0.0, 0.0)
            for term in ("the", "two words", "", "bad")
        ],
    }
    for name, data in tables.items():
        make_df(spark, data, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    model = load_catalog_model(Tables(spark, str(tmp_path)))
    assert _collect_predictions(
        model.classify(_make_reviews_df(spark, "the two words", "the bad"))
    ) == ["Neutral", "Negative"]


def test_python_model_error_is_isolated_to_its_batch(spark):
    reviews_df = _make_reviews_df(
        spark, "Aw-ful", None, "awful", "far too long", " ", ""
    ).coalesce(1)
    scored_df = score_with_python(
        reviews_df, KeywordModel({"Negative": ["awful"]}, max_length=8), batch_rows=2
    )
    assert _collect_predictions(scored_df) == ["Negative", "", "", "", "Positive", ""]
    assert rows(summarize_failed_batches(scored_df)) == [
        (1, "ValueError: a text is longer than 8 characters", 2)
    ]


def test_python_model_error_fails_job_when_not_tolerant(spark):
    with pytest.raises(PythonException, match="longer than"):
        score_with_python(
            _make_reviews_df(spark, "text"),
            KeywordModel({}, max_length=1),
            tolerant=False,
        ).collect()


def test_large_python_model_is_loaded_on_executors(spark, beyond_broadcast):
    def load_large_model():
        return KeywordModel({"Neutral": ["x" * 2_000_000, "okay"]})

    with pytest.raises(TonemillError, match="function that loads it"):
        score_with_python(_make_reviews_df(spark, "okay"), load_large_model())
    assert _collect_predictions(
        score_with_python(_make_reviews_df(spark, "okay"), load_large_model)
    ) == ["Neutral"]


def test_batch_fails_if_and_only_if_it_contains_oversized_text(spark, small_tables):
    expected = dict(evaluation.score_python_model(spark, small_tables).collect())
    actual = evaluation.score_error_fallback(spark, small_tables).collect()
    invalid_batch_ids = {row.batch_id for row in actual if row.too_long}
    assert invalid_batch_ids and len(actual) == len(expected)
    for row in actual:
        assert row.failed == (row.batch_id in invalid_batch_ids)
        assert row.prediction == ("" if row.failed else expected[row.review_id])


def test_confidence_quantiles_are_within_rank_error_bound(spark, small_tables):
    scored_df = evaluation.predict_batch(spark, small_tables)
    confidences = rows(
        scored_df.select(
            "prediction", greatest("p_negative", "p_neutral", "p_positive")
        )
    )
    actual = evaluation.approx_confidence_quantiles(spark, small_tables).collect()
    assert len(actual) == 15
    for row in actual:
        values = [value for label, value in confidences if label == row.prediction]
        ranks = [
            rank for rank, value in enumerate(values, 1) if value == row.confidence
        ]
        assert row.review_count == len(values)
        assert (
            min(abs(rank - len(values) * row.percentile / 100) for rank in ranks)
            <= 0.005 * len(values) + 1
        )
