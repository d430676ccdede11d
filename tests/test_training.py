"""Tests for the training jobs, evaluated by their accuracy on held-out reviews."""

import math
from collections import Counter
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.brute_force import LABELS, macro_f1
from tests.samples import (
    make_folder_topic,
    make_labelled_df,
    once,
    make_record,
    make_records_df,
    make_review_rows,
    rows,
    make_keyword_model,
)
from tonemill.functions.text import Analyzer
from tonemill.jobs.modelling import train_and_promote_if_better, train_and_save
from tonemill.learning.calibration import PLATT_FOLDS, train_calibrated_svm
from tonemill.learning.storage import load_model, get_rated_message_count, save_model
from tonemill.learning.training import Recipe, cross_validate
from tonemill.operators.splitting import stratified_split
from tonemill.plans import serving
from tonemill.sources.stores import Collection
from tonemill.streaming import learning


@pytest.fixture(scope="module")
def sizes(small_tables) -> Counter:
    return Counter(
        brute_force.label(row["overall"])
        for row in brute_force.read_table(small_tables, "reviews")
    )


def _stream_f1(predictions, data_dir: str) -> float:
    messages = brute_force.read_valid_messages(data_dir)
    assert sorted((row.partition_no, row.msg_offset) for row in predictions) == sorted(
        messages
    )
    pairs = [
        (messages[row.partition_no, row.msg_offset].get("overall"), row.prediction)
        for row in predictions
    ]
    rated_pairs = [
        (rating, prediction)
        for rating, prediction in pairs
        if brute_force.get_json_type(rating) == "number"
    ]
    return macro_f1(
        (brute_force.label(rating), prediction) for rating, prediction in rated_pairs
    )


@pytest.mark.parametrize(
    ("served_words", "current"), [({}, "v0"), ({"bad": "good", "good": "bad"}, "v1")]
)
def test_promotes_model_only_if_strictly_better(spark, tmp_path, served_words, current):
    reviews = make_labelled_df(
        spark, make_review_rows([("bad", 1.0), ("okay", 3.0), ("good", 5.0)] * 10)
    )
    live_model = make_keyword_model(spark, **served_words)
    save_model(live_model, str(tmp_path))
    result = train_and_promote_if_better(
        reviews, live_model, str(tmp_path), Analyzer(), Recipe(rebalance=False)
    )
    assert (result.promoted, load_model(spark, str(tmp_path)).name) == (
        current == "v1",
        current,
    )


def test_vocabulary_excludes_test_and_dropped_rows(spark, tmp_path):
    ratings = [1.0, 5.0] * 10 + [None]
    reviews = make_labelled_df(
        spark,
        make_review_rows(
            (f"word{chr(97 + index)}", rating) for index, rating in enumerate(ratings)
        ),
    )
    scored_df = train_and_save(
        reviews, str(tmp_path), Analyzer(), Recipe(keep_unrated=False)
    )
    assert scored_df.count() == 20
    terms_df = load_model(spark, str(tmp_path)).vocabulary.table
    assert rows(terms_df, "term") == rows(
        scored_df.filter("split = 'train'"), "review_text"
    )


def test_calibration_with_two_classes_and_fewer_rows_than_folds(spark):
    samples = [
        ("bad", 1.0),
        ("bad lamp", 1.0),
        (None, 1.0),
        *[(f"good {word}", 5.0) for word in ("lamp", "oil", "") * 3],
    ]
    split = stratified_split(
        make_labelled_df(spark, make_review_rows(samples)), folds=PLATT_FOLDS
    )
    predictions = train_calibrated_svm(split, Analyzer()).predict(split.rows).collect()
    assert len(predictions) == len(samples)
    assert all(
        row.p_neutral == 0 and row.p_negative + row.p_positive == pytest.approx(1)
        for row in predictions
    )
    assert all(
        row.p_positive > 0.5 for row in predictions if row.sentiment == "Positive"
    )


def test_cross_validation_breaks_ties_by_smallest_c(spark):
    reviews = make_labelled_df(
        spark, make_review_rows([("bad", 1.0), ("good", float("nan"))] * 4)
    )
    result_df = cross_validate(reviews, Analyzer(), strengths=(10, 1), folds=2)
    assert rows(result_df) == [
        (c, fold, 4, 1.0, 1.0, c == 1) for c in (1, 10) for fold in (0, 1)
    ]


def test_newly_trained_model_scores_topic(spark, small_tables):
    assert (
        _stream_f1(serving.train_and_serve(spark, small_tables).collect(), small_tables)
        >= 0.6
    )


def test_running_scorer_reloads_each_retrained_model(spark, tiny_tables):
    predictions = sorted(
        serving.stream_continuous_retraining(spark, tiny_tables).collect()
    )
    assert _stream_f1(predictions, tiny_tables) >= 0.5
    assert {row.model_name for row in predictions} == {"v0", "v1", "v2"}
    versions = [(row.partition_no, row.model_name) for row in predictions]
    assert versions == sorted(versions)


def test_retraining_accumulates_small_batches_and_recovers_from_crash_before_save(
    spark, tmp_path, monkeypatch
):
    topic = make_folder_topic(spark, tmp_path)
    rated_store = Collection(spark, f"{tmp_path}/rated", learning.RATED_SCHEMA)
    corpus = make_labelled_df(
        spark, make_review_rows([("bad", 1.0), ("good", 5.0)] * 20)
    )
    model_path = f"{tmp_path}/model"
    mock_train = MagicMock(
        side_effect=[
            make_keyword_model(spark),
            RuntimeError("Made-up crash"),
            make_keyword_model(spark),
        ]
    )
    monkeypatch.setattr(learning, "train_model", mock_train)

    def run_retraining(min_growth: float) -> int:
        learning.retrain_continuously(
            topic,
            corpus,
            rated_store,
            model_path,
            Analyzer(),
            once(tmp_path),
            min_growth=min_growth,
        )
        return get_rated_message_count(spark, model_path)

    for offset, expected_count in enumerate([0, 2]):
        topic.restore(make_records_df(spark, make_record(offset, "bad", overall=1)))
        assert run_retraining(min_growth=0.04) == expected_count
    topic.restore(make_records_df(spark, make_record(2, "good", overall=5)))
    with pytest.raises(StreamingQueryException):
        run_retraining(min_growth=0)
    assert run_retraining(min_growth=0) == 3
    assert mock_train.call_args.args[0].count() == 43
