import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.samples import get_executed_plan, rows
from tonemill.errors import TrainingDataError
from tonemill.operators import splitting
from tonemill.operators.splitting import (
    stratified_folds,
    stratified_split,
    training_quotas,
)


def _make_reviews_df(spark, num_rows: int = 1003):
    label = (
        when(col("id") < 2, "Neutral")
        .when(col("id") % 5 == 0, "Negative")
        .otherwise("Positive")
    )
    return spark.range(num_rows).select(
        (col("id") * 3 - 50).alias("review_id"), label.alias("sentiment")
    )


@settings(max_examples=300)
@given(
    st.dictionaries(
        st.sampled_from(brute_force.LABELS), st.integers(2, 10**13), min_size=1
    )
)
def test_quotas_sum_to_train_size_and_preserve_class_proportions(sizes):
    total = sum(sizes.values())
    quotas = training_quotas(sizes)
    train_size = total - (total + 4) // 5
    assert sum(quotas.values()) == train_size
    assert all(
        quotas[label] - size * train_size // total in (0, 1)
        for label, size in sizes.items()
    )


def test_remainder_ties_are_broken_alphabetically():
    assert training_quotas({"Positive": 2, "Neutral": 2, "Negative": 2}) == {
        "Negative": 2,
        "Neutral": 1,
        "Positive": 1,
    }


def test_single_row_class_cannot_be_split():
    with pytest.raises(TrainingDataError, match="Neutral"):
        training_quotas({"Positive": 9, "Neutral": 1})


def test_split_depends_only_on_seed_and_avoids_shuffle(spark):
    split_df = stratified_split(_make_reviews_df(spark)).rows
    assert "Exchange" not in get_executed_plan(split_df)
    assert rows(split_df) == rows(
        stratified_split(_make_reviews_df(spark).repartition(5)).rows
    )
    assert rows(split_df) != rows(
        stratified_split(_make_reviews_df(spark), seed=1).rows
    )


def test_more_passes_of_coarser_histograms_produce_same_split(spark, monkeypatch):
    expected = rows(stratified_split(_make_reviews_df(spark)).rows)
    monkeypatch.setattr(splitting, "_BITS_PER_PASS", 2)
    assert rows(stratified_split(_make_reviews_df(spark)).rows) == expected


def test_training_rows_are_assigned_to_folds(spark):
    split = stratified_split(_make_reviews_df(spark), folds=5)
    assert rows(split.rows.drop("fold")) == rows(
        stratified_split(_make_reviews_df(spark)).rows
    )
    fold_counts = Counter(
        fold for (fold,) in rows(split.rows.filter("sentiment = 'Negative'"), "fold")
    )
    assert fold_counts == {0: 32, 1: 32, 2: 32, 3: 32, 4: 32, None: 40}


def test_remainder_rows_are_assigned_to_first_folds(spark):
    reviews_df = _make_reviews_df(spark)
    counts_df = reviews_df.groupBy(
        "sentiment", stratified_folds(reviews_df, 3).number
    ).count()
    assert [count for _, _, count in rows(counts_df)] == [
        67,
        67,
        66,
        1,
        1,
        267,
        267,
        267,
    ]


def test_empty_input_returns_empty_split(spark):
    assert rows(stratified_split(_make_reviews_df(spark, 0)).rows) == []
