"""Model inspection: explain predictions and compare them with ratings or another model."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tonemill.functions.columns import array_sum, bind_once, collection_literal
from tonemill.functions.decisions import argmax_label
from tonemill.functions.labels import (
    LABELS,
    NEGATIVE,
    NEUTRAL_RATING,
    POSITIVE,
    is_rated,
)
from tonemill.learning.model import SentimentModel, classify_with_models
from tonemill.operators.messages import deduplicate_records
from tonemill.operators.projection import with_computed
from tonemill.operators.term_reports import top_terms


def _label_array(model: SentimentModel) -> Column:
    return array(*map(lit, model.labels))


def explain(reviews: DataFrame, model: SentimentModel, top_n: int = 3) -> DataFrame:
    """Return the terms that contribute most to the score of each review's predicted label."""
    features = model.vocabulary.with_cells(reviews.select("review_id", "review_text"))

    def get_contributions(output_index: Column | int) -> Column:
        return transform(
            "cells",
            lambda feature: feature["weight"] * feature["coefficients"][output_index],
        )

    def to_sortable_struct(contribution: Column, feature: Column) -> Column:
        # Round so that contributions differing only by floating-point error are treated as ties.
        return struct(
            -F.round(contribution, 9),
            feature["term"].alias("term"),
            contribution.alias("contribution"),
        )

    class_scores = [
        array_sum(get_contributions(i)) + intercept
        for i, intercept in enumerate(model.scorer.intercepts)
    ]
    predictions = with_computed(
        features,
        "prediction",
        bind_once(
            array(*class_scores), lambda scores: argmax_label(model.labels, scores)
        ),
    )
    terms = zip_with(
        get_contributions(array_position(_label_array(model), col("prediction")) - 1),
        "cells",
        to_sortable_struct,
    )
    top_contributors = F.slice(
        sort_array(F.filter(terms, lambda term: term["contribution"] > 0)), 1, top_n
    )
    return predictions.select(
        "review_id", "prediction", posexplode(top_contributors)
    ).select(
        "review_id",
        (col("pos") + 1).alias("term_rank"),
        "prediction",
        "col.term",
        "col.contribution",
    )


def get_top_terms(
    reviews: DataFrame, model: SentimentModel, top_n: int = 25
) -> DataFrame:
    """Return the terms that contribute most to each label's score across all reviews."""
    vectors = model.vocabulary.vectorize(reviews)
    term_stats = (
        vectors.select(
            inline(arrays_zip("indices", "weights")).alias("term_index", "weight")
        )
        .groupBy("term_index")
        .agg(count("*").alias("review_count"), F.sum("weight").alias("weight"))
    )
    terms = model.vocabulary.describe(term_stats, spread_by="term_index").select(
        "*", posexplode("coefficients")
    )
    influence = terms.withColumns(
        {
            "label": _label_array(model)[col("pos")],
            "influence": col("weight") * col("col"),
        }
    )
    top_contributors = top_terms(
        influence.filter(col("influence") > 0), "label", "influence", 6, top_n
    )
    return top_contributors.select(
        "label", "term_rank", "term", "review_count", "influence"
    )


def find_rating_mismatches(
    reviews: DataFrame, model: SentimentModel, min_confidence: float = 0.7
) -> DataFrame:
    """Return reviews where the model confidently predicts the opposite sentiment to the rating."""
    non_neutral_reviews = reviews.filter(
        is_rated("overall") & (col("overall") != NEUTRAL_RATING)
    )
    opposite_label = when(col("overall") < NEUTRAL_RATING, POSITIVE).otherwise(NEGATIVE)
    return model.predict(non_neutral_reviews).filter(
        (col("prediction") == opposite_label) & (col("confidence") >= min_confidence)
    )


def count_label_transitions(
    messages: DataFrame, live_model: SentimentModel, candidate_model: SentimentModel
) -> DataFrame:
    """Count valid messages and distinct products for each of the nine (live, candidate) label pairs."""
    prediction_cols = ["live_prediction", "candidate_prediction"]
    scored = classify_with_models(
        messages, dict(zip(prediction_cols, (live_model, candidate_model)))
    )
    counts = (
        deduplicate_records(scored, "asin", *prediction_cols)
        .groupBy(*prediction_cols)
        .agg(
            count("*").alias("message_count"),
            count_distinct("asin").alias("product_count"),
        )
    )
    pairs = [
        dict(zip(prediction_cols, pair)) for pair in itertools.product(LABELS, repeat=2)
    ]
    all_transitions = inline(
        collection_literal(
            pairs,
            f"array<struct<{prediction_cols[0]}:string,{prediction_cols[1]}:string>>",
        )
    )
    return (
        messages.sparkSession.range(1)
        .select(all_transitions)
        .join(counts, prediction_cols, "left")
        .fillna(0)
    )
