"""Models that compute scores and labels from the ``review_text`` column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, lit, posexplode, when, zip_with

from tonemill.functions.decisions import argmax_label, softmax, majority_vote_label
from tonemill.functions.labels import LABELS, UNSCORED, probability_column
from tonemill.functions.text import has_text
from tonemill.operators.projection import with_computed
from tonemill.operators.vocabulary import BroadcastVocabulary, Vocabulary, with_tokens


class Classifier(Protocol):
    """The model interface required by the scorer."""

    name: str
    scores_in_place: bool

    def classify(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""


@dataclass(frozen=True)
class LinearScorer:
    """A vocabulary with one coefficient per term and output, and one intercept per output."""

    vocabulary: Vocabulary
    intercepts: Sequence[float]

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` array column. For text with no vocabulary terms, the scores equal the intercepts."""
        projected = self.vocabulary.project(df, len(self.intercepts))
        intercepts = array(*map(lit, self.intercepts))
        scores = zip_with(
            "products",
            intercepts,
            lambda dot_product, intercept: dot_product + intercept,
        )
        return with_computed(projected, "scores", scores).drop("products")

    def outputs(self, start: int, count: int) -> "LinearScorer":
        """Return a scorer for ``count`` consecutive outputs, beginning at index ``start``."""
        return LinearScorer(
            self.vocabulary.slice_coefficients(start, count),
            self.intercepts[start : start + count],
        )

    def coefficients(self) -> DataFrame:
        """Return coefficients as (``output``, ``term``, ``weight``) rows. Intercepts have an empty ``term``."""
        intercepts = self.vocabulary.spark.range(1).select(
            lit("").alias("term"),
            array(*map(lit, self.intercepts)).alias("coefficients"),
        )
        terms = self.vocabulary.table.select("term", "coefficients").unionByName(
            intercepts
        )
        exploded = terms.select(
            "term", posexplode("coefficients").alias("output", "weight")
        )
        return exploded.select("output", "term", "weight")


@dataclass(frozen=True)
class SentimentModel:
    """The serving model: a text analyzer, TF-IDF features and a logistic classifier with one output per label."""

    scorer: LinearScorer
    labels: Sequence[str] = LABELS
    name: str = "unsaved"

    @property
    def vocabulary(self) -> Vocabulary:
        return self.scorer.vocabulary

    @property
    def scores_in_place(self) -> bool:
        """Whether scoring is a plain projection, which can be part of a streaming query's plan."""
        return isinstance(self.vocabulary, BroadcastVocabulary)

    def classify(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a predicted label to every row. Null or empty text is classified using only the intercepts."""
        return (
            self.scorer.with_scores(df)
            .withColumn(output_col, argmax_label(self.labels, col("scores")))
            .drop("scores")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, its ``confidence`` and each label's probability.

        Rows with null or empty text get an empty prediction and null confidence and probabilities.
        """
        scores = col("scores")
        is_scorable = has_text("review_text")
        probabilities = dict(zip(self.labels, softmax(scores, len(self.labels))))
        columns = {
            "prediction": when(
                is_scorable, argmax_label(self.labels, scores)
            ).otherwise(UNSCORED),
            "confidence": when(is_scorable, greatest(*probabilities.values())),
        }
        for label in LABELS:
            columns[probability_column(label)] = when(
                is_scorable, probabilities.get(label, lit(0.0))
            )
        return self.scorer.with_scores(df).withColumns(columns).drop("scores")


@dataclass(frozen=True)
class PairwiseSvm:
    """A one-vs-one linear SVM whose scorer has one output per pair of sorted labels."""

    scorer: LinearScorer
    labels: Sequence[str]

    def classify(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the label chosen by majority vote of the pairwise classifiers."""
        return (
            self.scorer.with_scores(df)
            .withColumn(output_col, majority_vote_label(self.labels, col("scores")))
            .drop("scores")
        )


def classify_with_models(
    df: DataFrame, models: Mapping[str, SentimentModel | PairwiseSvm]
) -> DataFrame:
    """Add one prediction column per model, named by its key, in a single pass over the text."""
    predictions = df
    for output_col, model in models.items():
        predictions = model.classify(
            with_tokens(predictions, model.scorer.vocabulary.analyzer), output_col
        )
    return predictions.select(*df.columns, *models)
