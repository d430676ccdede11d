"""Model training on labelled reviews (``review_id``, ``review_text``, ``sentiment``)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat_ws, desc, inline, lit, struct

from tonemill.functions.decisions import argmax_label
from tonemill.functions.hashing import DEFAULT_SEED
from tonemill.functions.labels import is_rated, rating_to_sentiment
from tonemill.functions.text import Analyzer, PretokenizedAnalyzer
from tonemill.learning.descent import MAX_ITERATIONS
from tonemill.learning.fitting import fit_linear
from tonemill.learning.model import LinearScorer, PairwiseSvm, SentimentModel
from tonemill.learning.objectives import Objective, Softmax, one_vs_one
from tonemill.operators.metrics import class_report, overall_scores
from tonemill.operators.oversampling import oversample
from tonemill.operators.splitting import ClassSizes, Split, stratified_folds
from tonemill.operators.vocabulary import Vocabulary
from tonemill.session import run_in_parallel, materialize

_TERMS_COLUMN = "_spaced_terms"


@dataclass(frozen=True)
class Recipe:
    """Training settings. ``c`` is the inverse regularization strength."""

    rebalance: bool = True
    exact_neighbors: bool = False
    keep_unrated: bool = True
    c: float = 1.0
    max_iterations: int = MAX_ITERATIONS
    seed: int = DEFAULT_SEED


WITHOUT_REBALANCING = Recipe(rebalance=False)


def with_sentiment(reviews: DataFrame, keep_unrated: bool = True) -> DataFrame:
    """Label reviews by rating. Unrated reviews are labelled Positive, or dropped if ``keep_unrated`` is false."""
    filtered = reviews if keep_unrated else reviews.filter(is_rated("overall"))
    return filtered.withColumn("sentiment", rating_to_sentiment("overall"))


def pretokenize_reviews(labelled_reviews: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Clean, tokenize and materialize reviews for reuse across fits with the same analyzer."""
    if _TERMS_COLUMN in labelled_reviews.columns:
        return labelled_reviews
    terms = concat_ws(" ", analyzer.terms("review_text")).alias(_TERMS_COLUMN)
    return materialize(labelled_reviews.select("review_id", "sentiment", terms))


def fit_classifiers(
    train_df: DataFrame,
    class_sizes: ClassSizes,
    analyzer: Analyzer,
    objectives: Sequence[Objective],
    config: Recipe,
    side_by_side: int = 1,
) -> LinearScorer:
    """Fit a vocabulary on ``train_df``, rebalance the classes if configured, and fit the objectives.

    Synthetic rows form group 1, which an objective may hold out.
    """
    train_df = pretokenize_reviews(train_df, analyzer).withColumnRenamed(
        _TERMS_COLUMN, "review_text"
    )
    vocabulary = Vocabulary.fit(train_df, PretokenizedAnalyzer())
    vectors = vocabulary.vectorize(train_df).drop("review_text", "counts")
    group = None
    if config.rebalance:
        vectors = oversample(
            materialize(vectors), class_sizes, config.exact_neighbors, config.seed
        )
        group = col("synthetic")
    raw_text_vocabulary = vocabulary.with_analyzer(analyzer)
    return fit_linear(
        vectors,
        raw_text_vocabulary,
        objectives,
        group,
        config.max_iterations,
        side_by_side,
    )


def train_model(
    train_df: DataFrame,
    class_sizes: ClassSizes,
    analyzer: Analyzer,
    config: Recipe = Recipe(),
) -> SentimentModel:
    """Train a logistic model that classifies raw text. Rebalancing applies only during training."""
    labels = tuple(sorted(class_sizes))
    return SentimentModel(
        fit_classifiers(
            train_df, class_sizes, analyzer, [Softmax(labels, config.c)], config
        ),
        labels,
    )


def _predict_per_classifier(
    scorer: LinearScorer,
    df: DataFrame,
    classifier_col: str,
    predictions: dict[str | float, Column],
) -> DataFrame:
    """Return ``sentiment`` and ``prediction`` per row and classifier, identified by ``classifier_col``."""
    prediction_structs = [
        struct(lit(key).alias(classifier_col), label.alias("prediction"))
        for key, label in predictions.items()
    ]
    return scorer.with_scores(df).select(
        "sentiment", inline(array(*prediction_structs))
    )


def _nth_logistic_prediction(labels: Sequence[str], index: int) -> Column:
    return argmax_label(labels, F.slice("scores", index * len(labels) + 1, len(labels)))


def compare_with_svm(
    split: Split, analyzer: Analyzer, config: Recipe = Recipe()
) -> tuple[SentimentModel, PairwiseSvm]:
    """Fit a logistic model and a linear SVM in the same passes over the training set."""
    labels = tuple(sorted(split.train_sizes))
    svm_objectives = one_vs_one(labels, config.c)
    scorer = fit_classifiers(
        split.train,
        split.train_sizes,
        analyzer,
        [Softmax(labels, config.c), *svm_objectives],
        config,
    )
    logistic = SentimentModel(scorer.outputs(0, len(labels)), labels)
    return logistic, PairwiseSvm(
        scorer.outputs(len(labels), len(svm_objectives)), labels
    )


def compare_rebalancing(split: Split, analyzer: Analyzer) -> DataFrame:
    """Return the logistic model's test set predictions for each rebalancing ``method``: ``none`` and ``smote``."""
    labels = tuple(sorted(split.train_sizes))
    objectives = {"none": Softmax(labels, held_out=1), "smote": Softmax(labels)}
    scorer = fit_classifiers(
        split.train, split.train_sizes, analyzer, list(objectives.values()), Recipe()
    )
    predictions = {
        method: _nth_logistic_prediction(labels, index)
        for index, method in enumerate(objectives)
    }
    return _predict_per_classifier(scorer, split.test, "method", predictions)


def cross_validate(
    labelled_reviews: DataFrame,
    analyzer: Analyzer,
    strengths: Sequence[float],
    folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run stratified cross-validation and return accuracy and macro F1 per ``c`` and ``fold``.

    ``best`` marks the ``c`` with the highest mean macro F1, with ties going to the smaller value.
    The vocabulary is refitted for each fold to prevent data leakage from the held-out rows.
    """
    fold_assignment = stratified_folds(labelled_reviews, folds, seed)

    def evaluate_fold(fold: int) -> DataFrame:
        train_sizes = {
            label: train_size
            for label, fold_sizes in fold_assignment.sizes.items()
            if (train_size := sum(fold_sizes) - fold_sizes[fold])
        }
        labels = tuple(sorted(train_sizes))
        objectives = [Softmax(labels, c) for c in strengths]
        train_df = labelled_reviews.filter(fold_assignment.number != fold)
        scorer = fit_classifiers(
            train_df,
            train_sizes,
            analyzer,
            objectives,
            WITHOUT_REBALANCING,
            side_by_side=folds,
        )
        predictions = {
            float(c): _nth_logistic_prediction(labels, index)
            for index, c in enumerate(strengths)
        }
        return _predict_per_classifier(
            scorer,
            labelled_reviews.filter(fold_assignment.number == fold),
            "c",
            predictions,
        ).withColumn("fold", lit(fold))

    fold_predictions = reduce(
        DataFrame.unionByName,
        run_in_parallel(labelled_reviews.sparkSession, evaluate_fold, range(folds)),
    )
    scores = materialize(
        overall_scores(class_report(fold_predictions, ["c", "fold"]), ["c", "fold"])
    )
    mean_scores = scores.groupBy("c").agg(F.round(avg("macro_f1"), 12).alias("mean"))
    return scores.withColumn(
        "best", col("c") == mean_scores.orderBy(desc("mean"), "c").first()["c"]
    )
