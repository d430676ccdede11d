"""Jobs that train a model on reviews (``review_id``, ``review_text``, ``overall``) and save it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tonemill.functions.text import Analyzer
from tonemill.learning.model import SentimentModel, classify_with_models
from tonemill.learning.storage import load_model, model_versions, save_model
from tonemill.learning.training import (
    Recipe,
    compare_with_svm,
    train_model,
    with_sentiment,
)
from tonemill.operators.metrics import class_report, overall_scores
from tonemill.operators.splitting import TEST, Split, stratified_split
from tonemill.session import materialize

logger = logging.getLogger(__name__)


def label_and_split(reviews: DataFrame, config: Recipe = Recipe()) -> Split:
    return stratified_split(
        with_sentiment(reviews, config.keep_unrated), seed=config.seed
    )


def _save_and_reload(model: SentimentModel, path: str) -> SentimentModel:
    version = save_model(model, path)
    logger.info(
        "Saved a model of %d terms to %s as version %s",
        model.vocabulary.size,
        path,
        version,
    )
    return load_model(model.vocabulary.spark, path, version)


def train_and_save(
    reviews: DataFrame, model_path: str, analyzer: Analyzer, config: Recipe = Recipe()
) -> DataFrame:
    """Train the serving model on 80% of the reviews and save it.

    Returns the reviews with ``sentiment``, ``split`` and the reloaded model's ``prediction``.
    """
    split = label_and_split(reviews, config)
    model = train_model(split.train, split.train_sizes, analyzer, config)
    return _save_and_reload(model, model_path).classify(split.rows)


def compare_and_save(
    reviews: DataFrame, model_path: str, analyzer: Analyzer, config: Recipe = Recipe()
) -> DataFrame:
    """Train the logistic model and a linear SVM on the same rows, and save the logistic model.

    Returns a test set classification report by ``model``, with each model's ``accuracy`` and
    ``macro_f1``. The logistic model is evaluated after being reloaded.
    """
    split = label_and_split(reviews, config)
    logistic, svm = compare_with_svm(split, analyzer, config)
    scored = classify_with_models(
        split.test, {"logistic": _save_and_reload(logistic, model_path), "svm": svm}
    )
    report = class_report(
        scored.unpivot("sentiment", ["logistic", "svm"], "model", "prediction"),
        ["model"],
    )
    model_window = Window.partitionBy("model")
    accuracy = F.sum("correct").over(model_window) / F.sum("support").over(model_window)
    return report.withColumns(
        {"accuracy": accuracy, "macro_f1": avg("f1").over(model_window)}
    )


@dataclass(frozen=True)
class ChallengerResult:
    """Per-review predictions from the live and challenger models, and whether the challenger was promoted."""

    predictions: DataFrame
    promoted: bool


def train_and_promote_if_better(
    reviews: DataFrame,
    live_model: SentimentModel,
    model_path: str,
    analyzer: Analyzer,
    config: Recipe = Recipe(),
) -> ChallengerResult:
    """Train a challenger and save it to ``model_path`` if it outperforms the live model.

    Promotion requires a strictly higher macro F1 on the same test set. Otherwise, the live model
    is saved if ``model_path`` has no versions yet.
    """
    split = label_and_split(reviews, config)
    challenger = train_model(split.train, split.train_sizes, analyzer, config)
    prediction_cols = ["live_prediction", "new_prediction"]
    scored = classify_with_models(
        split.rows, dict(zip(prediction_cols, (live_model, challenger)))
    )
    predictions = materialize(
        scored.select("review_id", "sentiment", "split", *prediction_cols)
    )
    test_predictions = predictions.filter(col("split") == TEST).unpivot(
        "sentiment", prediction_cols, "model", "prediction"
    )
    scores = dict(
        overall_scores(class_report(test_predictions, ["model"]), ["model"])
        .select("model", "macro_f1")
        .collect()
    )
    live_score, challenger_score = (scores[col_name] for col_name in prediction_cols)
    promoted = challenger_score > live_score
    logger.info(
        "Macro F1 is %.4f for the served model and %.4f for the new one",
        live_score,
        challenger_score,
    )
    if promoted or model_versions(reviews.sparkSession, model_path).latest() is None:
        save_model(challenger if promoted else live_model, model_path)
    return ChallengerResult(predictions, promoted)
