"""Queries that score the review table with pretrained models and evaluate their predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, lit, struct

from tonemill.functions.labels import NEGATIVE, NEUTRAL, PROBABILITY_COLUMNS
from tonemill.functions.text import coerce_text, has_text
from tonemill.learning.inspection import find_rating_mismatches, explain, get_top_terms
from tonemill.learning.model import classify_with_models
from tonemill.learning.storage import (
    load_catalog_model,
    list_catalog_models,
    load_model,
    save_model,
)
from tonemill.learning.training import with_sentiment
from tonemill.operators import metrics
from tonemill.operators.python_model import KeywordModel, score_with_python
from tonemill.plans import sql_parts as sql
from tonemill.session import new_workspace
from tonemill.sources.tables import Tables

BASELINE_KEYWORDS = {NEGATIVE: ("awful", "flimsy"), NEUTRAL: ("average",)}
BASELINE_MAX_LENGTH = 20_000

_SCORED_WITH_TEXT = f"(SELECT * FROM {sql.with_predictions(sql.LABELLED_REVIEWS)} WHERE review_text <> '')"


def _classify_reviews(tables: Tables) -> DataFrame:
    return load_catalog_model(tables).classify(with_sentiment(tables.spread("reviews")))


def _predict_probabilities(tables: Tables) -> DataFrame:
    return load_catalog_model(tables).predict(
        with_sentiment(tables.spread("reviews").filter(has_text("review_text")))
    )


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's prediction and class probabilities for every review with text."""
    tables = Tables(spark, data_dir)
    scored = load_catalog_model(tables).predict(tables.spread("reviews"))
    return scored.select("review_id", "prediction", *PROBABILITY_COLUMNS)


PREDICTIONS_SQL = f"""
SELECT review_id, coalesce(prediction, '') AS prediction, p_negative, p_neutral, p_positive
FROM reviews LEFT JOIN {_SCORED_WITH_TEXT} USING (review_id)"""


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the live model, then return each review's prediction and whether it changed."""
    tables = Tables(spark, data_dir)
    path = f"{new_workspace(spark)}/model"
    model = load_catalog_model(tables)
    save_model(model, path)
    scored = classify_with_models(
        tables.spread("reviews"),
        {"before": model, "prediction": load_model(spark, path)},
    )
    return scored.select(
        "review_id", "prediction", (col("prediction") != col("before")).alias("changed")
    )


RELOADED_PREDICTIONS_SQL = f"SELECT review_id, prediction, false AS changed FROM {sql.with_predictions('reviews')}"


def score_python_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review with a Python model (the keyword baseline)."""
    scored = score_with_python(
        Tables(spark, data_dir).spread("reviews"), KeywordModel(BASELINE_KEYWORDS)
    )
    return scored.select("review_id", "prediction")


KEYWORD_LABEL = f"""
    CASE WHEN coalesce(review_text, '') = '' THEN ''
         WHEN regexp_matches({sql.strip_punctuation_and_digits("review_text")}, 'awful|flimsy') THEN 'Negative'
         WHEN contains({sql.strip_punctuation_and_digits("review_text")}, 'average') THEN 'Neutral' ELSE 'Positive' END"""

KEYWORD_LABELS_SQL = f"SELECT review_id, {KEYWORD_LABEL} AS prediction FROM reviews"


def score_error_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a Python model that rejects long texts. Failed batches stay unscored without failing the job."""
    model = KeywordModel(BASELINE_KEYWORDS, BASELINE_MAX_LENGTH)
    scored = score_with_python(Tables(spark, data_dir).spread("reviews"), model)
    too_long = (length(coerce_text("review_text")) > BASELINE_MAX_LENGTH).alias(
        "too_long"
    )
    return scored.select(
        "review_id",
        too_long,
        "batch_id",
        col("error").isNotNull().alias("failed"),
        "prediction",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by rating-derived label and the live model's prediction."""
    return metrics.confusion_matrix(_classify_reviews(Tables(spark, data_dir)))


CONFUSION_MATRIX_SQL = f"""
WITH outcomes AS {sql.with_predictions(sql.LABELLED_REVIEWS)},
     seen AS (SELECT list(label) AS labels FROM (SELECT DISTINCT unnest([sentiment, prediction]) label FROM outcomes)),
     grid AS (SELECT *, unnest(labels) AS prediction FROM (SELECT *, unnest(labels) AS sentiment FROM seen))
SELECT sentiment, prediction, count(review_id) AS review_count
FROM grid LEFT JOIN outcomes USING (sentiment, prediction) GROUP BY ALL"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's precision, recall and F1 per class."""
    report = metrics.class_report(_classify_reviews(Tables(spark, data_dir)))
    return report.select("label", "precision", "recall", "f1", "support")


def _report_sql(model_name: str) -> str:
    return f"""
WITH outcomes AS {sql.with_predictions(sql.LABELLED_REVIEWS, model_name)}, counts AS (
    SELECT label, count(*) FILTER (sentiment = label) AS support, count(*) FILTER (prediction = label) AS predicted,
           count(*) FILTER (sentiment = prediction) AS correct
    FROM outcomes JOIN {sql.LABEL_LIST} known(label) ON label IN (sentiment, prediction) GROUP BY label)
SELECT label, correct / greatest(predicted, 1) AS precision, correct / greatest(support, 1) AS recall,
       2 * correct / (support + predicted) AS f1, support
FROM counts"""


CLASS_REPORT_SQL = _report_sql("live")


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro and weighted averages of the class metrics for all catalog models in one scan."""
    tables = Tables(spark, data_dir)
    columns = {
        name: f"prediction{i}" for i, name in enumerate(list_catalog_models(tables))
    }
    reviews = with_sentiment(tables.spread("reviews"))
    scored = classify_with_models(
        reviews,
        {column: load_catalog_model(tables, name) for name, column in columns.items()},
    )
    by_model = [
        struct(lit(name).alias("model_name"), col(columns[name]).alias("prediction"))
        for name in columns
    ]
    predictions = scored.select("sentiment", inline(array(*by_model)))
    return metrics.report_averages(
        metrics.class_report(predictions, ["model_name"]), ["model_name"]
    )


REPORT_AVERAGES_SQL = f"""
WITH reports AS (
    SELECT 'live' AS model_name, * FROM ({_report_sql("live")})
    UNION ALL SELECT 'candidate', * FROM ({_report_sql("candidate")})
), weighted AS (SELECT *, unnest(['macro', 'weighted']) AS average, unnest([1, support]) AS share FROM reports)
SELECT model_name, average, sum(precision * share) / sum(share) AS precision,
       sum(recall * share) / sum(share) AS recall, sum(f1 * share) / sum(share) AS f1,
       sum(recall * support) / sum(support) AS accuracy, sum(support)::BIGINT AS support
FROM weighted GROUP BY model_name, average"""


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's one-vs-rest ROC AUC for each class."""
    return metrics.roc_auc(_predict_probabilities(Tables(spark, data_dir)))


ROC_AUC_SQL = f"""
WITH scores AS (
    SELECT sentiment, unnest(['Negative', 'Neutral', 'Positive']) AS label,
           round(unnest([p_negative, p_neutral, p_positive]), 9) AS score
    FROM {_SCORED_WITH_TEXT}
), ranks AS (
    SELECT label, sentiment = label AS member,
           rank() OVER (PARTITION BY label ORDER BY score) + (count(*) OVER (PARTITION BY label, score) - 1) / 2 AS mid
    FROM scores)
SELECT label, count(*) FILTER (member) AS members, count(*) FILTER (NOT member) AS others,
       (sum(mid) FILTER (member) - members * (members + 1) / 2) / nullif(members * others, 0) AS auc
FROM ranks GROUP BY label"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live model's mean confidence with its accuracy, per predicted label and confidence bin."""
    return metrics.calibration(_predict_probabilities(Tables(spark, data_dir)))


CALIBRATION_SQL = f"""
SELECT prediction, least(floor(10 * confidence), 9)::INT AS bin, count(*) AS review_count,
       avg(confidence) AS mean_confidence, avg((sentiment = prediction)::INT) AS accuracy
FROM {_SCORED_WITH_TEXT} GROUP BY ALL"""


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the live model's confidence per label, for choosing manual review thresholds."""
    return metrics.confidence_quantiles(
        _predict_probabilities(Tables(spark, data_dir)), percentiles=(5, 25, 50, 75, 95)
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms that contribute most to the live model's prediction for each review."""
    tables = Tables(spark, data_dir)
    return explain(tables.spread("reviews"), load_catalog_model(tables))


_LIVE_WEIGHTS = sql.weights("reviews", "review_id", sql.model_terms("live"))

EXPLANATIONS_SQL = f"""
WITH terms AS (
    SELECT review_id, prediction, term, weight * CASE prediction WHEN 'Negative' THEN weight_negative
           WHEN 'Neutral' THEN weight_neutral ELSE weight_positive END AS contribution
    FROM {_LIVE_WEIGHTS} JOIN {sql.with_predictions("reviews")} USING (review_id))
SELECT review_id,
       (row_number() OVER (PARTITION BY review_id ORDER BY round(contribution, 9) DESC, term))::INT AS term_rank,
       prediction, term, contribution
FROM terms WHERE contribution > 0 QUALIFY term_rank <= 3"""


def top_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 terms with the highest total contribution to each label across the corpus."""
    tables = Tables(spark, data_dir)
    return get_top_terms(tables.spread("reviews"), load_catalog_model(tables))


INFLUENTIAL_TERMS_SQL = f"""
WITH terms AS (
    SELECT term, count(*) AS review_count, unnest(['Negative', 'Neutral', 'Positive']) AS label,
           sum(weight) * unnest(any_value([weight_negative, weight_neutral, weight_positive])) AS influence
    FROM {_LIVE_WEIGHTS} GROUP BY term)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY round(influence, 6) DESC, term))::INT AS term_rank,
       term, review_count, influence
FROM terms WHERE influence > 0 QUALIFY term_rank <= 25"""


def rating_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews where a high-confidence prediction contradicts the star rating."""
    tables = Tables(spark, data_dir)
    mismatches = find_rating_mismatches(
        tables.spread("reviews"), load_catalog_model(tables)
    )
    return mismatches.select("review_id", "asin", "overall", "prediction", "confidence")


CONTRADICTED_RATINGS_SQL = f"""
SELECT review_id, asin, overall, prediction, confidence FROM {_SCORED_WITH_TEXT}
WHERE confidence >= 0.7 AND NOT isnan(overall)
  AND (overall < 3 AND prediction = 'Positive' OR overall > 3 AND prediction = 'Negative')"""
