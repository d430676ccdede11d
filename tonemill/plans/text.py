"""Queries that derive labels, terms and TF-IDF features from raw reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tonemill.functions.labels import is_rated
from tonemill.functions.text import clean
from tonemill.learning.training import with_sentiment
from tonemill.operators.cleaning import measure_cleaning_effects
from tonemill.operators.ordering import with_row_number
from tonemill.operators.term_reports import (
    top_complaint_terms,
    estimate_vocabulary_size,
)
from tonemill.operators.vocabulary import Vocabulary, document_frequencies, with_idf
from tonemill.plans import sql_parts as sql
from tonemill.sources.tables import Tables


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review by its star rating and flag whether it has a rating."""
    labelled = with_sentiment(Tables(spark, data_dir).read("reviews"))
    return labelled.select(
        "review_id", "asin", "sentiment", is_rated("overall").alias("rated")
    )


RATING_LABELS_SQL = f"""
SELECT review_id, asin, sentiment, coalesce(NOT isnan(overall), false) AS rated FROM {sql.LABELLED_REVIEWS}"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each review's text with the preprocessing used for training and scoring."""
    return (
        Tables(spark, data_dir)
        .spread("reviews")
        .select("review_id", clean("review_text").alias("cleaned"))
    )


CLEANED_TEXT_SQL = f"SELECT review_id, {sql.collapse_whitespace(sql.strip_punctuation_and_digits('review_text'))} AS cleaned FROM reviews"


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters removed and the reviews changed or emptied by each cleaning step."""
    return measure_cleaning_effects(Tables(spark, data_dir).spread("reviews"))


CLEANING_EFFECTS_SQL = rf"""
WITH stages AS (
    SELECT coalesce(review_text, '') AS a, {sql.lowercase("review_text")} AS b,
           regexp_replace(b, '[[:punct:]]', '', 'g') AS c, regexp_replace(c, '\p{{Nd}}', '', 'g') AS d,
           {sql.collapse_whitespace("d")} AS e
    FROM reviews
), steps AS (SELECT unnest([1, 2, 3, 4]) AS step_no, unnest([a, b, c, d]) AS x, unnest([b, c, d, e]) AS y FROM stages)
SELECT step_no, ['lowercase', 'strip_punctuation', 'strip_digits', 'collapse_whitespace'][step_no] AS step,
       count(*) FILTER (x <> y) AS changed_reviews, count(*) FILTER (x <> '' AND y = '') AS emptied_reviews,
       sum(length(x) - length(y))::BIGINT AS removed_characters
FROM steps GROUP BY step_no"""


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's total token count and the terms left after stop word removal."""
    tables = Tables(spark, data_dir)
    analyzer = tables.analyzer()
    tokenized = tables.spread("reviews").select(
        "review_id", analyzer.tokens("review_text").alias("tokens")
    )
    token_count = size("tokens").cast("bigint").alias("token_count")
    return tokenized.select(
        "review_id", token_count, analyzer.remove_stop_words("tokens").alias("terms")
    )


REVIEW_TERMS_SQL = f"""
SELECT review_id, len(tokens) AS token_count, [token FOR token IN tokens IF NOT list_contains(words, token)] AS terms
FROM (SELECT *, {sql.tokens("review_text")} AS tokens, (SELECT list(word) FROM stop_words) AS words FROM reviews)"""


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every corpus term, indexed in code point order, with its document frequency and IDF."""
    tables = Tables(spark, data_dir)
    terms = with_idf(document_frequencies(tables.spread("reviews"), tables.analyzer()))
    return with_row_number(terms, ["term"], "term_index").select(
        "term", "term_index", "df", "idf"
    )


VOCABULARY_SQL = f"SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, idf FROM {sql.REVIEW_IDF}"


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and L2-normalized TF-IDF weights, one row per review and term."""
    tables = Tables(spark, data_dir)
    reviews = tables.spread("reviews")
    vocabulary = Vocabulary.fit(reviews, tables.analyzer())
    entries = vocabulary.entries(vocabulary.vectorize(reviews), ["review_id"])
    return entries.select("review_id", "term", "term_count", "weight")


REVIEW_VECTORS_SQL = (
    f"SELECT review_id, term, term_count, weight FROM {sql.REVIEW_WEIGHTS}"
)


def tfidf_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the stored results' text using the vocabulary and IDF fitted on the training corpus."""
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.fit(tables.spread("reviews"), tables.analyzer())
    vectors = vocabulary.vectorize(tables.spread("stored_results"))
    return vocabulary.entries(vectors, ["id"]).select("id", "term", "weight")


RESULT_VECTORS_SQL = f"SELECT id, term, weight FROM {sql.weights('stored_results', 'id', sql.REVIEW_IDF)}"


def product_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five terms by total TF-IDF weight in reviews rated below three stars."""
    tables = Tables(spark, data_dir)
    reviews = tables.spread("reviews")
    return top_complaint_terms(reviews, Vocabulary.fit(reviews, tables.analyzer()))


COMPLAINT_TERMS_SQL = f"""
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY round(total_weight, 6) DESC, term))::INT AS term_rank,
       term, review_count, total_weight
FROM (SELECT asin, term, count(*) AS review_count, sum(weight) AS total_weight
      FROM {sql.REVIEW_WEIGHTS} JOIN reviews USING (review_id) WHERE overall < 3 AND asin <> '' GROUP BY ALL)
QUALIFY term_rank <= 5"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per class and overall, to size a model before training."""
    tables = Tables(spark, data_dir)
    return estimate_vocabulary_size(
        with_sentiment(tables.spread("reviews")), tables.analyzer()
    )
