"""DuckDB SQL fragments shared across queries."""

SENTIMENT = "CASE WHEN overall < 3 THEN 'Negative' WHEN overall = 3 THEN 'Neutral' ELSE 'Positive' END"
LABEL_LIST = "(VALUES ('Negative'), ('Neutral'), ('Positive'))"
LABELLED_REVIEWS = f"(SELECT *, {SENTIMENT} AS sentiment FROM reviews)"

LABEL_COUNTS = """
    count(*) FILTER (prediction = 'Negative') AS negative,
    count(*) FILTER (prediction = 'Neutral') AS neutral,
    count(*) FILTER (prediction = 'Positive') AS positive"""

RECORD_ID = "CAST(CAST(md5('product-reviews:' || partition_no || ':' || msg_offset) AS UUID) AS VARCHAR)"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def lowercase(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's ``lower`` lacks the dotted I and final sigma rules."""
    return rf"""lower(regexp_replace(
        replace(coalesce({text}, ''), 'İ', 'i' || chr(775)), '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g'))"""


def strip_punctuation_and_digits(text: str) -> str:
    return rf"regexp_replace({lowercase(text)}, '[[:punct:]\p{{Nd}}]', '', 'g')"


def collapse_whitespace(text: str) -> str:
    return (
        rf"trim(regexp_replace({text}, '[\p{{Z}}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'))"
    )


def tokens(text: str) -> str:
    return rf"regexp_extract_all({strip_punctuation_and_digits(text)}, '[\p{{L}}\p{{N}}]{{2,}}')"


def terms(source: str) -> str:
    """Build a subquery that explodes ``review_text`` into one row per ``term`` occurrence, excluding stop words."""
    return f"""(
        SELECT * FROM (SELECT *, unnest({tokens("review_text")}) AS term FROM {source})
        WHERE term NOT IN (SELECT word FROM stop_words))"""


def idf(source: str, key: str) -> str:
    return f"""(
        SELECT *, ln((1 + (SELECT count(*) FROM {source})) / (1 + df)) + 1 AS idf
        FROM (SELECT term, count(DISTINCT {key}) AS df FROM {terms(source)} GROUP BY term))"""


def weights(source: str, key: str, vocabulary: str) -> str:
    """Build a subquery of L2-normalized TF-IDF vectors in long format, including the vocabulary's columns."""
    return f"""(
        SELECT *, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY {key})) AS weight
        FROM (SELECT {key}, term, count(*) AS term_count FROM {terms(source)} GROUP BY ALL)
        JOIN {vocabulary} USING (term))"""


REVIEW_IDF = idf("reviews", "review_id")
REVIEW_WEIGHTS = weights("reviews", "review_id", REVIEW_IDF)


def model_terms(model_name: str) -> str:
    return f"(SELECT * FROM model_terms WHERE model_name = '{model_name}')"


def with_predictions(source: str, model_name: str = "live") -> str:
    """Build a subquery that adds a catalog model's ``prediction``, class probabilities and ``confidence``."""
    distinct_texts = f"(SELECT DISTINCT review_text FROM {source})"
    return f"""(
        WITH sums AS (
            SELECT review_text, sum(weight * weight_negative) AS a, sum(weight * weight_neutral) AS b,
                   sum(weight * weight_positive) AS c
            FROM {weights(distinct_texts, "review_text", model_terms(model_name))} GROUP BY ALL
        ), odds AS (
            SELECT given.*, exp(intercept_negative + coalesce(a, 0)) AS x, exp(intercept_neutral + coalesce(b, 0)) AS y,
                   exp(intercept_positive + coalesce(c, 0)) AS z
            FROM {source} AS given LEFT JOIN sums USING (review_text) JOIN sentiment_models ON model_name = '{model_name}'
        )
        SELECT * EXCLUDE (x, y, z),
               CASE greatest(x, y, z) WHEN x THEN 'Negative' WHEN y THEN 'Neutral' ELSE 'Positive' END AS prediction,
               x / (x + y + z) AS p_negative, y / (x + y + z) AS p_neutral, z / (x + y + z) AS p_positive,
               greatest(x, y, z) / (x + y + z) AS confidence
        FROM odds)"""


def json_of_type(text: str, json_type: str) -> str:
    """Build SQL that returns ``text`` if it is a valid JSON value of the given type, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = '{json_type}' THEN {text} END END"


JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def decoded(source: str) -> str:
    """Build a subquery that decodes captured records, adding ``asin``, ``review_text``, ``overall`` and ``status``."""
    return f"""(
    SELECT * EXCLUDE (body), coalesce(body ->> 'asin', '') AS asin, coalesce(body ->> 'reviewText', '') AS review_text,
           CASE WHEN json_type(body, 'overall') IN {JSON_NUMBER_TYPES} THEN (body ->> 'overall')::DOUBLE END AS overall,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
                WHEN asin = '' THEN 'no_asin' WHEN review_text = '' THEN 'no_text' ELSE 'valid' END AS status
    FROM (SELECT *, {json_of_type("try(decode(msg_value))", "OBJECT")} AS body FROM {source}))"""


DECODED_MESSAGES = decoded("review_messages")
VALID_MESSAGES = f"(SELECT * FROM {DECODED_MESSAGES} WHERE status = 'valid')"
DISTINCT_MESSAGES = f"(SELECT DISTINCT * FROM {VALID_MESSAGES})"
