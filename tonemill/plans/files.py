"""Queries over the JSON Lines training files, stored one row per line in the ``review_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tonemill.functions.json_text import extract_array_elements
from tonemill.jobs.holdout import write_holdout
from tonemill.jobs.loading import load_reviews
from tonemill.learning.training import with_sentiment
from tonemill.operators.json_lines import (
    validate_files,
    profile_fields,
    with_review_fields,
)
from tonemill.operators.splitting import TEST, TRAIN
from tonemill.plans import sql_parts as sql
from tonemill.session import new_workspace
from tonemill.sources.review_files import read_whole_files
from tonemill.sources.tables import Tables

_PARSED_LINES = (
    f"(SELECT *, {sql.json_of_type('line_text', 'OBJECT')} AS body FROM review_lines)"
)


def validate_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status, including any invalid lines or missing columns."""
    return validate_files(Tables(spark, data_dir).spread("review_lines"))


FILE_CHECKS_SQL = f"""
WITH checked AS (
    SELECT *, body IS NOT NULL
              AND coalesce(json_type(body, 'asin'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(body, 'reviewText'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(nullif(json_type(body, 'overall'), 'NULL'), 'DOUBLE') IN {sql.JSON_NUMBER_TYPES} AS good
    FROM {_PARSED_LINES})
SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT good) AS bad_lines,
       min(line_no) FILTER (NOT good) AS first_bad_line,
       concat_ws(',', CASE WHEN NOT bool_or(good AND json_exists(body, 'asin')) THEN 'asin' END,
                      CASE WHEN NOT bool_or(good AND json_exists(body, 'overall')) THEN 'overall' END,
                      CASE WHEN NOT bool_or(good AND json_exists(body, 'reviewText')) THEN 'reviewText' END
       ) AS missing_columns,
       CASE WHEN bad_lines > 0 THEN 'bad_line' WHEN missing_columns <> '' THEN 'missing_column' ELSE 'ok' END AS status
FROM checked GROUP BY file_name"""


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product, text and rating from every line of the valid files. Invalid files are reported and skipped."""
    reviews = load_reviews(Tables(spark, data_dir).spread("review_lines"))
    return reviews.select("line_id", "asin", "review_text", "overall")


LOADED_REVIEWS_SQL = f"""
SELECT line_id, body ->> 'asin' AS asin, body ->> 'reviewText' AS review_text,
       try_cast(body ->> 'overall' AS DOUBLE) AS overall
FROM {_PARSED_LINES} WHERE file_name IN (SELECT file_name FROM ({FILE_CHECKS_SQL}) WHERE status = 'ok')"""


def write_holdout_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records from the valid files into training files and holdout replay files, then read both back."""
    workspace = new_workspace(spark)
    training_dir = f"{workspace}/training"
    replay_dir = f"{workspace}/replay"
    write_holdout(
        Tables(spark, data_dir).spread("review_lines"), training_dir, replay_dir
    )
    train_df = spark.read.text(training_dir, lineSep="\n").select(lit(TRAIN), "value")
    test_df = read_whole_files(spark, replay_dir).select(
        lit(TEST), explode(extract_array_elements("file_text"))
    )
    records = with_sentiment(
        with_review_fields(train_df.union(test_df).toDF("split", "line_text"))
    )
    record_json = col("line_text").alias("record_json")
    return records.select(
        "split", "sentiment", "asin", "review_text", "overall", record_json
    )


def jsonl_field_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence counts and value types of every top-level field in the files."""
    return profile_fields(Tables(spark, data_dir).spread("review_lines"))


FIELD_PROFILE_SQL = f"""
WITH fields AS (
    SELECT file_name, unnest(json_keys(body)) AS field, unnest(json_type(body, '$.*')) AS type FROM {_PARSED_LINES}
), kinds AS (
    SELECT *, CASE WHEN type IN {sql.JSON_NUMBER_TYPES} THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
                   WHEN type <> 'NULL' THEN lower(type) END AS kind
    FROM fields)
SELECT field, count(*) AS line_count, count(DISTINCT file_name) AS file_count, count(*) - count(kind) AS null_count,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
FROM kinds GROUP BY field"""
