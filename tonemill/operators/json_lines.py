"""Validate and load JSON Lines training files, provided as rows of ``file_name`` and ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tonemill.functions.columns import bind_once
from tonemill.functions.json_text import (
    JSON_TYPES,
    infer_field_types,
    get_field_type,
    deduplicate_fields,
    extract_fields,
    to_number,
)
from tonemill.operators.joins import lookup
from tonemill.operators.projection import with_computed

# Fields required for training, mapped to their expected JSON type when present and non-null.
REVIEW_FIELDS = {"asin": "string", "overall": "number", "reviewText": "string"}
OK = "ok"


def _review_field_types(fields: Column) -> Column:
    return when(
        fields.isNotNull(),
        struct(*[get_field_type(fields, name).alias(name) for name in REVIEW_FIELDS]),
    )


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its line counts, first invalid line, missing columns and status.

    A valid line is a single JSON object whose review fields have the expected types. The status is ``bad_line``
    if any line is invalid, ``missing_column`` if a review field appears in no valid line, and ``ok`` otherwise.
    """
    field_types = col("kinds")
    is_valid = field_types.isNotNull()
    for name, expected_type in REVIEW_FIELDS.items():
        is_valid &= coalesce(field_types[name], lit("null")).isin("null", expected_type)
    missing_fields = [
        when(count_if(is_valid & field_types[name].isNotNull()) == 0, name)
        for name in REVIEW_FIELDS
    ]
    status = when(col("bad_lines") > 0, "bad_line").when(
        col("missing_columns") != "", "missing_column"
    )
    return (
        with_computed(
            lines_df,
            "kinds",
            bind_once(infer_field_types("line_text"), _review_field_types),
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(~is_valid).alias("bad_lines"),
            F.min(when(~is_valid, col("line_no"))).alias("first_bad_line"),
            concat_ws(",", *missing_fields).alias("missing_columns"),
        )
        .withColumn("status", status.otherwise(OK))
    )


def find_invalid_files(lines_df: DataFrame) -> DataFrame:
    return validate_files(lines_df).filter(col("status") != OK)


def exclude_invalid_files(
    lines_df: DataFrame, invalid_files_df: DataFrame
) -> DataFrame:
    """Filter out all lines that belong to an invalid file."""
    return lookup(
        lines_df,
        invalid_files_df.select("file_name"),
        ["file_name"],
        xxhash64("line_no", "line_text"),
        "left_anti",
    )


def with_review_fields(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines and add ``asin``, ``review_text`` and ``overall``."""
    review = col("_review")
    fields = {
        "asin": review["asin"],
        "review_text": review["reviewText"],
        "overall": to_number(review["overall"]),
    }
    parsed_df = with_computed(
        lines_df, "_review", extract_fields("line_text", list(REVIEW_FIELDS))
    )
    return parsed_df.withColumns(fields).drop("_review")


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Return the line count, file count, null count and observed JSON types for each top-level field."""
    parsed_df = with_computed(lines_df, "fields", infer_field_types("line_text"))
    file_stats_df = (
        parsed_df.select("file_name", inline(deduplicate_fields(col("fields"))))
        .groupBy(col("name").alias("field"), "file_name")
        .agg(
            count("*").alias("lines"),
            *[
                count_if(col("kind") == json_type).alias(json_type)
                for json_type in ("null", *JSON_TYPES)
            ]
        )
    )
    return file_stats_df.groupBy("field").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("file_count"),
        F.sum("null").alias("null_count"),
        concat_ws(
            ",", *[when(F.sum(json_type) > 0, json_type) for json_type in JSON_TYPES]
        ).alias("kinds"),
    )
