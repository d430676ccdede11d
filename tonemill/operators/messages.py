"""Build topic messages from reviews, files and pages, and decode topic records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    make_valid_utf8,
    map_from_entries,
    octet_length,
    posexplode,
    struct,
    when,
)

from tonemill.functions.json_text import (
    extract_array_elements,
    encode_object,
    extract_number_field,
    extract_fields,
)
from tonemill.functions.text import coerce_text, has_text
from tonemill.operators.projection import with_computed

# Payload fields read by the scorer, and the fallback message key for reviews without a product ID.
MESSAGE_FIELDS = ("asin", "reviewText")
UNKNOWN_PRODUCT = "unknown"

RECORD_KEY = ("partition_no", "msg_offset")
VALID = "valid"


def payload_text() -> Column:
    """Decode ``msg_value`` as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col("msg_value").cast("string"))


def message_rating() -> Column:
    """Extract the star rating from a replayed message, or null if it is not a JSON number."""
    return extract_number_field(payload_text(), "overall")


def header(name: str) -> Column:
    return map_from_entries("headers")[name].cast("string")


def decode(records_df: DataFrame) -> DataFrame:
    """Add ``asin``, ``review_text`` and ``status`` to topic records.

    Missing fields become empty strings. The status is ``valid`` or the first validation failure:
    ``empty``, ``malformed`` (not a single JSON object), ``no_asin`` or ``no_text``.
    """
    message = col("_message")
    status = (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "empty")
        .when(message.isNull(), "malformed")
        .when(~has_text(message["asin"]), "no_asin")
        .when(~has_text(message["reviewText"]), "no_text")
        .otherwise(VALID)
    )
    fields = {
        "asin": coerce_text(message["asin"]),
        "review_text": coerce_text(message["reviewText"]),
        "status": status,
    }
    parsed_df = with_computed(
        records_df, "_message", extract_fields(payload_text(), MESSAGE_FIELDS)
    )
    return parsed_df.withColumns(fields).drop("_message")


def is_valid() -> Column:
    return col("status") == VALID


def filter_valid_reviews(records_df: DataFrame) -> DataFrame:
    """Return records that have both a product ID and review text, adding ``asin`` and ``review_text``."""
    return decode(records_df).filter(is_valid()).drop("status")


def deduplicate_records(records_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record key and the given columns, deduplicated by partition and offset.

    Records with the same partition and offset are exact duplicates, so only these columns need to be shuffled.
    """
    return records_df.select(*RECORD_KEY, *columns).distinct()


def _build_messages(
    df: DataFrame, key: Column, value: Column, header_cols: list[str]
) -> DataFrame:
    """Build messages with source metadata in the headers, keeping it out of the payload."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in header_cols
    ]
    return df.select(
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        array(*headers).alias("headers"),
    )


def review_messages(reviews_df: DataFrame) -> DataFrame:
    """Build one unkeyed message per review. NaN and infinite ratings become null, as JSON cannot represent them."""
    rating = when(F.abs("overall") < float("inf"), col("overall"))
    payload = encode_object(
        "review_id",
        "asin",
        col("review_text").alias("reviewText"),
        rating.alias("overall"),
    )
    return _build_messages(reviews_df, lit(None), payload, ["review_id"])


def build_page_review_messages(page_reviews_df: DataFrame) -> DataFrame:
    """Build one message per extracted review, keyed by product ID."""
    key = when(has_text("asin"), col("asin")).otherwise(UNKNOWN_PRODUCT)
    payload = encode_object("asin", col("review_text").alias("reviewText"))
    return _build_messages(page_reviews_df, key, payload, ["page_id", "review_no"])


def parse_replay_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``elements``, which is null unless the file is a single JSON array."""
    return with_computed(
        files_df, "elements", extract_array_elements("file_text")
    ).drop("file_text")


def build_replay_messages(parsed_files_df: DataFrame) -> DataFrame:
    """Build one unkeyed message per array element, without validating its content."""
    elements_df = parsed_files_df.select(
        "file_id", posexplode("elements").alias("element_no", "element")
    )
    return _build_messages(
        elements_df, lit(None), col("element"), ["file_id", "element_no"]
    )


def check_replay_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``readable`` flag, ``message_count`` and ``valid_count`` (messages the scorer accepts)."""
    parsed_df = parse_replay_files(files_df).withColumn(
        "readable", col("elements").isNotNull()
    )
    elements_df = parsed_df.select(
        "file_id", "file_name", "readable", explode_outer("elements").alias("msg_value")
    )
    count_exprs = count("msg_value").alias("message_count"), count_if(is_valid()).alias(
        "valid_count"
    )
    return (
        decode(elements_df)
        .groupBy("file_id", "file_name", "readable")
        .agg(*count_exprs)
    )
