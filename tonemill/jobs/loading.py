"""Load training files and report rejected files."""

import logging

from pyspark.sql import DataFrame

from tonemill.operators.json_lines import (
    exclude_invalid_files,
    find_invalid_files,
    with_review_fields,
)
from tonemill.session import materialize, new_workspace
from tonemill.sources.stores import Collection, Store

logger = logging.getLogger(__name__)

INVALID_FILE_SCHEMA = (
    "file_name string, line_count bigint, bad_lines bigint, first_bad_line bigint, "
    "missing_columns string, status string"
)


def report_rejected_files(
    files: DataFrame,
    store: Store | None,
    tag: str | None = None,
    unread: DataFrame | None = None,
) -> None:
    """Record rejected files and their reasons in ``store``, defaulting to a new table in the shared folder.

    ``unread`` adds the ``file_name`` and ``status`` of files that produced no rows. The output location is logged.
    """
    files = (
        files if unread is None else files.unionByName(unread, allowMissingColumns=True)
    )
    if count := files.count():
        store = store or Collection(
            files.sparkSession,
            f"{new_workspace(files.sparkSession)}/rejected",
            files.schema,
        )
        store.write(files, tag)
        location = (
            store.folder.path
            if isinstance(store, Collection)
            else "the store of rejections"
        )
        logger.warning("Rejected %d files, which are listed in %s", count, location)


def reject_invalid_files(
    lines: DataFrame,
    rejection_store: Store | None = None,
    tag: str | None = None,
    unread: DataFrame | None = None,
) -> DataFrame:
    """Return lines from valid files. Files with a malformed line or missing column are dropped and reported."""
    invalid_files = materialize(find_invalid_files(lines))
    report_rejected_files(invalid_files, rejection_store, tag, unread)
    return exclude_invalid_files(lines, invalid_files)


def load_reviews(
    lines: DataFrame,
    rejection_store: Store | None = None,
    tag: str | None = None,
    unread: DataFrame | None = None,
) -> DataFrame:
    """Parse reviews from the lines of valid files."""
    return with_review_fields(
        reject_invalid_files(lines, rejection_store, tag, unread)
    ).drop("line_text")


def load_training_reviews(
    lines: DataFrame,
    rejection_store: Store | None = None,
    unread: DataFrame | None = None,
) -> DataFrame:
    """Load reviews with ``line_id`` as ``review_id``, materialized to avoid reparsing on each training pass."""
    reviews = load_reviews(lines, rejection_store, unread=unread).withColumnRenamed(
        "line_id", "review_id"
    )
    return materialize(reviews.select("review_id", "review_text", "overall"))
