"""Split a raw review dump into training files and holdout files for replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.functions.hashing import DEFAULT_SEED
from tonemill.jobs.loading import reject_invalid_files
from tonemill.learning.training import with_sentiment
from tonemill.operators.json_lines import with_review_fields
from tonemill.operators.splitting import stratified_split
from tonemill.session import materialize
from tonemill.sources.review_files import write_json_arrays, write_json_lines
from tonemill.sources.stores import Store


def write_holdout(
    lines: DataFrame,
    training_folder: str,
    replay_folder: str,
    rejection_store: Store | None = None,
    unread: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write a stratified 80/20 split of the records from valid files to two new folders.

    The training set is written as JSON Lines and the holdout set as JSON arrays. Records are written
    as their original text to preserve all fields and numeric precision.
    """
    records = with_sentiment(
        with_review_fields(reject_invalid_files(lines, rejection_store, unread=unread))
    )
    records = materialize(records.select("line_id", "sentiment", "line_text"))
    split = stratified_split(records.withColumn("review_id", col("line_id")), seed=seed)
    write_json_lines(split.train, training_folder)
    write_json_arrays(split.test, replay_folder)
