"""Jobs that rescore rows in the keyed result table.

Each job upserts only the changed rows in a single commit, so it is atomic and idempotent: an
interrupted run leaves the table unchanged, and repeating a completed run is a no-op.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonemill.functions.text import has_text
from tonemill.learning.model import SentimentModel
from tonemill.session import materialize
from tonemill.sources.stores import RESULT_COLUMNS, ReadableStore

logger = logging.getLogger(__name__)


def _rescore(df: DataFrame, table: ReadableStore, model: SentimentModel) -> DataFrame:
    scored = model.predict(df.withColumnRenamed("prediction", "old_prediction"))
    prediction_changed = ~col("prediction").eqNullSafe(col("old_prediction"))
    changes = materialize(
        scored.filter(prediction_changed).select(*RESULT_COLUMNS, "old_prediction")
    )
    if changes.isEmpty():
        logger.info("No prediction changes under model %s", model.name)
    else:
        table.write(changes.select(*RESULT_COLUMNS))
    return changes.select("id", "old_prediction")


def backfill_missing_predictions(
    table: ReadableStore, model: SentimentModel
) -> DataFrame:
    """Score rows that have text but no prediction. Returns their ``id`` and ``old_prediction``."""
    return _rescore(
        table.read().filter(~has_text("prediction") & has_text("review_text")),
        table,
        model,
    )


def backfill(table: ReadableStore, model: SentimentModel) -> DataFrame:
    """Rescore all rows with ``model``. Returns ``id`` and ``old_prediction`` for the changed rows."""
    return _rescore(table.read(), table, model)
