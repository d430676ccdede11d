"""Helpers to start, await and restart streaming queries."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tonemill.session import listing_settings, session_settings

logger = logging.getLogger(__name__)

# Takes a micro-batch and a tag that is stable across retries of that batch.
BatchHandler = Callable[[DataFrame, str], None]

# RocksDB allows state to exceed executor memory, and changelog checkpointing writes only the changes.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Without a trigger ``interval``, the job processes the available data and stops. ``restarts`` is the
    maximum number of automatic restarts after failures. ``session`` holds Spark settings for this query
    only, such as the state store provider and partition count, which cannot change after the first run.
    """

    checkpoint: str
    interval: str | None = "1 second"
    restarts: int = 1
    session: Mapping[str, str] = field(default_factory=ROCKSDB_STATE_CONFIG.copy)

    def for_stage(self, name: str) -> "StreamSettings":
        """Return settings for another query in the same job, with its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start_stream(
    stream: DataFrame,
    handle: BatchHandler,
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handle`` on each micro-batch, resuming from the checkpoint if one exists."""

    def handle_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint. The query ID changes exactly then, so the pair is unique and stable.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(handle_with_tag)
        .outputMode(mode)
        .trigger(**trigger)
    )
    with session_settings(
        stream.sparkSession,
        {**listing_settings(stream.sparkSession), **settings.session},
    ):
        return writer.option("checkpointLocation", settings.checkpoint).start()


def run_stream(
    stream: DataFrame,
    handle: BatchHandler,
    settings: StreamSettings,
    mode: str = "append",
) -> None:
    """Run a streaming query until it terminates, restarting on failure up to ``settings.restarts`` times."""
    for restarts_left in range(settings.restarts, -1, -1):
        query = start_stream(stream, handle, settings, mode)
        try:
            query.awaitTermination()
            return
        except StreamingQueryException as error:
            if not restarts_left:
                raise
            logger.warning(
                "Resuming from %s after a failure: %s", settings.checkpoint, error
            )
        finally:
            query.stop()
