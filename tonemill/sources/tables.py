"""Read Parquet tables from a directory, each stored as ``<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession

from tonemill.errors import TonemillError
from tonemill.functions.text import Analyzer
from tonemill.sources.folders import Folder
from tonemill.sources.stores import RESULT_SCHEMA

SCHEMAS = {
    "reviews": "review_id bigint, asin string, review_text string, overall double",
    "review_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "replay_files": "file_id bigint, file_name string, file_text string",
    "review_messages": "msg_offset bigint, partition_no bigint, sent_at timestamp, msg_key binary, msg_value binary",
    "timed_messages": (
        "msg_offset bigint, partition_no bigint, arrived_at timestamp, sent_at timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "product_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "stored_results": RESULT_SCHEMA,
    "stop_words": "word string",
    "sentiment_models": (
        "model_name string, intercept_negative double, intercept_neutral double, intercept_positive double"
    ),
    "model_terms": (
        "model_name string, term string, idf double, "
        "weight_negative double, weight_neutral double, weight_positive double"
    ),
}

MAX_STOP_WORDS = 100_000

_MIN_TASK_BYTES = 64 * 1024
_MAX_ROW_GROUP_BYTES = 128 * 1024 * 1024


class Tables:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = str(base_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def size_in_bytes(self, name: str) -> int:
        return Folder(self.spark, self.path(name)).size_in_bytes()

    def tasks_for(self, size_bytes: int) -> int:
        """Return the number of tasks for a table of this size, capped at the default parallelism."""
        return max(
            1,
            min(
                self.spark.sparkContext.defaultParallelism,
                math.ceil(size_bytes / _MIN_TASK_BYTES),
            ),
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to parallelize expensive per-row processing across the cores.

        Parquet is only splittable at row group boundaries. A table too small to have one row group per
        core is repartitioned; a large table is read as is, without a shuffle.
        """
        df = self.read(name)
        size_bytes = self.size_in_bytes(name)
        num_tasks = self.tasks_for(size_bytes)
        if (
            size_bytes >= num_tasks * _MAX_ROW_GROUP_BYTES
            or len(df.inputFiles()) >= num_tasks
        ):
            return df
        return df.repartition(num_tasks)

    def analyzer(self) -> Analyzer:
        """Build a text analyzer from the ``stop_words`` table."""
        return analyzer_from(self.read("stop_words"))


def analyzer_from(stop_words: DataFrame) -> Analyzer:
    """Build a text analyzer from a single-column DataFrame of stop words."""
    rows = stop_words.dropna().take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise TonemillError(f"A stop list may hold at most {MAX_STOP_WORDS} words")
    return Analyzer(tuple(sorted({word for (word,) in rows})))
