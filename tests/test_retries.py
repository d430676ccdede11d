"""Tests that task retries do not change results."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.samples import rows
from tonemill.functions.text import Analyzer
from tonemill.jobs.feeding import publish_review_rows
from tonemill.jobs.modelling import train_and_save
from tonemill.session import build_session
from tonemill.sources.tables import Tables
from tonemill.sources.topics import FolderTopic


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits half of its first Arrow batch."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("Made-up loss of a task")
            yield batch

    return df.repartition(2).mapInArrow(inject_failure, df.schema)


def _compare_runs(data_dir: str, output_dir: str) -> None:
    spark = build_session(
        settings={"spark.master": "local[4,2]", "spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    reviews_df = Tables(spark, data_dir).read("reviews")
    results = []
    for run_name, source_df in (
        ("calm", reviews_df),
        ("rough", fail_first_attempt(reviews_df)),
    ):
        topic = FolderTopic(spark, f"{output_dir}/{run_name}/topic")
        publish_review_rows(source_df, topic)
        scored_df = train_and_save(
            source_df, f"{output_dir}/{run_name}/model", Analyzer()
        )
        results.append(
            (
                rows(topic.read(), "msg_value"),
                rows(scored_df, "review_id", "split", "prediction"),
            )
        )
    assert results[0] == results[1]


def test_publishing_and_training_recover_from_task_failures(tiny_tables, tmp_path):
    # Enabling task retries requires a dedicated SparkSession.
    command = [sys.executable, "-m", __name__, tiny_tables, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]


if __name__ == "__main__":
    _compare_runs(*sys.argv[1:])
