"""Check that multi-stage operators return the same rows when tasks are retried."""

import subprocess
import sys
from pathlib import Path

from tests.test_retries import fail_first_attempt
from tonemill.llm.mixing import plan_mix
from tonemill.llm.queries import TRAINING_MIX
from tonemill.llm.repeated_paragraphs import remove_repeated_paragraphs
from tonemill.llm.repeated_strings import remove_repeated_strings
from tonemill.llm.simhash import near_duplicate_groups
from tonemill.session import build_session

OPERATORS = (
    near_duplicate_groups,
    remove_repeated_strings,
    remove_repeated_paragraphs,
    lambda docs: plan_mix(docs, TRAINING_MIX),
)


def _compare_runs(data_dir: str) -> None:
    spark = build_session(
        settings={"spark.master": "local[4,2]", "spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for operator in OPERATORS:
        assert sorted(operator(docs).collect()) == sorted(
            operator(fail_first_attempt(docs)).collect()
        )


def test_task_retries_do_not_change_results(tiny_tables):
    # Enabling task retries requires a separate Spark session, so run in a subprocess.
    command = [sys.executable, "-m", __name__, tiny_tables]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]


if __name__ == "__main__":
    _compare_runs(*sys.argv[1:])
