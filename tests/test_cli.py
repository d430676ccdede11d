import json
import subprocess
import sys

import pytest

from tests.samples import (
    make_df,
    make_page_html,
    make_review_html,
    rows,
    make_keyword_model,
)
from tonemill import cli
from tonemill.learning.storage import load_model, save_model
from tonemill.operators.python_model import KeywordModel
from tonemill.sources.stores import result_table
from tonemill.sources.tables import SCHEMAS
from tonemill.streaming.learning import frequency_table

REVIEWS = [
    {"asin": "A", "reviewText": f"The {product} is {word}", "overall": rating}
    for word, rating in (("bad", 1), ("okay", 3), ("good", 5))
    for product in ("lamp", "cable", "kettle", "tent", "clock")
]

OWN_MODEL = KeywordModel({"Negative": ["lamp"]})


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/sound.jsonl").write_text(
        "".join(json.dumps(review) + "\r\n" for review in REVIEWS)
    )
    # Deliberately truncated.
    (tmp_path / "lines/cut.jsonl").write_text('{"asin": "A", "revi')
    (tmp_path / "replay.json").write_text(json.dumps(REVIEWS, indent=2))
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_end_to_end_from_training_to_export(spark, run, tmp_path, capsys):
    assert run("train --input @lines --model @model --rejections @rejected") == 0
    assert rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "first_bad_line", "status"
    ) == [(1, "bad_line")]
    assert run("publish-files --input @replay.json --topic @topic") == 0
    stream_args = "--topic @topic --checkpoint @checkpoint --from-earliest --once"
    assert (
        run(
            f"score --model @model --collection @collection --table @table {stream_args}"
        )
        == 0
    )
    assert run("compact --table @table --output @compacted") == 0
    labels = {"bad": "Negative", "okay": "Neutral", "good": "Positive"}
    expected = sorted(
        (review["reviewText"], labels[review["reviewText"].split()[-1]])
        for review in REVIEWS
    )
    assert (
        rows(spark.read.parquet(f"{tmp_path}/collection"), "reviewText", "prediction")
        == expected
    )
    assert (
        rows(
            result_table(spark, f"{tmp_path}/compacted").read(),
            "review_text",
            "prediction",
        )
        == expected
    )

    assert (
        run("repair --table @table --model @model")
        == run("backfill --table @table --model @model")
        == 0
    )
    assert run("export --table @table --output @export") == 0
    repair_output, backfill_output = capsys.readouterr().out.splitlines()[-2:]
    assert (repair_output, backfill_output) == ("Repaired 0 rows.", "Changed 0 rows.")
    assert sum(
        len(file.read_text().splitlines()) - 1 for file in tmp_path.glob("export/*.csv")
    ) == len(REVIEWS)


@pytest.mark.parametrize(
    "command",
    ["publish-files --topic @topic", "hold-out --training @train --replay @replay"],
)
def test_reports_all_rejected_files_including_those_spark_skips(
    spark, run, tmp_path, command
):
    # Deliberately invalid files.
    invalid_files = {f"bad{index}": "{" for index in range(48)} | {
        "empty": "",
        "_hidden": "[]",
    }
    for name, text in (invalid_files | {"_SUCCESS": ""}).items():
        (tmp_path / "lines" / name).write_text(text)
    assert run(f"{command} --input @lines --rejections @rejected") == 0
    rejections = rows(spark.read.parquet(f"{tmp_path}/rejected"), "file_name", "status")
    reasons = {name.rpartition("/")[2]: status for name, status in rejections}
    assert set(reasons) - {"sound.jsonl"} == {*invalid_files, "cut.jsonl"}
    assert (reasons["empty"], reasons["_hidden"]) == ("empty_file", "hidden_name")


def test_score_with_python_model(spark, run, tmp_path):
    assert run("publish-files --input @replay.json --topic @topic") == 0
    stream_args = "--topic @topic --checkpoint @checkpoint --from-earliest --once"
    assert (
        run(
            f"score --python-model {__name__}:OWN_MODEL --collection @collection {stream_args}"
        )
        == 0
    )
    counts_df = (
        spark.read.parquet(f"{tmp_path}/collection").groupBy("prediction").count()
    )
    assert rows(counts_df) == [("Negative", 3), ("Positive", 12)]


@pytest.mark.parametrize(
    ("option", "folder", "in_files", "on_screen"),
    [
        ("", "checkpoint/console", 15, 0),
        ("--console-folder @shown", "shown", 15, 0),
        ("--local-console", "checkpoint/console", 0, 15),
        ("--console-rows 2", "checkpoint/console", 0, 2),
    ],
)
def test_collects_rows_for_console_output_only_on_request(
    run, tmp_path, capsys, option, folder, in_files, on_screen
):
    assert run("publish-files --input @replay.json --topic @topic") == 0
    stream_args = "--topic @topic --checkpoint @checkpoint --from-earliest --once"
    assert run(f"score --python-model {__name__}:OWN_MODEL {stream_args} {option}") == 0
    assert (
        sum(
            part_file.read_text().count("|A|")
            for part_file in tmp_path.glob(f"{folder}/batch=*/part-*")
        )
        == in_files
    )
    assert capsys.readouterr().out.count("|A|") == on_screen


MODEL_SOURCE = """
import pickle, sys
from wording import label

class Model:
    def predict(self, texts):
        return [label(self.word in text) for text in texts]

if __name__ == "__main__":
    model = Model()
    model.word = "tent"
    sys.stdout.buffer.write(pickle.dumps(model))
"""


def test_scoring_starts_only_if_model_file_loads(spark, run, tmp_path):
    (tmp_path / "made.py").write_text(MODEL_SOURCE)
    (tmp_path / "wording.py").write_text(
        "def label(found): return 'Negative' if found else 'Neutral'"
    )
    pickled_model = subprocess.run(
        [sys.executable, tmp_path / "made.py"], capture_output=True, check=True
    ).stdout
    # All but the first are deliberately invalid.
    for name, content in {
        "whole": pickled_model,
        "empty": b"",
        "cut": pickled_model[:-5],
        "number": b"I1\n.",
    }.items():
        (tmp_path / f"{name}.pkl").write_bytes(content)
    assert run("publish-files --input @replay.json --topic @topic") == 0
    score_command = "score --collection @collection --topic @topic --checkpoint @checkpoint --from-earliest --once"
    assert run(f"{score_command} --model-file @whole.pkl") == 1
    for name in ("absent", "empty", "cut", "number"):
        assert (
            run(
                f"{score_command} --model-file @{name}.pkl --model-source @made.py @wording.py"
            )
            == 1
        )
    assert (
        not (tmp_path / "checkpoint").exists()
        and not (tmp_path / "collection").exists()
    )
    assert (
        run(
            f"{score_command} --model-file @whole.pkl --model-source @made.py @wording.py"
        )
        == 0
    )
    counts_df = (
        spark.read.parquet(f"{tmp_path}/collection").groupBy("prediction").count()
    )
    assert rows(counts_df) == [("Negative", 3), ("Neutral", 12)]


def test_compare_and_promote_commands(run, capsys):
    assert run("compare --input @lines --model @model") == 0
    assert run("promote --input @lines --model @model --no-rebalance") == 0
    assert run("try-model --model @model --text BAD!") == 0
    stdout = capsys.readouterr().out
    assert (
        "|svm " in stdout
        and "Model v0 stays." in stdout
        and "|BAD!       |Negative" in stdout
    )


def test_imported_model_predictions_match_query_output(
    spark, run, tmp_path, tiny_tables
):
    assert run(f"import-model --tables {tiny_tables} --model @model") == 0
    assert (
        run(
            f"predict --model @model --input {tiny_tables}/reviews.parquet --output @predicted"
        )
        == 0
    )
    assert (
        run(
            f"query --name evaluation.predict_batch --tables {tiny_tables} --output @queried"
        )
        == 0
    )
    query_df = spark.read.parquet(f"{tmp_path}/queried")
    assert rows(spark.read.parquet(f"{tmp_path}/predicted"), *query_df.columns) == rows(
        query_df
    )


def test_file_source_streaming_commands(spark, run, tmp_path):
    save_model(make_keyword_model(spark), f"{tmp_path}/model")
    pages_df = make_df(
        spark,
        [(page_id, make_page_html("A", make_review_html("bad"))) for page_id in (1, 2)],
        "page_id bigint, html string",
    )
    pages_df.write.parquet(f"{tmp_path}/pages")
    assert (
        run(
            "score-pages --input @pages --model @model --output @reviews --checkpoint @one --once"
        )
        == 0
    )
    assert run("ingest --input @lines --output @training --checkpoint @two --once") == 0
    assert run("publish-pages --input @pages --topic @topic") == 0
    stream_args = "--topic @topic --checkpoint @three --from-earliest --once"
    assert (
        run(f"monitor --kind products --model @model --output @counts {stream_args}")
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/reviews"), "prediction") == [
        ("Negative",)
    ]
    assert spark.read.parquet(f"{tmp_path}/training").count() == len(REVIEWS)
    assert rows(spark.read.parquet(f"{tmp_path}/counts"), "asin", "negative") == [
        ("A", 2)
    ]


def test_update_idf_and_retrain_from_topic(spark, run, tmp_path):
    corpus = [(review_id, *review.values()) for review_id, review in enumerate(REVIEWS)]
    make_df(spark, corpus, SCHEMAS["reviews"]).write.parquet(f"{tmp_path}/corpus")
    assert run("publish-reviews --input @corpus --topic @topic") == 0
    stream_args = "--corpus @corpus --topic @topic --from-earliest --once"
    assert run(f"update-idf --output @frequencies --checkpoint @one {stream_args}") == 0
    assert (
        run(f"retrain --rated @rated --model @model --checkpoint @two {stream_args}")
        == 0
    )
    assert (
        dict(rows(frequency_table(spark, f"{tmp_path}/frequencies").read()))["lamp"]
        == 6
    )
    assert load_model(spark, f"{tmp_path}/model").vocabulary.size == 8


@pytest.mark.parametrize(
    "line",
    [
        "score --model @absent --topic @lines --checkpoint @checkpoint",
        "score --model @model --topic @absent --checkpoint @checkpoint",
        "score --python-model absent:model --topic @lines --checkpoint @checkpoint",
        "validate --input @absent",
        "query --name text.absent --tables @lines",
    ],
)
def test_missing_resource_exits_with_error(spark, run, tmp_path, line):
    save_model(make_keyword_model(spark), f"{tmp_path}/model")
    assert run(line) == 1
