import random
from datetime import timedelta
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.samples import START, make_df, rows, make_keyword_model
from tonemill.errors import TonemillError
from tonemill.jobs.rescoring import backfill, backfill_missing_predictions
from tonemill.sources.addresses import open_collection, open_result_table
from tonemill.sources.csv_export import export_csv, read_export
from tonemill.sources.folders import Folder, NumberedFolders
from tonemill.sources.stores import (
    RESULT_SCHEMA,
    Collection,
    ConnectorStore,
    CounterTable,
    KeyedTable,
    result_table,
    current_write_timestamp,
)

KEY_VALUE_SCHEMA = "key string, value bigint"


def _make_key_value_df(spark, **values):
    return make_df(spark, list(values.items()), KEY_VALUE_SCHEMA)


def test_collection_batch_writes_are_idempotent(spark, tmp_path):
    collection = Collection(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert rows(collection.read()) == []
    collection.write(_make_key_value_df(spark, a=1), "first")
    reopened = Collection(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    reopened.write(_make_key_value_df(spark, a=1), "first")
    reopened.write(_make_key_value_df(spark, a=1), "second")
    assert rows(collection.read()) == [("a", 1), ("a", 1)]


def test_failed_write_commits_no_rows(spark, tmp_path):
    collection = Collection(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    fail_on_last_row = when(col("value") == 7, raise_error("failed")).cast("string")
    failing_df = spark.range(8).toDF("value").withColumn("key", fail_on_last_row)
    with pytest.raises(PySparkException):
        collection.write(failing_df, "batch")
    assert rows(collection.read()) == []
    collection.write(_make_key_value_df(spark, a=1), "batch")
    assert rows(collection.read()) == [("a", 1)]


def test_keyed_table_upserts_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert rows(table.read()) == []
    table.write(_make_key_value_df(spark, a=1, b=1, c=1))
    snapshot_df = table.read()
    cutoff = current_write_timestamp()
    table.write(make_df(spark, [("b", 2), ("b", 2), ("d", 2)], KEY_VALUE_SCHEMA))
    table.write(_make_key_value_df(spark, d=None))
    assert rows(table.read()) == [("a", 1), ("b", 2), ("c", 1), ("d", None)]
    after_cutoff = [
        (created_at > cutoff, updated_at > cutoff)
        for _, _, created_at, updated_at in rows(table.read_with_times())
    ]
    assert after_cutoff == [(False, False), (False, True), (False, False), (True, True)]
    assert rows(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


@pytest.mark.parametrize(("kind", "expected"), [(KeyedTable, 4), (CounterTable, 7)])
def test_writes_from_multiple_jobs_are_ordered_and_idempotent(
    spark, tmp_path, kind, expected
):
    stream_writer, other_writer = (
        kind(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]) for _ in range(2)
    )
    stream_writer.write(_make_key_value_df(spark, a=1), "first")
    other_writer.write(_make_key_value_df(spark, a=2, b=2), "second")
    stream_writer.write(_make_key_value_df(spark, a=4))
    stream_writer.write(_make_key_value_df(spark, a=2, b=2), "second")
    assert rows(other_writer.read()) == [("a", expected), ("b", 2)]


def test_write_after_many_batches_avoids_directory_listing_and_in_memory_state(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(3000):
        (tmp_path / f"batch=old-{batch_id}").mkdir()
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    monkeypatch.setattr(
        Folder, "_matches", lambda *_: pytest.fail("The folder was listed")
    )
    initial_state = repr(vars(table))
    table.write(_make_key_value_df(spark, a=1), "old-2999")
    table.write(_make_key_value_df(spark, b=2), "new")
    assert repr(vars(table)) == initial_state
    assert rows(table.read()) == [("b", 2)]


def test_numbered_folders_are_listed_only_once(spark, tmp_path, monkeypatch):
    for number in range(1000, 3000):
        (tmp_path / f"part={number:010d}").mkdir()
    writer_a, writer_b = (
        NumberedFolders(spark, str(tmp_path), "part") for _ in range(2)
    )
    assert writer_a.latest() == writer_b.latest() == 2999
    monkeypatch.setattr(
        Folder, "_matches", lambda *_: pytest.fail("The folder was listed")
    )
    added = [
        writer.add(lambda path: Folder(spark, path).create())
        for writer in (writer_a, writer_b, writer_a)
    ]
    assert added == [3000, 3001, 3002]


def test_backfill_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    stored_rows = [
        ("1", "bad", ""),
        ("2", "bad", None),
        ("3", "bad", "Positive"),
        ("4", "", None),
        ("5", "ok", "Positive"),
    ]
    table = result_table(spark, str(tmp_path))
    model = make_keyword_model(spark)
    table.write(
        make_df(
            spark,
            [(key, None, text, label, START) for key, text, label in stored_rows],
            RESULT_SCHEMA,
        )
    )
    assert rows(backfill_missing_predictions(table, model)) == [("1", ""), ("2", None)]
    assert rows(backfill_missing_predictions(table, model)) == []
    assert rows(backfill(table, model)) == [("3", "Positive"), ("4", None)]
    assert rows(backfill(table, model)) == []
    expected_labels = ["Negative", "Negative", "Negative", "", "Positive"]
    assert rows(table.read()) == [
        (key, None, text, label, START)
        for (key, text, _), label in zip(stored_rows, expected_labels)
    ]


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\x00",
        "#",
        "\\N",
        "null",
        "é",
        "👍",
        "a",
    ]
    fragments.append("\N{BYTE ORDER MARK}")

    def generate_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randrange(4)))
        )

    timestamps = [
        None,
        START,
        START + timedelta(microseconds=1),
        START - timedelta(days=30_000, microseconds=1),
    ]
    records = [
        (
            f"{generate_text()}{i}",
            generate_text(),
            generate_text(),
            generate_text(),
            rng.choice(timestamps),
        )
        for i in range(3000)
    ]
    records += [
        ("", None, None, None, None),
        ("id", "asin", "long " * 500_000, "prediction", None),
    ]
    source_df = make_df(spark, records, RESULT_SCHEMA)
    export_csv(source_df, str(tmp_path))
    assert rows(read_export(spark, str(tmp_path), RESULT_SCHEMA)) == rows(source_df)
    for file in tmp_path.glob("*.csv"):
        assert file.read_bytes().startswith(
            b"id,asin,review_text,prediction,processing_time\n"
        )


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    unrelated_file = tmp_path / "export-notes.csv"
    unrelated_file.write_text("key,value\nforeign,0\n")
    with pytest.raises(TonemillError):
        read_export(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    export_csv(_make_key_value_df(spark, a=1), str(tmp_path))
    export_csv(_make_key_value_df(spark, b=2), str(tmp_path))
    with pytest.raises(PySparkException):
        export_csv(
            spark.range(1).select(raise_error("failed").cast("string")), str(tmp_path)
        )
    assert rows(read_export(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == [("b", 2)]
    assert rows(spark.read.csv(str(tmp_path), header=True)) == [
        ("b", "2"),
        ("foreign", "0"),
    ]


def test_connector_store_supports_generic_spark_sink(spark, tmp_path):
    store = ConnectorStore(spark, "json", {"path": str(tmp_path)})
    store.write(_make_key_value_df(spark, a=1))
    store.write(_make_key_value_df(spark, b=2))
    assert rows(store.read()) == [("a", 1), ("b", 2)]


def test_replayed_batch_generates_same_keys(spark, tmp_path):
    store = ConnectorStore(spark, "json", {"path": str(tmp_path)}, generated_key="_id")
    for batch_tag in ("first", "first", "second"):
        store.write(
            make_df(spark, [("a", 1), ("a", 1), ("b", None)], KEY_VALUE_SCHEMA),
            batch_tag,
        )
    assert rows(store.read().groupBy("_id").count(), "count") == [(1,)] * 3 + [(2,)] * 3


def test_uri_scheme_selects_connector(spark):
    # The hosts are placeholders; no connection is opened.
    uri = "mongodb://store.example/shop.reviews"
    assert open_collection(spark, uri, KEY_VALUE_SCHEMA) == ConnectorStore(
        spark, "mongodb", {"connection.uri": uri}, "_id"
    )
    assert open_result_table(spark, uri).options["idFieldList"] == "id"
    table = open_collection(
        spark, "cassandra://store.example/shop.reviews", KEY_VALUE_SCHEMA
    )
    assert table.options == {
        "spark.cassandra.connection.host": "store.example",
        "keyspace": "shop",
        "table": "reviews",
    }
    with pytest.raises(TonemillError):
        open_result_table(spark, "cassandra://store.example/shop")


def test_connector_backed_keyed_table_is_created_if_not_exists():
    # The host is a placeholder, and the mock session only records calls.
    session = MagicMock()
    open_result_table(session, "cassandra://store.example/shop.reviews")
    (catalog_key, _), host_setting = (
        call.args for call in session.conf.set.call_args_list
    )
    assert host_setting == (
        f"{catalog_key}.spark.cassandra.connection.host",
        "store.example",
    )
    table_name = f"`{catalog_key.removeprefix('spark.sql.catalog.')}`.`shop`.`reviews`"
    statement = f"CREATE TABLE IF NOT EXISTS {table_name} ({RESULT_SCHEMA}) USING cassandra PARTITIONED BY (id)"
    session.sql.assert_called_once_with(statement)
