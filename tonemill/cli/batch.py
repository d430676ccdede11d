"""CLI commands for batch jobs."""

import importlib
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.cli.options import (
    MODEL_OPTION,
    TRAINING_OPTIONS,
    REJECTIONS_OPTION,
    RESULT_TABLE_OPTION,
    TOPIC_OPTION,
    build_analyzer,
    command,
    optional,
    build_training_config,
    open_rejections_store,
    required,
)
from tonemill.errors import TonemillError
from tonemill.jobs import feeding, holdout, modelling, rescoring
from tonemill.jobs.loading import INVALID_FILE_SCHEMA, load_training_reviews
from tonemill.learning.storage import LIVE, load_catalog_model, load_model, save_model
from tonemill.operators.json_lines import validate_files
from tonemill.operators.metrics import class_report, report_averages
from tonemill.operators.splitting import TEST
from tonemill.session import materialize
from tonemill.sources.addresses import open_result_table, open_topic
from tonemill.sources.csv_export import export_csv
from tonemill.sources.review_files import (
    read_lines,
    read_whole_files,
    find_skipped_files,
)
from tonemill.sources.stores import RESULT_COLUMNS, result_table
from tonemill.sources.tables import Tables

PREVIEW_ROWS = 100

_FILES_OPTION = required(
    "--input", "JSON-lines files with asin, reviewText and overall"
)
_REVIEWS_OPTION = required(
    "--input", "Parquet table with review_id, asin, review_text and overall"
)
_TABLES_OPTION = required("--tables", "folder of Parquet tables")
_OUTPUT_OPTION = optional(
    "--output",
    f"new Parquet folder for the whole result; without it, {PREVIEW_ROWS} rows are shown",
)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


def _read_training_reviews(spark: SparkSession, options: Namespace) -> DataFrame:
    rejections_store = open_rejections_store(spark, options, INVALID_FILE_SCHEMA)
    return load_training_reviews(
        read_lines(spark, options.input),
        rejections_store,
        find_skipped_files(spark, options.input),
    )


@command(_FILES_OPTION, _OUTPUT_OPTION)
def validate(spark: SparkSession, options: Namespace) -> None:
    """Validate each training file and report where loading would fail."""
    validation_df = validate_files(read_lines(spark, options.input))
    _write_or_show(
        validation_df.unionByName(
            find_skipped_files(spark, options.input), allowMissingColumns=True
        ),
        options,
    )


@command(
    _FILES_OPTION,
    required("--training", "new folder for the JSON-lines files to train on"),
    required("--replay", "new folder for the held-out JSON array files"),
    REJECTIONS_OPTION,
)
def hold_out(spark: SparkSession, options: Namespace) -> None:
    """Split a review dump into training files and held-out files to publish."""
    lines = read_lines(spark, options.input)
    skipped_files = find_skipped_files(spark, options.input)
    rejections_store = open_rejections_store(spark, options, INVALID_FILE_SCHEMA)
    holdout.write_holdout(
        lines, options.training, options.replay, rejections_store, skipped_files
    )


@command(_FILES_OPTION, MODEL_OPTION, REJECTIONS_OPTION, *TRAINING_OPTIONS)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model on JSON-lines files, save it, and report test set metrics."""
    reviews = _read_training_reviews(spark, options)
    analyzer = build_analyzer(spark, options)
    scored_df = modelling.train_and_save(
        reviews, options.model, analyzer, build_training_config(options)
    )
    report = materialize(class_report(scored_df.filter(col("split") == TEST)))
    report.orderBy("label").show()
    report_averages(report).show()


@command(
    _FILES_OPTION, MODEL_OPTION, REJECTIONS_OPTION, _OUTPUT_OPTION, *TRAINING_OPTIONS
)
def compare(spark: SparkSession, options: Namespace) -> None:
    """Train the logistic model and a linear SVM, report metrics for both, and save the logistic model."""
    reviews = _read_training_reviews(spark, options)
    analyzer = build_analyzer(spark, options)
    report = modelling.compare_and_save(
        reviews, options.model, analyzer, build_training_config(options)
    )
    _write_or_show(report.orderBy("model", "label"), options)


@command(_FILES_OPTION, MODEL_OPTION, REJECTIONS_OPTION, *TRAINING_OPTIONS)
def promote(spark: SparkSession, options: Namespace) -> None:
    """Train a new model and promote it if it outperforms the current one on the test set."""
    live_model = load_model(spark, options.model)
    reviews = _read_training_reviews(spark, options)
    analyzer = build_analyzer(spark, options)
    result = modelling.train_and_promote_if_better(
        reviews, live_model, options.model, analyzer, build_training_config(options)
    )
    print(
        "The new model was promoted."
        if result.promoted
        else f"Model {live_model.name} stays."
    )


@command(
    _TABLES_OPTION,
    optional("--name", "the model's name in the tables", default=LIVE),
    MODEL_OPTION,
)
def import_model(spark: SparkSession, options: Namespace) -> None:
    """Import a model from the sentiment_models, model_terms and stop_words tables."""
    save_model(
        load_catalog_model(Tables(spark, options.tables), options.name), options.model
    )


@command(
    MODEL_OPTION, required("--input", "Parquet table with review_text"), _OUTPUT_OPTION
)
def predict(spark: SparkSession, options: Namespace) -> None:
    """Add a label and class probabilities to every row of a table."""
    _write_or_show(
        load_model(spark, options.model).predict(spark.read.parquet(options.input)),
        options,
    )


@command(MODEL_OPTION, required("--text", "one or more texts", nargs="+"))
def try_model(spark: SparkSession, options: Namespace) -> None:
    """Show the current model's predictions for the given texts."""
    texts_df = spark.createDataFrame(
        [(text,) for text in options.text], "review_text string"
    )
    load_model(spark, options.model).predict(texts_df).show(
        len(options.text), truncate=False
    )


@command(
    required("--input", "files that each hold one JSON array"),
    TOPIC_OPTION,
    REJECTIONS_OPTION,
)
def publish_files(spark: SparkSession, options: Namespace) -> None:
    """Publish every element of JSON array files as an unkeyed message."""
    rejections_store = open_rejections_store(
        spark, options, feeding.UNREADABLE_FILE_SCHEMA
    )
    files = read_whole_files(spark, options.input)
    skipped_files = find_skipped_files(spark, options.input)
    feeding.feed_replay_files(
        files, open_topic(spark, options.topic), rejections_store, skipped_files
    )


@command(required("--input", "Parquet table with page_id and html"), TOPIC_OPTION)
def publish_pages(spark: SparkSession, options: Namespace) -> None:
    """Publish the reviews on stored product pages, keyed by product."""
    feeding.feed_pages(
        spark.read.parquet(options.input), open_topic(spark, options.topic)
    )


@command(_REVIEWS_OPTION, TOPIC_OPTION)
def publish_reviews(spark: SparkSession, options: Namespace) -> None:
    """Publish a review table as unkeyed messages."""
    feeding.publish_review_rows(
        spark.read.parquet(options.input), open_topic(spark, options.topic)
    )


@command(RESULT_TABLE_OPTION, required("--output", "folder of the export"))
def export(spark: SparkSession, options: Namespace) -> None:
    """Export the keyed result table as CSV files, overwriting the previous export."""
    export_csv(
        open_result_table(spark, options.table).read().select(*RESULT_COLUMNS),
        options.output,
    )


@command(RESULT_TABLE_OPTION, MODEL_OPTION)
def repair(spark: SparkSession, options: Namespace) -> None:
    """Score the stored rows that have text but no prediction."""
    changes = rescoring.backfill_missing_predictions(
        open_result_table(spark, options.table), load_model(spark, options.model)
    )
    print(f"Repaired {changes.count()} rows.")


@command(RESULT_TABLE_OPTION, MODEL_OPTION)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Rescore all stored rows with the current model and upsert the changed labels."""
    changes = rescoring.backfill(
        open_result_table(spark, options.table), load_model(spark, options.model)
    )
    print(f"Changed {changes.count()} rows.")


@command(RESULT_TABLE_OPTION, required("--output", "folder of the new table"))
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a result table into a new one containing only the current rows, for faster reads."""
    result_table(spark, options.output).write(
        open_result_table(spark, options.table).read()
    )


@command(
    required("--name", "a query in tonemill.plans, such as evaluation.class_report"),
    _TABLES_OPTION,
    _OUTPUT_OPTION,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    module_name, _, query_name = options.name.partition(".")
    try:
        query_fn = getattr(
            importlib.import_module(f"tonemill.plans.{module_name}"), query_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise TonemillError(f"There is no query {options.name}") from error
    _write_or_show(query_fn(spark, options.tables), options)


COMMANDS = (
    validate,
    hold_out,
    train,
    compare,
    promote,
    import_model,
    predict,
    try_model,
    publish_files,
    publish_pages,
    publish_reviews,
    export,
    repair,
    backfill,
    compact,
    query,
)
