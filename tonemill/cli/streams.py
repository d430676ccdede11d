"""CLI commands for streaming jobs, which run continuously or, with ``--once``, until caught up."""

import pkgutil
from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from tonemill.cli.options import (
    MODEL_OPTION,
    TRAINING_OPTIONS,
    REJECTIONS_OPTION,
    STOP_WORDS_OPTION,
    TOPIC_OPTION,
    build_analyzer,
    command,
    optional,
    build_training_config,
    open_rejections_store,
    required,
    switch,
)
from tonemill.errors import ModelNotFoundError, TonemillError
from tonemill.jobs.loading import INVALID_FILE_SCHEMA
from tonemill.learning.model import Classifier
from tonemill.learning.storage import load_model
from tonemill.learning.training import with_sentiment
from tonemill.operators.python_model import PythonClassifier
from tonemill.operators.vocabulary import document_frequencies
from tonemill.sources.addresses import open_collection, open_result_table, open_topic
from tonemill.sources.model_files import load_model_file
from tonemill.sources.review_files import read_line_stream
from tonemill.sources.stores import Collection
from tonemill.sources.topics import Subscription, Topic
from tonemill.streaming import scorer
from tonemill.streaming.ingest import TRAINING_SCHEMA, ingest_training_reviews
from tonemill.streaming.learning import (
    RATED_SCHEMA,
    frequency_table,
    retrain_continuously,
    update_frequencies,
)
from tonemill.streaming.monitors import (
    HOURLY_SCHEMA,
    MONITORS,
    run_finalized_hourly_counts,
    run_monitor,
)
from tonemill.streaming.page_feed import PAGE_REVIEW_SCHEMA, score_new_reviews
from tonemill.streaming.runner import StreamSettings

_STREAM_OPTIONS = (
    required("--checkpoint", "folder in which the stream keeps its progress"),
    optional("--interval", "time between batches", default=StreamSettings.interval),
    switch("--once", "work off what has arrived, then stop"),
    optional(
        "--restarts",
        "failures after which to resume",
        type=int,
        default=StreamSettings.restarts,
    ),
)
_SUBSCRIBER_OPTIONS = (
    TOPIC_OPTION,
    *_STREAM_OPTIONS,
    switch(
        "--from-earliest", "at the first start, also read what the topic already holds"
    ),
    switch("--fail-on-data-loss", "stop instead of passing over lost offsets"),
    optional(
        "--batch-limit", "most records (Kafka) or files (folder) per batch", type=int
    ),
)
_OUTPUT_OPTION = required("--output", "folder of the table that the stream maintains")
_CORPUS_HELP = "Parquet table with review_id, review_text and overall"


def _build_stream_settings(options: Namespace) -> StreamSettings:
    return StreamSettings(
        options.checkpoint, None if options.once else options.interval, options.restarts
    )


def _open_subscribed_topic(spark: SparkSession, options: Namespace) -> Topic:
    subscription = Subscription(
        not options.from_earliest, options.fail_on_data_loss, options.batch_limit
    )
    return open_topic(spark, options.topic, subscription)


def _load_serving_model(
    spark: SparkSession, options: Namespace
) -> Classifier | scorer.ModelReloader:
    if sum(map(bool, (options.model, options.model_file, options.python_model))) != 1:
        raise TonemillError("Give one of --model, --model-file and --python-model")
    if options.model_file:
        return load_model_file(spark, options.model_file, options.model_source or ())
    if options.model:
        return (
            scorer.ModelReloader(spark, options.model)
            if options.follow_model
            else load_model(spark, options.model)
        )
    try:
        model = pkgutil.resolve_name(options.python_model)
        if not hasattr(model, "predict"):
            # Call the loader now to fail fast rather than on the first micro-batch.
            model()
    except Exception as error:
        raise ModelNotFoundError(
            f"Cannot load {options.python_model}: {error}"
        ) from error
    return PythonClassifier(model, options.python_model)


@command(
    optional("--model", "folder of the model's versions"),
    optional("--model-file", "instead, a pickled object with predict(texts)"),
    optional(
        "--model-source",
        "the Python files that define the classes in --model-file",
        nargs="+",
    ),
    optional(
        "--python-model",
        "instead, module:name of an object with predict(texts) or of a function that loads one",
    ),
    *_SUBSCRIBER_OPTIONS,
    optional(
        "--collection",
        "where to append results: mongodb://host/database.collection, or a folder",
    ),
    optional(
        "--table",
        "where to upsert results: cassandra://host/keyspace.table, or a folder",
    ),
    optional("--quarantine", "where to keep invalid records"),
    optional(
        "--console-folder",
        "where the executors print all rows as text; by default <checkpoint>/console",
    ),
    switch("--local-console", "instead, fetch all rows and print them on the screen"),
    optional(
        "--console-rows",
        "instead, print so many rows of a batch on the screen; 0 prints nothing",
        type=int,
    ),
    switch(
        "--traced",
        "store partition, offset and model name with each result in the collection",
    ),
    switch("--follow-model", "take up new versions of the model without a stop"),
)
def score(spark: SparkSession, options: Namespace) -> None:
    """Score the review topic with a saved model or a custom Python model."""
    model = _load_serving_model(spark, options)
    topic = _open_subscribed_topic(spark, options)
    sinks = []
    if options.collection:
        schema = scorer.TRACED_SCHEMA if options.traced else scorer.DOCUMENT_SCHEMA
        sinks.append(
            scorer.documents(
                open_collection(spark, options.collection, schema), options.traced
            )
        )
    if options.table:
        sinks.append(
            scorer.build_result_sink(
                open_result_table(spark, options.table), topic.name
            )
        )
    if options.quarantine:
        sinks.append(
            scorer.quarantine(
                open_collection(spark, options.quarantine, scorer.QUARANTINE_SCHEMA)
            )
        )
    if options.console_rows is None and not options.local_console:
        sinks.append(
            scorer.documents(
                scorer.TextFileWriter(
                    options.console_folder or f"{options.checkpoint}/console"
                )
            )
        )
    elif options.console_rows != 0:
        sinks.append(scorer.documents(scorer.ConsoleWriter(options.console_rows)))
    if not sinks:
        raise TonemillError(
            "The results would go nowhere: give --collection, --table or --console-rows"
        )
    scorer.run_scorer(topic, model, sinks, _build_stream_settings(options))


@command(
    required("--kind", "what to count", choices=list(MONITORS)),
    MODEL_OPTION,
    _OUTPUT_OPTION,
    *_SUBSCRIBER_OPTIONS,
)
def monitor(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of counts or alerts over the scored topic."""
    model = load_model(spark, options.model)
    run_monitor(
        MONITORS[options.kind],
        _open_subscribed_topic(spark, options),
        model,
        options.output,
        _build_stream_settings(options),
    )


@command(
    MODEL_OPTION,
    _OUTPUT_OPTION,
    optional("--lateness", "minutes a record may be late", type=int, default=60),
    *_SUBSCRIBER_OPTIONS,
)
def close_hours(spark: SparkSession, options: Namespace) -> None:
    """Append each hourly window's counts once, after the window closes."""
    model = load_model(spark, options.model)
    hourly_store = open_collection(spark, options.output, HOURLY_SCHEMA)
    run_finalized_hourly_counts(
        _open_subscribed_topic(spark, options),
        model,
        hourly_store,
        _build_stream_settings(options),
        timedelta(minutes=options.lateness),
    )


@command(
    required("--input", "folder in which Parquet files with html arrive"),
    MODEL_OPTION,
    _OUTPUT_OPTION,
    *_STREAM_OPTIONS,
)
def score_pages(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate and score the reviews on incoming product pages."""
    model = load_model(spark, options.model)
    review_store = open_collection(spark, options.output, PAGE_REVIEW_SCHEMA)
    pages = spark.readStream.schema("html string").parquet(
        options.input, recursiveFileLookup=True
    )
    score_new_reviews(pages, model, review_store, _build_stream_settings(options))


@command(
    required("--input", "folder in which JSON-lines files arrive"),
    _OUTPUT_OPTION,
    REJECTIONS_OPTION,
    *_STREAM_OPTIONS,
)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest each incoming JSON-lines file into the labelled training table once."""
    table = open_collection(spark, options.output, TRAINING_SCHEMA)
    rejections_store = open_rejections_store(spark, options, INVALID_FILE_SCHEMA)
    ingest_training_reviews(
        read_line_stream(spark, options.input),
        table,
        _build_stream_settings(options),
        rejections_store,
    )


@command(
    _OUTPUT_OPTION,
    optional("--corpus", f"{_CORPUS_HELP}, to be counted once"),
    STOP_WORDS_OPTION,
    *_SUBSCRIBER_OPTIONS,
)
def update_idf(spark: SparkSession, options: Namespace) -> None:
    """Update document frequencies incrementally as messages arrive."""
    analyzer = build_analyzer(spark, options)
    frequency_store = frequency_table(spark, options.output)
    if options.corpus and not frequency_store.has("corpus"):
        frequency_store.write(
            document_frequencies(spark.read.parquet(options.corpus), analyzer), "corpus"
        )
    update_frequencies(
        _open_subscribed_topic(spark, options),
        frequency_store,
        analyzer,
        _build_stream_settings(options),
    )


@command(
    required("--corpus", _CORPUS_HELP),
    required("--rated", "folder in which rated messages are gathered"),
    optional(
        "--min-growth",
        "share by which the data must grow before the next training",
        type=float,
        default=0.0,
    ),
    MODEL_OPTION,
    *_SUBSCRIBER_OPTIONS,
    *TRAINING_OPTIONS,
)
def retrain(spark: SparkSession, options: Namespace) -> None:
    """Retrain and save a new model version as rated messages arrive."""
    config = build_training_config(options)
    analyzer = build_analyzer(spark, options)
    corpus = with_sentiment(spark.read.parquet(options.corpus), config.keep_unrated)
    topic = _open_subscribed_topic(spark, options)
    rated_store = Collection(spark, options.rated, RATED_SCHEMA)
    retrain_continuously(
        topic,
        corpus,
        rated_store,
        options.model,
        analyzer,
        _build_stream_settings(options),
        config,
        options.min_growth,
    )


COMMANDS = (score, monitor, close_hours, score_pages, ingest, update_idf, retrain)
