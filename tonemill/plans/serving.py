"""Streaming scoring over a replay of the captured topic, including restart and rollout simulations."""

from contextlib import ExitStack
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tonemill.jobs.modelling import label_and_split
from tonemill.learning.storage import (
    CANDIDATE,
    LIVE,
    load_catalog_model,
    load_model,
    save_model,
)
from tonemill.learning.training import (
    WITHOUT_REBALANCING,
    Recipe,
    pretokenize_reviews,
    train_model,
    with_sentiment,
)
from tonemill.operators.messages import RECORD_KEY, deduplicate_records
from tonemill.operators.offsets import with_arrival_period
from tonemill.operators.oversampling import class_sizes
from tonemill.operators.python_model import KeywordModel, PythonClassifier
from tonemill.plans import sql_parts as sql
from tonemill.plans.evaluation import BASELINE_KEYWORDS, KEYWORD_LABEL
from tonemill.plans.rehearsal import StreamHarness
from tonemill.sources.stores import RESULT_COLUMNS, Store, current_write_timestamp
from tonemill.streaming.learning import RATED_SCHEMA, retrain_continuously
from tonemill.streaming.runner import start_stream
from tonemill.streaming.scorer import (
    DOCUMENT_SCHEMA,
    QUARANTINE_SCHEMA,
    TRACED_SCHEMA,
    ModelReloader,
    TextFileWriter,
    documents,
    build_result_sink,
    quarantine,
    run_scorer,
    start_scorer,
)

FIRST_START = datetime(2024, 3, 6, tzinfo=UTC)
ROLLOUT = datetime(2024, 3, 8, tzinfo=UTC)

_SCORED = sql.with_predictions(sql.VALID_MESSAGES)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the live model and return the stored results, also writing each batch to text files."""
    harness = StreamHarness(spark, data_dir)
    model = load_catalog_model(harness.tables)
    results = harness.collection("results", DOCUMENT_SCHEMA)
    sinks = [documents(results), documents(TextFileWriter(harness.path("console")))]
    run_scorer(harness.replay_capture(), model, sinks, harness.settings())
    return results.read()


UNTIMED_RESULTS_SQL = (
    f"SELECT asin, review_text AS reviewText, prediction FROM {_SCORED}"
)


def stream_score_python_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with a Python model (the keyword baseline)."""
    harness = StreamHarness(spark, data_dir)
    model = PythonClassifier(KeywordModel(BASELINE_KEYWORDS))
    results = harness.collection("results", TRACED_SCHEMA)
    run_scorer(
        harness.replay_capture(),
        model,
        [documents(results, traced=True)],
        harness.settings(),
    )
    return results.read().select(*RECORD_KEY, "asin", "prediction")


KEYWORD_RESULTS_SQL = f"SELECT partition_no, msg_offset, asin, {KEYWORD_LABEL} AS prediction FROM {sql.VALID_MESSAGES}"


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records quarantined by the scorer, with their raw payload and rejection reason."""
    harness = StreamHarness(spark, data_dir)
    model = load_catalog_model(harness.tables)
    results = harness.collection("results", DOCUMENT_SCHEMA)
    rejected = harness.collection("quarantine", QUARANTINE_SCHEMA)
    run_scorer(
        harness.replay_capture(),
        model,
        [documents(results), quarantine(rejected)],
        harness.settings(),
    )
    return rejected.read()


QUARANTINE_SQL = f"""
SELECT partition_no, msg_offset, sent_at, status AS reason, msg_value
FROM {sql.DECODED_MESSAGES} WHERE status <> 'valid'"""


def upsert_keyed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored records into a copy of the result table, marking each row as inserted, updated or kept."""
    harness = StreamHarness(spark, data_dir)
    model = load_catalog_model(harness.tables)
    table = harness.copy_of_results()
    start_time = current_write_timestamp()
    run_scorer(
        harness.replay_capture(), model, [build_result_sink(table)], harness.settings()
    )
    origin = when(col("first_write") > start_time, "inserted").when(
        col("last_write") > start_time, "updated"
    )
    return table.read_with_times().select(
        *RESULT_COLUMNS, origin.otherwise("kept").alias("origin")
    )


UNTIMED_KEYED_RESULTS_SQL = f"""
WITH written AS (SELECT DISTINCT {sql.RECORD_ID} AS id, asin, review_text, prediction FROM {_SCORED})
SELECT *, CASE WHEN id IN (SELECT id FROM stored_results) THEN 'updated' ELSE 'inserted' END AS origin FROM written
UNION ALL SELECT id, asin, review_text, prediction, 'kept' FROM stored_results ANTI JOIN written USING (id)"""


class FailOnceStore:
    """Store wrapper for recovery testing that fails after its first write, before the batch is committed."""

    def __init__(self, store: Store):
        self._store = store
        self._crashed = False

    def write(self, df: DataFrame, tag: str | None = None) -> None:
        self._store.write(df, tag)
        if not self._crashed:
            self._crashed = True
            raise RuntimeError("Recovery drill: failing after a batch was stored")


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a stop, a restart and a crash, then count the stored copies of each record."""
    harness = StreamHarness(spark, data_dir)
    model = load_catalog_model(harness.tables)
    results = harness.collection("results", TRACED_SCHEMA)
    first_period, *later_periods = harness.capture_in_periods()
    run_scorer(
        harness.arrive(first_period),
        model,
        [documents(results, traced=True)],
        harness.settings(),
    )
    run_scorer(
        harness.arrive(*later_periods),
        model,
        [documents(FailOnceStore(results), traced=True)],
        harness.settings(),
    )
    return (
        results.read()
        .groupBy(*RECORD_KEY, "asin", "prediction")
        .agg(count("*").alias("copies"))
    )


STORED_COPIES_SQL = f"SELECT partition_no, msg_offset, asin, prediction, count(*) AS copies FROM {_SCORED} GROUP BY ALL"


def stream_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_START
) -> DataFrame:
    """Return the results of a scorer that starts from the latest offsets at ``first_start`` and later restarts."""
    harness = StreamHarness(spark, data_dir, from_latest=True)
    model = load_catalog_model(harness.tables)
    results = harness.collection("results", TRACED_SCHEMA)
    records = with_arrival_period(
        harness.tables.spread("review_messages"), [first_start]
    )
    for period in (0, 1):
        topic = harness.arrive(records.filter(col("period") == period).drop("period"))
        run_scorer(topic, model, [documents(results, traced=True)], harness.settings())
    return deduplicate_records(results.read(), "asin", "prediction")


RESULTS_SINCE_START_SQL = f"""
SELECT DISTINCT partition_no, msg_offset, asin, prediction FROM {_SCORED} AS scored
WHERE msg_offset >= (SELECT min(msg_offset) FROM review_messages
                     WHERE partition_no = scored.partition_no AND epoch(sent_at) >= {FIRST_START.timestamp()})"""


def stream_model_switch(
    spark: SparkSession, data_dir: str, rollout_time: datetime = ROLLOUT
) -> DataFrame:
    """Simulate a rollout: stop the scorer at ``rollout_time`` and resume from its checkpoint with the candidate model."""
    harness = StreamHarness(spark, data_dir)
    records = harness.tables.spread("review_messages")
    results = harness.collection("results", TRACED_SCHEMA)
    before_rollout = col("sent_at") < lit(rollout_time)
    for model_name, condition in ((LIVE, before_rollout), (CANDIDATE, ~before_rollout)):
        model = load_catalog_model(harness.tables, model_name)
        topic = harness.arrive(records.filter(condition))
        run_scorer(topic, model, [documents(results, traced=True)], harness.settings())
    return results.read().select(*RECORD_KEY, "asin", "model_name", "prediction")


ROLLOUT_RESULTS_SQL = f"""
SELECT partition_no, msg_offset, asin, 'live' AS model_name, prediction
FROM {_SCORED} WHERE epoch(sent_at) < {ROLLOUT.timestamp()}
UNION ALL SELECT partition_no, msg_offset, asin, 'candidate', prediction
FROM {sql.with_predictions(sql.VALID_MESSAGES, "candidate")} WHERE epoch(sent_at) >= {ROLLOUT.timestamp()}"""


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then load it from its path and score the topic."""
    harness = StreamHarness(spark, data_dir)
    model_path = harness.path("model")
    results = harness.collection("results", TRACED_SCHEMA)
    split = label_and_split(harness.tables.spread("reviews"))
    save_model(
        train_model(split.train, split.train_sizes, harness.tables.analyzer()),
        model_path,
    )
    sinks = [documents(results, traced=True)]
    run_scorer(
        harness.replay_capture(),
        load_model(spark, model_path),
        sinks,
        harness.settings(),
    )
    return deduplicate_records(results.read(), "asin", "prediction")


def stream_continuous_retraining(
    spark: SparkSession, data_dir: str, config: Recipe = WITHOUT_REBALANCING
) -> DataFrame:
    """Score the topic without restarts while retraining the model on the ratings received so far.

    ``model_name`` is the version that scored a record. The scorer and trainer are concurrent streaming
    queries over the whole topic, and each period is published once both have caught up. Class rebalancing
    is off by default because the nearest-neighbour search would dominate the cost of each retraining.
    """
    harness = StreamHarness(spark, data_dir)
    analyzer = harness.tables.analyzer()
    corpus = pretokenize_reviews(
        with_sentiment(harness.tables.spread("reviews")), analyzer
    )
    model_path = harness.path("model")
    settings = replace(harness.settings(), interval="200 milliseconds")
    results = harness.collection("results", TRACED_SCHEMA)
    rated_store = harness.collection("rated", RATED_SCHEMA)
    save_model(train_model(corpus, class_sizes(corpus), analyzer, config), model_path)

    topic = harness.topic
    sinks = [documents(results, traced=True)]
    topic.create()
    with ExitStack() as stack:
        scorer = start_scorer(
            topic, ModelReloader(spark, model_path), sinks, settings.for_stage("scorer")
        )
        stack.callback(scorer.stop)
        trainer_settings = settings.for_stage("trainer")
        trainer = retrain_continuously(
            topic,
            corpus,
            rated_store,
            model_path,
            analyzer,
            trainer_settings,
            config,
            run=start_stream,
        )
        stack.callback(trainer.stop)
        for period_records in harness.capture_in_periods():
            topic.restore(period_records)
            scorer.processAllAvailable()
            trainer.processAllAvailable()
    return deduplicate_records(results.read(), "asin", "model_name", "prediction")
