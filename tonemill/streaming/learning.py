"""Continuous learning from the topic: incremental document frequencies and retraining on rated messages."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.text import Analyzer
from tonemill.learning.storage import get_rated_message_count, save_model
from tonemill.learning.training import (
    Recipe,
    pretokenize_reviews,
    train_model,
    with_sentiment,
)
from tonemill.operators.messages import RECORD_KEY, message_rating, filter_valid_reviews
from tonemill.operators.ordering import with_row_number
from tonemill.operators.oversampling import class_sizes
from tonemill.operators.projection import with_computed
from tonemill.operators.vocabulary import document_frequencies
from tonemill.sources.stores import Collection, CounterTable
from tonemill.sources.topics import Topic
from tonemill.streaming.repeats import deduplicate_by_offset
from tonemill.streaming.runner import StreamSettings, run_stream

logger = logging.getLogger(__name__)

RATED_SCHEMA = (
    "partition_no bigint, msg_offset bigint, review_text string, sentiment string"
)


def frequency_table(spark: SparkSession, path: str) -> CounterTable:
    """Return the document frequency table, from which ``with_idf`` derives the current vocabulary."""
    return CounterTable(spark, path, "term string, df bigint", ["term"])


def update_frequencies(
    topic: Topic,
    frequencies: CounterTable,
    analyzer: Analyzer,
    settings: StreamSettings,
) -> None:
    """Update document frequencies, counting each valid record once. A batch's cost depends only on its own terms."""
    reviews = filter_valid_reviews(topic.subscribe(settings.checkpoint))
    documents = deduplicate_by_offset(
        reviews.select(*RECORD_KEY, "sent_at", "review_text")
    )
    run_stream(
        documents,
        lambda batch_df, tag: frequencies.write(
            document_frequencies(batch_df, analyzer), tag
        ),
        settings,
    )


def retrain_continuously(
    topic: Topic,
    corpus: DataFrame,
    rated: Collection,
    model_path: str,
    analyzer: Analyzer,
    settings: StreamSettings,
    config: Recipe = Recipe(),
    min_growth: float = 0.0,
    run: Callable = run_stream,
) -> StreamingQuery | None:
    """Append rated messages to ``rated`` and save new models trained on them and the labelled ``corpus``.

    A scorer watching ``model_path`` loads each new model on its next micro-batch. Every batch with new
    ratings triggers retraining, unless ``min_growth`` requires the data to grow by that fraction first.
    Each model records its rated message count, so a restart or crash never skips a pending retraining.
    Pass ``run=start_stream`` to train in the background and get the streaming query back.
    """
    reviews = with_computed(
        filter_valid_reviews(topic.subscribe(settings.checkpoint)),
        "overall",
        message_rating(),
    )
    labelled_df = with_sentiment(reviews, keep_unrated=False).select(
        *RECORD_KEY, "sent_at", "review_text", "sentiment"
    )
    corpus = pretokenize_reviews(corpus, analyzer)
    corpus_size, max_id = corpus.agg(
        count("*"), coalesce(F.max("review_id"), lit(0))
    ).first()
    spark, rated_count = corpus.sparkSession, None

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        nonlocal rated_count
        # Count the full history once per start, and recount only after a failed batch.
        previous_count, rated_count = None if rated.has(tag) else rated_count, None
        rated.write(batch_df, tag)
        rated_count = (
            rated.read().count()
            if previous_count is None
            else previous_count + rated.read_batch(tag).count()
        )
        if corpus_size + rated_count <= (
            corpus_size + get_rated_message_count(spark, model_path)
        ) * (1 + min_growth):
            return
        rated_df = with_row_number(rated.read(), RECORD_KEY, "place").withColumn(
            "review_id", col("place") + max_id + 1
        )
        train_df = corpus.unionByName(pretokenize_reviews(rated_df, analyzer))
        version = save_model(
            train_model(train_df, class_sizes(train_df), analyzer, config),
            model_path,
            rated_count,
        )
        logger.info(
            "Saved model %s, trained on %d reviews", version, corpus_size + rated_count
        )

    return run(deduplicate_by_offset(labelled_df), process_batch, settings)
