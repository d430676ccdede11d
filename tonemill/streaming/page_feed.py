"""Deduplicate and score reviews from product pages, where the same reviews reappear across polls."""

from pyspark.sql import DataFrame

from tonemill.functions.hashing import content_digest
from tonemill.functions.text import has_text
from tonemill.learning.model import SentimentModel
from tonemill.operators.pages import REVIEW_COLUMNS, page_reviews
from tonemill.sources.stores import Store
from tonemill.streaming.repeats import drop_local_duplicates
from tonemill.streaming.runner import StreamSettings, run_stream

_REVIEW_KEY_COLUMNS = ("asin", *REVIEW_COLUMNS)

PAGE_REVIEW_SCHEMA = ", ".join(
    f"{name} string" for name in (*_REVIEW_KEY_COLUMNS, "prediction")
)


def score_new_reviews(
    pages: DataFrame, model: SentimentModel, store: Store, settings: StreamSettings
) -> None:
    """Score and store each review in a stream of pages the first time it is seen.

    The deduplication key stored in the checkpoint is a 32-byte digest of the ASIN and the four review fields.
    """
    reviews = page_reviews(pages.select("html")).filter(
        has_text("asin") & has_text("review_text")
    )
    keyed_reviews = reviews.select(
        *_REVIEW_KEY_COLUMNS, content_digest(*_REVIEW_KEY_COLUMNS).alias("digest")
    )
    new_reviews = (
        drop_local_duplicates(keyed_reviews, ["digest"])
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    run_stream(
        new_reviews,
        lambda batch_df, tag: store.write(model.classify(batch_df), tag),
        settings,
    )
