"""Sentiment labels and the mapping from star ratings to labels."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if, isnan, when

from tonemill.functions.columns import ColumnOrName, as_column

NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("Negative", "Neutral", "Positive")
NEUTRAL_RATING = 3
UNSCORED = ""


def rating_to_sentiment(rating: ColumnOrName) -> Column:
    """Map ratings below 3 to Negative, exactly 3 to Neutral, and all others (including null) to Positive."""
    rating = as_column(rating)
    return (
        when(rating < NEUTRAL_RATING, NEGATIVE)
        .when(rating == NEUTRAL_RATING, NEUTRAL)
        .otherwise(POSITIVE)
    )


def is_rated(rating: ColumnOrName) -> Column:
    return as_column(rating).isNotNull() & ~isnan(rating)


def label_counts(label: ColumnOrName = "prediction") -> list[Column]:
    """Return one count aggregate per label, aliased ``negative``, ``neutral`` and ``positive``."""
    return [count_if(as_column(label) == name).alias(name.lower()) for name in LABELS]


def probability_column(label: str) -> str:
    return f"p_{label.lower()}"


PROBABILITY_COLUMNS = tuple(probability_column(label) for label in LABELS)
