"""Batch inference with user-supplied Python models. Built-in models run in the JVM and do not need this."""

import logging
import pickle
import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, pandas_udf, when

from tonemill.errors import TonemillError
from tonemill.functions.labels import POSITIVE, UNSCORED
from tonemill.functions.text import coerce_text, has_text
from tonemill.session import BROADCAST_LIMIT_SETTING, broadcast_limit

logger = logging.getLogger(__name__)

BATCH_ROWS = 10_000

_BATCHES_PER_TASK = 2**32
_CLOSURE_BYTES = 1024 * 1024


class TextModel(Protocol):
    def predict(self, texts: pd.Series) -> Sequence[str]:
        """Return one label per input text."""


def score_with_python(
    df: DataFrame,
    model: TextModel | Callable[[], TextModel],
    batch_rows: int = BATCH_ROWS,
    tolerant: bool = True,
) -> DataFrame:
    """Score ``review_text`` with the model, adding ``prediction``, ``batch_id`` and ``error``.

    The model receives batches of raw, non-null text. Rows without text get an empty prediction.
    If the model raises and ``tolerant`` is set, the failure is logged, every row in the batch gets
    an empty prediction and the error message, and the job continues.

    Models within the broadcast limit are broadcast to the executors. For a larger model, pass a
    function that loads it on the executors.
    """
    spark = df.sparkSession
    serialized_model = cloudpickle.dumps(model)
    if len(serialized_model) > max(broadcast_limit(spark), _CLOSURE_BYTES):
        raise TonemillError(
            f"The model exceeds {BROADCAST_LIMIT_SETTING}; pass a function that loads it instead"
        )
    broadcast_model = spark.sparkContext.broadcast(serialized_model)

    @pandas_udf("batch_id bigint, error string, prediction string")
    def score(arrow_batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model_or_loader = pickle.loads(broadcast_model.value)
        loaded_model = (
            model_or_loader
            if hasattr(model_or_loader, "predict")
            else model_or_loader()
        )
        batch_id = TaskContext.get().partitionId() * _BATCHES_PER_TASK
        for texts in arrow_batches:
            for start in range(0, len(texts), batch_rows):
                batch = texts.iloc[start : start + batch_rows].reset_index(drop=True)
                yield _score_batch(loaded_model, batch, batch_id, tolerant)
                batch_id += 1

    scored_df = df.withColumn(
        "_scored", score.asNondeterministic()(coerce_text("review_text"))
    )
    prediction = when(has_text("review_text"), col("_scored.prediction")).otherwise(
        UNSCORED
    )
    return scored_df.select(
        *df.columns, "_scored.batch_id", "_scored.error", prediction.alias("prediction")
    )


def _score_batch(
    model: TextModel, texts: pd.Series, batch_id: int, tolerant: bool
) -> pd.DataFrame:
    try:
        labels, error = [str(label) for label in model.predict(texts)], None
        if len(labels) != len(texts):
            raise ValueError(f"{len(labels)} labels for {len(texts)} texts")
    except Exception as exc:
        if not tolerant:
            raise
        labels, error = [UNSCORED] * len(texts), f"{type(exc).__name__}: {exc}"
        logger.warning(
            "The model failed on batch %d, whose %d rows stay unscored. %s",
            batch_id,
            len(texts),
            error,
        )
    return pd.DataFrame({"batch_id": batch_id, "error": error, "prediction": labels})


def summarize_failed_batches(scored_df: DataFrame) -> DataFrame:
    """Return one row per failed batch, with its error message and row count."""
    return (
        scored_df.where(col("error").isNotNull())
        .groupBy("batch_id", "error")
        .agg(count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class PythonClassifier:
    """A Python model, or the function that loads it, in the form that the streaming scorer takes."""

    model: TextModel | Callable[[], TextModel]
    name: str = "python"
    tolerant: bool = True

    scores_in_place: ClassVar[bool] = True

    def classify(self, df: DataFrame) -> DataFrame:
        return score_with_python(df, self.model, tolerant=self.tolerant).drop(
            "batch_id", "error"
        )


@dataclass(frozen=True)
class KeywordModel:
    """Baseline that predicts the first label with a keyword substring in the cleaned text, defaulting to Positive.

    Like many models with an input length limit, it rejects the whole batch if any text exceeds ``max_length``.
    """

    keywords: Mapping[str, Sequence[str]]
    max_length: int | None = None

    def predict(self, texts: pd.Series) -> list[str]:
        if (
            self.max_length is not None
            and max(map(len, texts), default=0) > self.max_length
        ):
            raise ValueError(f"a text is longer than {self.max_length} characters")
        strip_pattern = re.compile(rf"[\d{re.escape(string.punctuation)}]")
        return [
            self._label(" ".join(strip_pattern.sub("", text.lower()).split()))
            for text in texts
        ]

    def _label(self, text: str) -> str:
        return next(
            (
                label
                for label, words in self.keywords.items()
                if any(word in text for word in words)
            ),
            POSITIVE,
        )
