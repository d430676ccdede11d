"""Save and load versioned models.

A model path holds numbered versions. Each is a Parquet table of terms and a JSON manifest with the
analyzer settings, labels and intercepts. Saving adds a new version, so a running scorer never reads
a partially written model.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tonemill.errors import ModelNotFoundError
from tonemill.functions.labels import LABELS
from tonemill.functions.text import Analyzer
from tonemill.learning.model import LinearScorer, SentimentModel
from tonemill.operators.vocabulary import Vocabulary
from tonemill.sources.folders import Folder, NumberedFolders
from tonemill.sources.tables import Tables

LIVE, CANDIDATE = "live", "candidate"

_MANIFEST_FILE = "model.json"
_TERMS_FOLDER = "terms"
_TERM_SCHEMA = "term string, idf double, coefficients array<double>"


def model_versions(spark: SparkSession, path: str) -> NumberedFolders:
    return NumberedFolders(spark, path, "version")


def save_model(model: SentimentModel, path: str, rated_messages: int = 0) -> int:
    """Save the model as the latest version at ``path`` and return the version number.

    ``rated_messages`` records how many rated messages from the topic the model was trained on.
    """
    spark = model.vocabulary.spark
    manifest = {
        "analyzer": asdict(model.vocabulary.analyzer),
        "labels": list(model.labels),
        "intercepts": list(model.scorer.intercepts),
        "rated_messages": rated_messages,
    }

    def write_version(version_path: str) -> None:
        model.vocabulary.table.select("term", "idf", "coefficients").write.parquet(
            f"{version_path}/{_TERMS_FOLDER}"
        )
        Folder(spark, version_path).write_text(
            _MANIFEST_FILE, json.dumps(manifest, indent=2)
        )

    return model_versions(spark, path).add(write_version)


def get_rated_message_count(spark: SparkSession, path: str) -> int:
    """Return ``rated_messages`` from the latest model's manifest, or 0 if no model exists."""
    versions = model_versions(spark, path)
    if (version := versions.latest()) is None:
        return 0
    return json.loads(
        Folder(spark, versions.path_of(version)).read_text(_MANIFEST_FILE)
    )["rated_messages"]


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> SentimentModel:
    """Load a model version from ``path``, defaulting to the latest. Models are named ``v0``, ``v1`` and so on."""
    versions = model_versions(spark, path)
    version = versions.latest() if version is None else version
    if version is None or not (
        folder := Folder(spark, versions.path_of(version))
    ).exists(_MANIFEST_FILE):
        raise ModelNotFoundError(f"There is no such model in {path}")
    manifest = json.loads(folder.read_text(_MANIFEST_FILE))
    analyzer = Analyzer(
        **manifest["analyzer"]
        | {"stop_words": tuple(manifest["analyzer"]["stop_words"])}
    )
    vocabulary = Vocabulary.of(
        spark.read.schema(_TERM_SCHEMA).parquet(f"{folder.path}/{_TERMS_FOLDER}"),
        analyzer,
    )
    return SentimentModel(
        LinearScorer(vocabulary, manifest["intercepts"]),
        tuple(manifest["labels"]),
        f"v{version}",
    )


def read_catalog_terms(tables: Tables, model_name: str) -> DataFrame:
    return tables.read("model_terms").filter(col("model_name") == model_name)


def load_catalog_model(tables: Tables, model_name: str = LIVE) -> SentimentModel:
    """Load a pretrained model from the ``sentiment_models``, ``model_terms`` and ``stop_words`` tables."""
    model_row = (
        tables.read("sentiment_models").filter(col("model_name") == model_name).first()
    )
    if model_row is None:
        raise ModelNotFoundError(
            f"There is no model named {model_name!r} in {tables.path('sentiment_models')}"
        )
    analyzer = tables.analyzer()
    weights = array(*[f"weight_{label.lower()}" for label in LABELS])
    # Drop terms the tokenizer can never produce, and stop words, which must not affect scores.
    is_valid_term = col("term").rlike(
        rf"\A{analyzer.token_pattern}\z"
    ) & ~analyzer.is_stop_word("term")
    terms = (
        read_catalog_terms(tables, model_name)
        .filter(is_valid_term)
        .select("term", "idf", weights.alias("coefficients"))
    )
    intercepts = [model_row[f"intercept_{label.lower()}"] for label in LABELS]
    return SentimentModel(
        LinearScorer(Vocabulary.of(terms, analyzer), intercepts), LABELS, model_name
    )


def list_catalog_models(tables: Tables) -> list[str]:
    return sorted(
        name
        for (name,) in tables.read("sentiment_models").select("model_name").collect()
    )
