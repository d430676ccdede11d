"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\0", "Ünï çödé 漢字 😀\r\nx y"]


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with newly generated ones."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, seed + 10**6),
    ):
        tokens[index] = word
    return " ".join(tokens)


def documents(spark: SparkSession, texts: list) -> DataFrame:
    return table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in column_names})
