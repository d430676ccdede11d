"""Convert raw documents into token IDs for a training data mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns. A stage may run in its own session, so each one that passes
text to Python workers limits the session's Arrow batch size.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, struct, when

from tonemill.llm.frames import read_table
from tonemill.llm.language_id import train_language_identifier
from tonemill.llm.mixing import mix
from tonemill.llm.queries import TRAINING_MIX
from tonemill.llm.repeated_paragraphs import remove_repeated_paragraphs
from tonemill.llm.sentence_pieces import PieceTokenizer
from tonemill.llm.simhash import drop_near_duplicates
from tonemill.session import build_session, new_workspace, use_small_batches


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the input labels and drop texts that are null, lack letters or are ambiguous."""
    use_small_batches(spark)
    return train_language_identifier(docs).drop_rejected(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest ID in each SimHash group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_paragraphs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen paragraphs and passages, dropping documents that become blank as a result."""
    use_small_batches(spark)
    deduped_df = remove_repeated_paragraphs(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = array_size("removed") == 0
    updated_row = (
        col("row")
        .withField("text", col("kept"))
        .withField("n_chars", length("kept").cast("bigint"))
    )
    filtered_df = deduped_df.filter(is_unchanged | col("kept").rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights in ``TRAINING_MIX``. Upsampled copies keep their ID."""
    return mix(docs, TRAINING_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and check that the token IDs decode back to the original text."""
    use_small_batches(spark)
    encoded_df = PieceTokenizer().encode(docs, verify=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


PIPELINE_STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_paragraphs),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results as Parquet to the shared workspace."""
    workspace = new_workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}.parquet")
        docs = read_table(spark, workspace, name)
    return PIPELINE_STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the result")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)
