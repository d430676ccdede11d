"""Queries that run the corpus operators with production settings over full tables in a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from tonemill.llm.frames import read_table
from tonemill.llm.language_id import train_language_identifier
from tonemill.llm.mixing import MixConfig, length_priority, plan_mix
from tonemill.llm.repeated_paragraphs import remove_repeated_paragraphs
from tonemill.llm.repeated_strings import remove_repeated_strings
from tonemill.llm.sentence_pieces import PieceTokenizer
from tonemill.llm.simhash import near_duplicate_groups
from tonemill.llm.spans import removal_count_columns
from tonemill.llm.toxicity import train_toxicity_model
from tonemill.llm.vector_search import quantize, top_inner_products

TRAINING_MIX = MixConfig(
    weights=(5, 2, 1), volume=1.5, max_copies=2, priority=length_priority
)


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a compression-based model, holding out 25% of them from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    predictions = train_language_identifier(docs.filter(~col("held_out"))).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    scored = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted_label = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def sentence_piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with the default model and check whether the ids decode to the original text."""
    encoded = PieceTokenizer().encode(
        read_table(spark, data_dir, "documents"), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the kept bytes."""
    deduped = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", *removal_count_columns(), sha2("kept", 256).alias("kept_sha256")
    )


def repeated_paragraph_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and long passages and return each document's removal counts and remaining text."""
    deduped = remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", *removal_count_columns(), col("kept").alias("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``TRAINING_MIX`` takes from each document, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_word_count = col("copies") * col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count.alias("taken"),
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five others by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
