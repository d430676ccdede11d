"""Term-level reports on ``review_text``: top TF-IDF terms, vocabulary size and out-of-vocabulary terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    posexplode_outer,
    size,
    try_divide,
    when,
    xxhash64,
)

from tonemill.functions.columns import array_sum, utc_date
from tonemill.functions.labels import NEUTRAL_RATING
from tonemill.functions.text import Analyzer, has_text
from tonemill.operators.joins import lookup
from tonemill.operators.messages import deduplicate_records
from tonemill.operators.ordering import top_n_per_group
from tonemill.operators.vocabulary import Vocabulary, token_column, with_tokens
from tonemill.session import materialize

ALL_CLASSES = "All"

# 2**14 registers give a distinct count with a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
_SKETCHES = 32


def top_terms(
    df: DataFrame, group_col: str, score_col: str, decimals: int, top_n: int
) -> DataFrame:
    """Return the top N terms per group with their ``term_rank``. Scores are rounded so float noise can't break ties."""
    return top_n_per_group(
        df,
        [group_col],
        [F.round(score_col, decimals).desc(), "term"],
        top_n,
        "term_rank",
    )


def top_complaint_terms(
    reviews: DataFrame, vocabulary: Vocabulary, top_n: int = 5
) -> DataFrame:
    """Return the terms with the highest total TF-IDF weight in each product's low-rated reviews."""
    complaints = reviews.filter((col("overall") < NEUTRAL_RATING) & has_text("asin"))
    term_totals = (
        vocabulary.entries(vocabulary.vectorize(complaints), ["review_id", "asin"])
        .groupBy("asin", "term")
        .agg(count("*").alias("review_count"), F.sum("weight").alias("total_weight"))
    )
    ranked = top_terms(term_totals, "asin", "total_weight", 6, top_n)
    return ranked.select("asin", "term_rank", "term", "review_count", "total_weight")


def estimate_vocabulary_size(reviews: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return exact review and term counts and an approximate distinct term count, per sentiment class and overall.

    Runs in a single pass. Each task shuffles one fixed-size HyperLogLog sketch per class instead of the terms.
    """
    tokens = reviews.select(
        "sentiment",
        posexplode_outer(analyzer.tokens("review_text")).alias("at", "token"),
    )
    term = when(~analyzer.is_stop_word("token"), col("token"))
    class_stats = tokens.groupBy("sentiment").agg(
        count_if(coalesce("at", lit(0)) == 0).alias("review_count"),
        count(term).alias("term_count"),
        hll_sketch_agg(term, _HLL_REGISTER_BITS).alias("sketch"),
    )
    rollup_rows = class_stats.withColumn(
        "sentiment", explode(array("sentiment", lit(ALL_CLASSES)))
    )
    return rollup_rows.groupBy("sentiment").agg(
        F.sum("review_count").alias("review_count"),
        F.sum("term_count").alias("term_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
    )


def compute_daily_drift(messages: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the count and share of out-of-vocabulary terms in valid messages per UTC day."""
    analyzer = vocabulary.analyzer
    per_record = deduplicate_records(
        vocabulary.vectorize(with_tokens(messages, analyzer)),
        utc_date("sent_at").alias("utc_date"),
        size(analyzer.remove_stop_words(token_column(analyzer))).alias("terms"),
        array_sum("counts").cast("bigint").alias("known"),
    )
    unknown_count = F.sum(col("terms") - col("known"))
    return per_record.groupBy("utc_date").agg(
        count("*").alias("message_count"),
        F.sum("terms").alias("term_count"),
        unknown_count.alias("unknown_count"),
        try_divide(unknown_count, F.sum("terms")).alias("unknown_share"),
        count_if(col("known") == 0).alias("blind_messages"),
    )


def find_frequent_unknown_terms(
    messages: DataFrame,
    known_terms: DataFrame,
    analyzer: Analyzer,
    min_share: float = 0.002,
) -> DataFrame:
    """Find unknown terms that account for at least ``min_share`` of all unknown term occurrences in valid messages.

    Terms are hash-partitioned across a few fixed-size frequent-item sketches. The estimation error is below
    ``min_share / 8``, so every qualifying term is returned and no term below ``min_share / 2`` is.
    """
    texts = deduplicate_records(messages, "review_text")
    tokens = texts.select(
        "msg_offset", explode(analyzer.tokens("review_text")).alias("term")
    )
    terms = tokens.filter(~analyzer.is_stop_word("term"))
    unknown_terms = lookup(
        terms,
        known_terms.select("term").distinct(),
        ["term"],
        "msg_offset",
        "left_anti",
    )

    capacity = lit(int(30 / min_share))
    sketches = unknown_terms.groupBy(
        pmod(xxhash64("term"), lit(_SKETCHES)).alias("part")
    ).agg(
        call_function("approx_top_k_accumulate", col("term"), capacity).alias("sketch"),
        count("*").alias("total"),
    )
    sketches = materialize(sketches)
    total = sketches.agg(F.sum("total")).scalar()
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    candidates = sketches.select(inline(top_k).alias("term", "occurrences")).withColumn(
        "unknown_total", total
    )
    return candidates.filter(
        col("occurrences") >= 0.75 * min_share * col("unknown_total")
    )
