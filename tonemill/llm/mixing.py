"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

Per-source statistics stay in a DataFrame regardless of the number of sources, and no step sorts an
entire source in a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    nanvl,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    try_multiply,
    when,
    xxhash64,
)

from tonemill.functions.columns import ColumnOrName, collection_literal
from tonemill.functions.hashing import DEFAULT_SEED, random_fraction
from tonemill.llm.frames import checkpoint_step, unique_column_name
from tonemill.operators.joins import lookup
from tonemill.operators.ordering import with_row_number, with_running_total

# Null-safe join key that sorts sources by code point, nulls last.
_SOURCE_KEY_COLUMNS = ["source_is_null", "source_name"]


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def equal_priority(size: Column) -> Column:
    return lit(1.0)


def length_priority(size: Column) -> Column:
    """Return a log-length priority that mildly favours full articles over fragments."""
    return log1p(size)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get zero, or a
    sequence that is cycled over the sources in code point order, nulls last. The word budget is
    ``volume`` times the corpus word count. It is allocated by weight, with each source capped at
    ``max_copies`` times its own word count. ``priority`` builds an expression from a document's size and
    any of its other columns. Within a source, the probability of sampling one copy beyond the guaranteed
    ones is proportional to that priority.
    """

    weights: Mapping[str, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    priority: Callable[[Column], Column] = equal_priority
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_copies) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def _row_key() -> Column:
    return xxhash64("doc_id", isnull("source"), "source", isnull("text"), "text")


def _compute_document_stats(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the keys, word count and priority of each distinct document."""
    size_col = unique_column_name(docs, "size")
    doc_stats = docs.withColumn(size_col, word_count("text")).select(
        "doc_id",
        _row_key().alias("row_key"),
        isnull("source").alias("source_is_null"),
        coalesce("source", lit("")).alias("source_name"),
        col(size_col).alias("size"),
        greatest(
            nanvl(config.priority(col(size_col)).cast("double"), lit(0.0)), lit(0.0)
        ).alias("priority"),
    )
    return checkpoint_step(
        doc_stats.groupBy("doc_id", "row_key", *_SOURCE_KEY_COLUMNS, "size").agg(
            F.max("priority").alias("priority")
        )
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weight = when(
            ~col("source_is_null"),
            collection_literal(dict(weights), "map<string, double>")[
                col("source_name")
            ],
        )
        return sources.withColumn("weight", coalesce(source_weight, lit(0.0)))
    weight_index = (col("source_no") % len(weights)).cast("int")
    return with_row_number(sources, _SOURCE_KEY_COLUMNS, "source_no").withColumn(
        "weight", collection_literal([*weights], "array<double>")[weight_index]
    )


def _target_word_count(sources: DataFrame, config: MixConfig) -> Column:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    weight = col("weight")
    max_words = col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (config.volume * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return least(weight * words_per_weight, max_words.cast("double"))
        words_per_weight = next_words_per_weight


def _compute_source_quotas(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, guaranteed copies per document (``whole``) and words left to sample (``rest``)."""
    weighted_size = F.sum(
        try_multiply(
            col("priority").try_cast("decimal(18, 9)"),
            col("size").cast("decimal(10, 0)"),
        )
    )
    sources = doc_stats.groupBy(*_SOURCE_KEY_COLUMNS).agg(
        F.sum("size").alias("source_size"), weighted_size.cast("double").alias("mass")
    )
    sources = with_running_total(
        _with_weights(sources, config.weights),
        _SOURCE_KEY_COLUMNS,
        "source_size",
        "source_start",
    )
    sources = checkpoint_step(sources)
    sources = sources.withColumn("target", _target_word_count(sources, config))
    sources = sources.withColumn(
        "whole", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    return sources.withColumn("rest", col("target") - col("whole") * col("source_size"))


def _pareto_rank(seed: int) -> Column:
    """Return the Pareto sampling rank: the odds of a uniform draw divided by the inclusion odds.

    The rank is zero for an inclusion probability of 1 and infinite for a probability of 0.
    """
    inclusion_prob = least(
        coalesce(try_divide(col("rest") * col("priority"), "mass"), lit(0.0)), lit(1.0)
    )
    uniform_draw = random_fraction(seed, "mix", "row_key")
    return coalesce(
        try_divide(
            uniform_draw / (1 - uniform_draw) * (1 - inclusion_prob), inclusion_prob
        ),
        lit(float("inf")),
    )


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_stats = _compute_document_stats(docs, config)
    ranked = lookup(
        doc_stats,
        _compute_source_quotas(doc_stats, config),
        _SOURCE_KEY_COLUMNS,
        "row_key",
    )
    ranked = ranked.withColumn("rank", _pareto_rank(config.seed)).drop(
        "priority", "mass", "weight", "source_no"
    )
    ranked = with_running_total(
        ranked,
        [*_SOURCE_KEY_COLUMNS, "rank", "row_key", "doc_id"],
        "size",
        "words_before",
    )
    is_sampled = col("words_before") - col("source_start") + col("size") / 2 < col(
        "rest"
    )
    copies = when(col("size") > 0, col("whole") + is_sampled.cast("int")).otherwise(0)
    return ranked.withColumn("copies", copies.cast("int"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's copy count in the mix as ``doc_id, source, size, source_size, target, copies``.

    Every document first gets the full copies guaranteed by its source's target. The remainder of the
    target is filled by sampling documents in Pareto order. The sample size is fixed in words, so a source
    misses its target by at most half a document. Results are deterministic regardless of partitioning.

    Null is treated as a separate source. Null texts and texts without words have size 0 and are never
    sampled. Rows are deduplicated on ID, source and text, with a null ID treated as a regular value.
    Null, NaN and negative priorities are treated as zero and rank last. Empty input returns no rows.
    """
    source = when(~col("source_is_null"), col("source_name")).alias("source")
    return _build_mix_plan(docs, config).select(
        "doc_id", source, "size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample ``docs`` according to the copy counts from ``plan_mix``, preserving all columns."""
    plan_col = unique_column_name(docs, "planned")
    index_col = unique_column_name(docs, "place")
    plan = (
        _build_mix_plan(docs, config)
        .filter(col("copies") > 0)
        .select(struct("doc_id", "row_key", "copies").alias(plan_col))
    )
    key_col = unique_column_name(docs, "row_key")
    plan_struct = col(plan_col)
    keyed_docs = docs.withColumn(key_col, struct("doc_id", _row_key().alias("row_key")))
    sampled_docs = keyed_docs.join(
        plan, col(key_col) == plan_struct.dropFields("copies")
    )
    sampled_docs = sampled_docs.withColumn(
        index_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    ).filter(col(index_col) == 1)
    return sampled_docs.withColumn(
        index_col, explode(sequence(lit(1), plan_struct["copies"]))
    ).drop(plan_col, index_col, key_col)
