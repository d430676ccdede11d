"""TF-IDF: fit a vocabulary and use it to convert texts to vectors or weighted sums.

There is no frequency cutoff or size limit, so a vocabulary grows with the corpus. If it fits within the
broadcast limit, texts are vectorised by MLlib stages without a shuffle. Otherwise it remains a
distributed table and texts are joined to it. Both strategies produce the same results.
"""

import zlib
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unwrap_udt,
    zip_with,
)

from tonemill.functions.columns import (
    array_sum,
    collection_literal,
    empty_array_if_null,
)
from tonemill.functions.text import Analyzer
from tonemill.operators.joins import fits_broadcast, salted_lookup
from tonemill.operators.ordering import with_row_number
from tonemill.operators.projection import with_computed
from tonemill.operators.sparse_vectors import map_indices_to_names
from tonemill.session import broadcast_limit, materialize

# Sentinel term added to every document, so its document frequency is the total document count.
DOCUMENT_COUNT_TERM = ""

# A term of up to _SHORT_TERM_BYTES takes at most _SHORT_ROW_BYTES in a broadcast, plus its coefficients.
_SHORT_TERM_BYTES = 40
_SHORT_ROW_BYTES = 112


def token_column(analyzer: Analyzer) -> str:
    """Return the name of the token column that :func:`with_tokens` adds for this analyzer."""
    return f"_tokens_{zlib.crc32(repr((analyzer.deleted_pattern, analyzer.token_pattern)).encode())}"


def with_tokens(df: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Tokenise ``review_text`` once so that multiple broadcast vocabularies can reuse the tokens."""
    token_col = token_column(analyzer)
    return (
        df
        if token_col in df.columns
        else df.withColumn(token_col, analyzer.tokens("review_text"))
    )


def document_frequencies(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Compute the document frequency ``df`` of each ``term`` in ``review_text``.

    Includes a row for :data:`DOCUMENT_COUNT_TERM`. Frequencies are additive across batches of documents.
    """
    terms = array_append(
        array_distinct(analyzer.tokens("review_text")), DOCUMENT_COUNT_TERM
    )
    frequencies = (
        documents.select(explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )
    return frequencies.filter(~analyzer.is_stop_word("term"))


def with_idf(frequencies: DataFrame) -> DataFrame:
    """Return ``term``, ``df`` and the smoothed ``idf = ln((1 + n) / (1 + df)) + 1``."""
    frequencies = materialize(frequencies)
    document_count = (
        frequencies.filter(col("term") == DOCUMENT_COUNT_TERM).select("df").scalar()
    )
    terms = frequencies.filter(col("term") != DOCUMENT_COUNT_TERM)
    return terms.withColumn("idf", log((1 + document_count) / (1 + col("df"))) + 1)


class Vocabulary(ABC):
    """A set of terms with their IDF and, when part of a model, their ``coefficients``.

    ``table`` has the columns ``term``, ``idf`` and ``term_index``, a zero-based index ordered by
    descending document frequency. Input text is read from the ``review_text`` column.
    """

    spark: SparkSession
    analyzer: Analyzer
    table: DataFrame
    size: int

    @staticmethod
    def fit(documents: DataFrame, analyzer: Analyzer) -> "Vocabulary":
        terms = with_idf(document_frequencies(documents, analyzer))
        return Vocabulary.of(terms.select("term", "idf"), analyzer)

    @staticmethod
    def of(terms: DataFrame, analyzer: Analyzer) -> "Vocabulary":
        """Build a vocabulary by indexing distinct terms the analyzer can produce. Reads ``terms`` more than once."""
        if fits_broadcast(terms):
            sorted_terms = terms.toArrow().sort_by(
                [("idf", "ascending"), ("term", "ascending")]
            )
            indexed_terms = sorted_terms.append_column(
                "term_index", pa.array(np.arange(len(sorted_terms)))
            )
            return BroadcastVocabulary(terms.sparkSession, indexed_terms, analyzer)
        return JoinedVocabulary(
            materialize(with_row_number(terms, ["idf", "term"], "term_index")), analyzer
        )

    @abstractmethod
    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add each text's L2-normalised TF-IDF vector as ascending ``indices`` with ``counts`` and ``weights``.

        Unknown terms are dropped before normalisation. Texts with no known terms get empty arrays.
        """

    @abstractmethod
    def project(self, df: DataFrame, num_outputs: int) -> DataFrame:
        """Add ``products``: the dot products of each text's vector with the terms' coefficients."""

    @abstractmethod
    def with_cells(self, df: DataFrame) -> DataFrame:
        """Add ``cells``: the ``term``, ``coefficients`` and ``weight`` of each known term in the text."""

    @abstractmethod
    def describe(self, entries: DataFrame, spread_by: str) -> DataFrame:
        """Join ``entries`` to the vocabulary table on ``term_index``."""

    @abstractmethod
    def slice_coefficients(self, start: int, count: int) -> "Vocabulary":
        """Return a copy that keeps ``count`` coefficients per term, starting at index ``start``."""

    @abstractmethod
    def with_analyzer(self, analyzer: Analyzer) -> "Vocabulary":
        """Return a copy with the same terms and a different analyzer."""

    def entries(self, vectors: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Explode vectors to one row per term with ``term_count``, ``weight`` and ``columns`` (key column first)."""
        exploded = inline(arrays_zip("indices", "counts", "weights")).alias(
            "term_index", "term_count", "weight"
        )
        return self.describe(vectors.select(*columns, exploded), spread_by=columns[0])

    def spell(self, vectors: DataFrame, key: str | None = None) -> DataFrame:
        """Replace ``indices`` with their terms, sorted by code point. If given, ``key`` must be unique."""
        if key is None:
            keyed_vectors = materialize(
                vectors.withColumn("_row", monotonically_increasing_id())
            )
            return self.spell(keyed_vectors, "_row").drop("_row")
        entries = vectors.select(
            key, inline(arrays_zip("indices", "weights")).alias("term_index", "weight")
        )
        cells = sort_array(collect_list(struct("term", "weight"))).alias("_cells")
        term_weights = self.describe(entries, spread_by=key).groupBy(key).agg(cells)
        arrays = {
            "indices": empty_array_if_null("_cells.term"),
            "weights": empty_array_if_null("_cells.weight"),
        }
        return (
            vectors.join(term_weights, key, "left")
            .withColumns(arrays)
            .drop("_cells", "counts")
        )


class BroadcastVocabulary(Vocabulary):
    """A vocabulary small enough to broadcast. Its operations need no shuffle and support streaming DataFrames."""

    def __init__(self, spark: SparkSession, terms: pa.Table, analyzer: Analyzer):
        self.spark = spark
        self.terms = terms
        self.analyzer = analyzer
        self.size = len(terms)

    @cached_property
    def table(self) -> DataFrame:
        return self.spark.createDataFrame(self.terms)

    @cached_property
    def _stages(self) -> PipelineModel:
        # from_vocabulary makes one JVM call per term. Terms contain no spaces, so pass one space-delimited string.
        jvm = self.spark._jvm
        terms = jvm.java.util.regex.Pattern.compile(" ").split(
            " ".join(self.terms["term"].to_pylist())
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )
        return PipelineModel(
            [
                vectorizer.setInputCol(token_column(self.analyzer)).setOutputCol(
                    "_counts"
                ),
                self._scale(self.terms["idf"].to_numpy(), "_counts", "_scaled"),
                Normalizer(p=2.0, inputCol="_scaled", outputCol="_unit"),
            ]
        )

    def _scale(
        self, factors: np.ndarray, source: str, target: str
    ) -> ElementwiseProduct:
        # With an empty vocabulary, the vectoriser still has one dimension for the empty string.
        factors = Vectors.dense(np.ascontiguousarray(factors) if self.size else [0.0])
        return ElementwiseProduct(scalingVec=factors, inputCol=source, outputCol=target)

    def _unit_vectors(self, df: DataFrame) -> DataFrame:
        return self._stages.transform(with_tokens(df, self.analyzer))

    def vectorize(self, df: DataFrame) -> DataFrame:
        counts = unwrap_udt("_counts")
        return self._unit_vectors(df).select(
            *df.columns,
            counts["indices"].cast("array<bigint>").alias("indices"),
            counts["values"].cast("array<bigint>").alias("counts"),
            unwrap_udt("_unit")["values"].alias("weights"),
        )

    def project(self, df: DataFrame, num_outputs: int) -> DataFrame:
        coefficients = (
            self.terms["coefficients"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(self.size, num_outputs)
        )
        vectors = self._unit_vectors(df)
        for i in range(num_outputs):
            vectors = self._scale(
                coefficients[:, i], "_unit", f"_product{i}"
            ).transform(vectors)
        sums = [
            array_sum(unwrap_udt(f"_product{i}")["values"]) for i in range(num_outputs)
        ]
        return vectors.select(
            *df.columns, array(*sums).cast("array<double>").alias("products")
        )

    def with_cells(self, df: DataFrame) -> DataFrame:
        term_records = self.terms.select(["term", "coefficients"]).to_pylist()
        terms = collection_literal(
            term_records, "array<struct<term: string, coefficients: array<double>>>"
        )
        cells = zip_with(
            "indices",
            "weights",
            lambda index, weight: terms[index].withField("weight", weight),
        )
        return with_computed(self.vectorize(df), "cells", cells).select(
            *df.columns, "cells"
        )

    def describe(self, entries: DataFrame, spread_by: str) -> DataFrame:
        return entries.join(broadcast(self.table), "term_index")

    def spell(self, vectors: DataFrame, key: str | None = None) -> DataFrame:
        named = vectors.withColumn(
            "_named",
            map_indices_to_names(self.spark, "indices", "weights", self.terms["term"]),
        )
        return named.withColumns(
            {name: col("_named")[name] for name in ("indices", "weights")}
        ).drop("_named", "counts")

    def slice_coefficients(self, start: int, count: int) -> Vocabulary:
        sliced = pc.list_slice(self.terms["coefficients"], start, start + count)
        terms = self.terms.drop_columns("coefficients").append_column(
            "coefficients", sliced
        )
        return BroadcastVocabulary(self.spark, terms, self.analyzer)

    def with_analyzer(self, analyzer: Analyzer) -> Vocabulary:
        return BroadcastVocabulary(self.spark, self.terms, analyzer)


class JoinedVocabulary(Vocabulary):
    """A join-based vocabulary with no size limit.

    The most frequent terms are broadcast, up to the broadcast limit. They cover nearly all term
    occurrences, so only the remaining rare terms need a shuffle join with the full table.
    """

    def __init__(self, table: DataFrame, analyzer: Analyzer):
        self.spark = table.sparkSession
        self.table = table
        self.analyzer = analyzer

    @cached_property
    def size(self) -> int:
        return self.table.count()

    @cached_property
    def _frequent(self) -> DataFrame:
        sample = self.table.first() if "coefficients" in self.table.columns else None
        row_bytes = _SHORT_ROW_BYTES + (
            8 * len(sample["coefficients"]) if sample else 0
        )
        within_limit = col("term_index") < broadcast_limit(self.spark) // row_bytes
        return materialize(
            self.table.filter(
                within_limit & (octet_length("term") <= _SHORT_TERM_BYTES)
            )
        )

    def _join(self, df: DataFrame, join_key: str, spread_by: str) -> DataFrame:
        rare = df.join(
            broadcast(self._frequent.select(join_key)), join_key, "left_anti"
        )
        frequent = df.join(broadcast(self._frequent), join_key)
        return frequent.unionByName(
            salted_lookup(materialize(rare), self.table, [join_key], spread_by)
        )

    def _per_text(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Add aggregates over each text's known terms and the L2 norm ``_length``; null if no terms are known."""
        df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        counts = (
            df.select("_row", "review_text")
            .repartition("_row")
            .select("_row", explode(self.analyzer.terms("review_text")).alias("term"))
            .groupBy("_row", "term")
            .agg(F.count("*").alias("term_count"))
        )
        known_terms = self._join(counts, "term", "_row").withColumn(
            "value", col("term_count") * col("idf")
        )
        norm = sqrt(F.sum(col("value") ** 2)).alias("_length")
        return df.join(
            known_terms.groupBy("_row").agg(norm, *aggregates), "_row", "left"
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        cells = sort_array(
            collect_list(struct("term_index", "term_count", "value"))
        ).alias("_cells")
        # Sum in term order so that identical texts produce bitwise-identical vectors.
        norm = sqrt(array_sum(transform("_cells.value", lambda value: value * value)))
        vectors = with_computed(
            self._per_text(df, cells), "_length", coalesce(nullifzero(norm), lit(1.0))
        )
        return vectors.select(
            *df.columns,
            empty_array_if_null("_cells.term_index").alias("indices"),
            empty_array_if_null("_cells.term_count").alias("counts"),
            transform(
                empty_array_if_null("_cells.value"),
                lambda value: value / col("_length"),
            ).alias("weights"),
        )

    def project(self, df: DataFrame, num_outputs: int) -> DataFrame:
        sums = [
            F.sum(col("value") * col("coefficients")[i]).alias(f"_sum{i}")
            for i in range(num_outputs)
        ]
        products = [
            coalesce(try_divide(f"_sum{i}", "_length"), lit(0.0))
            for i in range(num_outputs)
        ]
        projected = self._per_text(df, *sums)
        return projected.select(
            *df.columns, array(*products).cast("array<double>").alias("products")
        )

    def with_cells(self, df: DataFrame) -> DataFrame:
        raw_cells = collect_list(
            struct("term", "coefficients", col("value").alias("weight"))
        ).alias("_cells")
        norm = coalesce(nullifzero("_length"), lit(1.0))
        cells = transform(
            empty_array_if_null("_cells"),
            lambda cell: cell.withField("weight", cell["weight"] / norm),
        )
        return self._per_text(df, raw_cells).select(*df.columns, cells.alias("cells"))

    def describe(self, entries: DataFrame, spread_by: str) -> DataFrame:
        return self._join(materialize(entries), "term_index", spread_by)

    def slice_coefficients(self, start: int, count: int) -> Vocabulary:
        sliced = F.slice("coefficients", start + 1, count)
        return JoinedVocabulary(
            self.table.withColumn("coefficients", sliced), self.analyzer
        )

    def with_analyzer(self, analyzer: Analyzer) -> Vocabulary:
        return JoinedVocabulary(self.table, analyzer)
