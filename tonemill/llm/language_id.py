"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its words with the highest document frequency.
A text is compressed with every dictionary and assigned the language that gives the smallest output.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    substring,
    xxhash64,
)

from tonemill.errors import TrainingDataError
from tonemill.functions.columns import collection_literal
from tonemill.functions.hashing import DEFAULT_SEED, random_fraction
from tonemill.llm.batches import map_texts
from tonemill.llm.frames import with_struct_fields
from tonemill.operators.ordering import top_n_per_group

UNDETERMINED = "und"
MIN_MARGIN = 0.05
SAMPLE_ROWS = 2000
DICTIONARY_BYTES = 1 << 16
MAX_LANGUAGES = 256

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_ENTRY_CHARACTERS = 64
_WORD_SHARDS = 64
# Compress in passages; otherwise a long text would mostly match itself instead of the dictionary.
_PASSAGE_BYTES = 2048
# Zstandard stores a passage raw unless compression saves enough, so without padding all short texts would tie.
_PADDING = bytes(64)
# These settings leave literals uncompressed, so the compressed size reflects only dictionary matches.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 17,
}


def _distinct_word_passages(text: str | None) -> list[bytes]:
    """Lowercase and deduplicate the words of the whole text, then split them into padded passages.

    Repeated words are dropped because they compress equally well in any language.
    """
    words = dict.fromkeys(regex.findall(_WORD_PATTERN, (text or "").lower()))
    content = f" {' '.join(words)} ".encode() if words else b""
    return [
        content[start : start + _PASSAGE_BYTES] + _PADDING
        for start in range(0, len(content), _PASSAGE_BYTES)
    ]


def _make_compressed_size_fn(dictionary: bytes) -> Callable[[list[bytes]], int]:
    window_log = (len(dictionary) + 2 * _PASSAGE_BYTES).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        window_log=window_log, **_COMPRESSION_PARAMS
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    overhead_bytes = len(compress(_PADDING))
    return lambda passages: sum(
        max(len(compress(passage)) - overhead_bytes, 1) for passage in passages
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one compression dictionary per language.

    Dictionaries are ordered by descending language frequency, so ties resolve to the more common language.
    """

    dictionaries: dict[str, bytes]

    def _classifier(self, min_margin: float) -> Callable[[pa.Array], pa.Array]:
        # With a single language, use an empty dictionary as the baseline for the margin.
        candidate_dicts = [
            *self.dictionaries.values(),
            *[b""] * (2 - len(self.dictionaries)),
        ]
        size_fns = [
            _make_compressed_size_fn(dictionary) for dictionary in candidate_dicts
        ]
        labels = pa.array([*self.dictionaries, UNDETERMINED])
        num_languages = len(self.dictionaries)

        def classify(texts: pa.Array) -> pa.Array:
            sizes = np.array(
                [
                    [size_fn(passages) for size_fn in size_fns]
                    for passages in map(_distinct_word_passages, texts.to_pylist())
                ]
            )
            best_index = sizes[:, : max(num_languages, 1)].argmin(axis=1)
            best_size = sizes[np.arange(len(best_index)), best_index]
            second_best_size = np.partition(sizes, 1, axis=1)[:, 1]
            margin = (second_best_size - best_size) / np.maximum(second_best_size, 1)
            best_index[best_size == 0] = num_languages
            columns = [
                labels.take(best_index),
                margin,
                (margin < min_margin) | (best_index == num_languages),
            ]
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "rejected"]
            )

        return classify

    def _prediction(self, min_margin: float) -> Column:
        schema = "lang_pred string, score double, rejected boolean"
        return map_texts("text", lambda: self._classifier(min_margin), schema)

    def predict(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` and ``rejected`` columns, using only ``text``.

        The score is the margin: the best language's relative reduction in compressed size over the
        second best. Texts scoring below ``min_margin`` are rejected. Null texts and texts without letters
        are rejected as ``und`` with score 0, as are all texts if the model has no languages. Rows are
        scored independently, so duplicates get the same prediction and empty input returns no rows.
        """
        return with_struct_fields(
            docs, self._prediction(min_margin), ["lang_pred", "score", "rejected"]
        )

    def drop_rejected(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Filter out the rows that ``predict`` rejects, leaving the rest unchanged."""
        return docs.filter(~self._prediction(min_margin)["rejected"])


def train_language_identifier(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, using a deterministic sample of about ``sample_rows`` rows per language.

    Rows with a null or ``und`` language are ignored, as are languages with no words. To bound the model
    size, raises ``TrainingDataError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.filter(col("lang") != UNDETERMINED).select("doc_id", "text", "lang")
    language_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise TrainingDataError(f"At most {MAX_LANGUAGES} languages can be told apart")
    rows_in_language = collection_literal(language_counts, "map<string, bigint>")[
        col("lang")
    ]
    sample = labelled.filter(
        random_fraction(DEFAULT_SEED, "language", "doc_id") * rows_in_language
        < sample_rows
    )
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    entries = sample.select("lang", explode(words).alias("word"))
    entries = entries.groupBy(
        "lang", substring("word", 1, _ENTRY_CHARACTERS).alias("word")
    ).count()
    entries = entries.withColumns(
        {"tie": xxhash64("word"), "shard": pmod(F.hash("word"), lit(_WORD_SHARDS))}
    )
    words_per_shard = max(
        1, dictionary_bytes // (_COMPRESSION_PARAMS["min_match"] * _WORD_SHARDS)
    )
    top_words = top_n_per_group(
        entries, ["lang", "shard"], [desc("count"), "tie"], words_per_shard, "rank"
    ).toArrow()
    # Put the most frequent words at the end of the dictionary, where matches are cheapest to encode.
    top_words = top_words.sort_by([("count", "ascending"), ("tie", "descending")])
    words_by_language = top_words.group_by("lang", use_threads=False).aggregate(
        [("word", "list")]
    )
    dictionaries = {
        row["lang"]: f" {' '.join(row['word_list'])} ".encode()
        for row in words_by_language.to_pylist()
    }
    return LanguageIdentifier(
        {
            lang: dictionaries[lang][-dictionary_bytes:]
            for lang in language_counts
            if lang in dictionaries
        }
    )
