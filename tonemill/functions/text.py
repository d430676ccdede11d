"""Review text cleaning and tokenization, shared by training and scoring."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

from tonemill.functions.columns import ColumnOrName, as_column

# Java regex patterns: the 32 ASCII punctuation marks, Unicode decimal digits, Unicode
# whitespace, and a token of two or more alphanumeric characters.
PUNCTUATION = r"\p{Punct}"
DIGIT = r"\p{Nd}"
WHITE_SPACE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"
TOKEN = r"[\p{L}\p{N}][\p{L}\p{N}]+"

PUNCTUATION_OR_DIGIT = f"[{PUNCTUATION}{DIGIT}]"


def coerce_text(value: ColumnOrName) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return coalesce(as_column(value).cast("string"), lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Whitespace-only strings count as text."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def lowercase(text: ColumnOrName) -> Column:
    """Apply full Unicode lowercasing, using the root collation to be independent of the system locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove ASCII punctuation without inserting a space: ``top-notch`` becomes ``topnotch``."""
    return regexp_replace(text, PUNCTUATION, "")


def strip_digits(text: ColumnOrName) -> Column:
    """Remove Unicode decimal digits, including those inside words."""
    return regexp_replace(text, DIGIT, "")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space and trim both ends."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


CLEANING_STEPS = (lowercase, strip_punctuation, strip_digits, collapse_whitespace)


def clean(text: ColumnOrName) -> Column:
    """Lowercase text and remove punctuation, digits and extra whitespace. Never returns null."""
    return reduce(lambda acc, step: step(acc), CLEANING_STEPS, coerce_text(text))


@dataclass(frozen=True)
class Analyzer:
    """Tokenization and stop word settings. A saved model includes the analyzer it was trained with."""

    stop_words: tuple[str, ...] = ()
    deleted_pattern: str = PUNCTUATION_OR_DIGIT
    token_pattern: str = TOKEN

    def tokens(self, text: ColumnOrName) -> Column:
        """Clean and tokenize text, preserving order. Whitespace is only a delimiter, so it is not collapsed."""
        stripped = regexp_replace(
            lowercase(coerce_text(text)), self.deleted_pattern, ""
        )
        return regexp_extract_all(stripped, lit(self.token_pattern), 0)

    def is_stop_word(self, token: ColumnOrName) -> Column:
        return as_column(token).isin([word for word in self.stop_words if word])

    def remove_stop_words(self, tokens: ColumnOrName) -> Column:
        return F.filter(tokens, lambda token: ~self.is_stop_word(token))

    def terms(self, text: ColumnOrName) -> Column:
        """Tokenize text and remove stop words, preserving order and duplicates."""
        return self.remove_stop_words(self.tokens(text))


class PretokenizedAnalyzer(Analyzer):
    """Analyzer for text that has already been processed into space-separated terms."""

    def tokens(self, text: ColumnOrName) -> Column:
        return array_remove(split(text, " "), "")
