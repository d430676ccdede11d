"""Strict JSON parsing built on ``from_json``.

By default, ``from_json`` ignores trailing content after the first value, returns partial results for
malformed text, and reads the number ``5`` like the string ``"5"``. Validating a line or a message
requires all these distinctions. The variant type preserves JSON types, but rejects duplicate keys.
"""

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tonemill.functions.columns import ColumnOrName, bind_once

JSON_TYPES = ("array", "boolean", "number", "object", "string")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_ARRAY_START = re.compile(r"[ \t\n\r]*\[[ \t\n\r]*")
_COMMA = re.compile(r"[ \t\n\r]*,[ \t\n\r]*")
_ARRAY_END = re.compile(r"[ \t\n\r]*\][ \t\n\r]*\Z")
_UNICODE_ESCAPED_QUOTE = r"(?<!\\)((?:\\\\)*+)\\u0022"


def _parse_single_value(
    text: ColumnOrName, data_type: str, checksum_key: str | int
) -> Column:
    """Parse text that is exactly one value of ``data_type``, or return null.

    The text is parsed as an array element between two sentinels. They hold the text's hash at
    ``checksum_key``, and parse intact only if the text is one complete value with no trailing content.
    """
    checksum = xxhash64(text).cast("string")
    opening, closing = (
        ("[", "]") if isinstance(checksum_key, int) else (f'{{"{checksum_key}":', "}")
    )
    sentinel = concat(lit(opening), checksum, lit(closing))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        first, last = (
            (
                get(item, checksum_key)
                if isinstance(checksum_key, int)
                else item[checksum_key]
            )
            for item in (items[0], items[2])
        )
        is_well_formed = parsed["damage"].isNull() & (size(items) == 3)
        return when(
            is_well_formed, when((first == checksum) & (last == first), items[1])
        )

    return bind_once(
        from_json(
            wrapped, f"items array<{data_type}>, damage string", _STRICT_JSON_OPTIONS
        ),
        validate_and_unwrap,
    )


def _mark_strings(text: ColumnOrName) -> Column:
    """Prefix every string and key, and no other value, with a marker space. Validity is unaffected."""
    return replace(text, lit('"'), lit('" '))


def _infer_json_type(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    return (
        when(marked_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def extract_fields(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Return a struct of the named top-level fields, or null unless the text is one JSON object.

    Strings are unescaped and other values are returned as compact JSON text. Keys are case-sensitive,
    and the last occurrence of a duplicate key is used.
    """
    fields_ddl = ",".join(f"`{name}`:string" for name in names)
    return _parse_single_value(text, f"struct<{fields_ddl}>", names[0])


def extract_string_fields(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Like :func:`extract_fields`, but return null for fields that are not JSON strings."""
    marked = extract_fields(_mark_strings(text), [f" {name}" for name in names])

    def keep_strings(parsed: Column) -> Column:
        return struct(
            *[
                when(
                    parsed["marked"][f" {name}"].startswith(" "), parsed["plain"][name]
                ).alias(name)
                for name in names
            ]
        )

    return bind_once(
        struct(marked.alias("marked"), extract_fields(text, names).alias("plain")),
        keep_strings,
    )


def to_number(value: Column) -> Column:
    """Cast a number from :func:`extract_fields` to double, stripping the quotes added on overflow."""
    return btrim(value, lit('"')).try_cast("double")


def extract_number_field(text: ColumnOrName, name: str) -> Column:
    """Return a top-level field as a double if it is a JSON number, otherwise null."""
    marked = extract_fields(_mark_strings(text), [f" {name}"])[f" {name}"]
    return bind_once(
        marked, lambda value: when(~value.startswith(" "), to_number(value))
    )


def infer_field_types(text: ColumnOrName) -> Column:
    """Return ``(name, kind)`` for each top-level field, or null unless the text is one JSON object.

    Field order and duplicates are preserved. ``kind`` is ``null`` or one of :data:`JSON_TYPES`.
    """
    # Normalize escaped quotes, so that the space after a quote inside a key is always a marker.
    normalized = when(
        contains(text, lit("u0022")),
        regexp_replace(text, _UNICODE_ESCAPED_QUOTE, r'$1\\"'),
    )
    normalized = coalesce(normalized, text)
    fields = map_entries(
        _parse_single_value(_mark_strings(normalized), "map<string,string>", "end")
    )

    def describe_field(field: Column) -> Column:
        name = replace(substr(field["key"], lit(2)), lit('" '), lit('"'))
        return struct(
            name.alias("name"), _infer_json_type(field["value"]).alias("kind")
        )

    return transform(fields, describe_field)


def get_field_type(fields: ColumnOrName, name: str) -> Column:
    """Return the type of the last field with this name from :func:`infer_field_types`; null if absent."""
    return try_element_at(
        F.filter(fields, lambda field: field["name"] == name), lit(-1)
    )["kind"]


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate the output of :func:`infer_field_types` by name, keeping the last occurrence."""

    def keep_first_occurrences(reversed_fields: Column) -> Column:
        return F.filter(
            reversed_fields,
            lambda field, index: array_position(reversed_fields["name"], field["name"])
            == index + 1,
        )

    has_duplicates = size(array_distinct(fields["name"])) < size(fields)
    return when(
        has_duplicates, bind_once(reverse(fields), keep_first_occurrences)
    ).otherwise(fields)


def _split_array(text: str | None) -> list[str] | None:
    # Numbers are not converted, so they cannot overflow. NaN and Infinity are invalid JSON, and ``int`` rejects them.
    skip_value = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=int
    ).raw_decode
    elements = []
    delimiter_match = _ARRAY_START.match(text or "")
    if delimiter_match and _ARRAY_END.match(text, delimiter_match.end()):
        return elements
    while delimiter_match:
        try:
            _, end = skip_value(text, delimiter_match.end())
        except (ValueError, RecursionError):
            return None
        elements.append(text[delimiter_match.end() : end])
        if _ARRAY_END.match(text, end):
            return elements
        delimiter_match = _COMMA.match(text, end)
    return None


def extract_array_elements(text: ColumnOrName) -> Column:
    """Return the raw text of each element, or null unless the text is one JSON array.

    ``from_json`` cannot do this: it reserializes its input and rounds numbers to doubles.
    """

    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_split_array(text.as_py()) for text in batch], pa.list_(pa.string())
            )

    return arrow_udf(split, "array<string>")(text)


def encode_object(*fields: ColumnOrName) -> Column:
    """Serialize the columns as one UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
