"""Small building blocks for other column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    transform,
    unix_seconds,
)

ColumnOrName = Column | str

SECONDS_PER_DAY = 86_400


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(F.array(value), func)[0]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def empty_array_if_null(array: ColumnOrName) -> Column:
    return coalesce(array, F.array())


def array_sum(values: ColumnOrName) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
