"""Lookup joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tonemill.functions.columns import ColumnOrName, array_sum, collection_literal
from tonemill.session import broadcast_limit, materialize

_FIELD_BYTES = 8
_ROW_BYTES = 32
_SALTS_PER_CORE = 16


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value) * _FIELD_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = array_sum(
            transform(
                value,
                lambda element: _estimate_value_bytes(element, data_type.elementType),
            )
        )
    else:
        return lit(_FIELD_BYTES)
    return coalesce(payload_bytes, lit(0)) + _FIELD_BYTES


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the session's broadcast limit."""
    row_bytes = sum(
        (
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in table.schema
        ),
        lit(_ROW_BYTES),
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit(
        table.sparkSession
    )


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, salting hot keys with a hash of ``spread_by``.

    Each key gets salts in proportion to its row count, and its lookup row is replicated once per salt. An
    ordinary key therefore needs one copy, while a hot key is spread across all tasks. ``df`` is scanned twice.
    """
    total_salts = _SALTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    key_hash = xxhash64(
        *(
            col(key).try_cast(table.schema[key].dataType.simpleString())
            for key in join_keys
        )
    )
    key_counts = df.groupBy(key_hash.alias("code")).count()
    salt_counts = key_counts.select(
        "code",
        ceil(
            total_salts * col("count") / key_counts.agg(F.sum("count")).scalar()
        ).alias("salts"),
    )
    # Safe to collect: fewer than ``total_salts`` keys can have more than one salt.
    hot_key_salts = dict(salt_counts.filter(col("salts") > 1).collect())
    num_salts = coalesce(
        collection_literal(hot_key_salts, "map<string,int>")[key_hash.cast("string")],
        lit(1),
    )
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_table, [*join_keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A lookup table with unique keys, materialized and sized once for reuse across joins."""

    def __init__(self, table: DataFrame):
        self._table = materialize(table)
        self._is_small = fits_broadcast(self._table)

    def join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        spread_by: ColumnOrName,
        how: str = "inner",
        column_names: Sequence[str] = (),
    ) -> DataFrame:
        """Use a broadcast join if the table is small enough, else a salted join. ``column_names`` renames its columns."""
        table = self._table.toDF(*column_names) if column_names else self._table
        if self._is_small:
            return df.join(broadcast(table), list(join_keys), how)
        return salted_lookup(df, table, join_keys, spread_by, how)


def lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, handling skewed keys and tables of any size."""
    return LookupTable(table).join(df, join_keys, spread_by, how)
