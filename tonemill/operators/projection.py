"""Column projection that avoids re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_computed(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated exactly once per row.

    With a plain ``withColumn``, Catalyst's predicate pushdown inlines the expression into downstream
    filters, once per reference. Wrapping it in a generator blocks the pushdown.
    """
    return df.withColumn(output_col, explode(array(expr)))
