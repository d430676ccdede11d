"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tonemill.session import materialize, session_settings
from tonemill.sources.tables import Tables

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class _CorpusTables(Tables):
    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``, partitioned to use every core."""
    return _CorpusTables(spark, folder).spread(name)


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize one step of a job to the shared folder and clean up its upstream shuffle files.

    This limits a job's disk usage to that of its largest step. A checkpointed DataFrame also gets its
    own shuffle when joined, which lets AQE split a skewed key on the other side across tasks. AQE cannot
    do this when the join reads directly from an aggregate.
    """
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df.select("*"))


def checkpoint_narrow_step(df: DataFrame) -> DataFrame:
    """Run ``checkpoint_step`` on a DataFrame of a few numeric columns, writing one file per core.

    A shuffle partition count tuned for text data would produce too many small files.
    """
    return checkpoint_step(
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once. Columns with the same names are replaced."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    return df.withColumns({field: df[struct_col][field] for field in fields}).drop(
        struct_col
    )
