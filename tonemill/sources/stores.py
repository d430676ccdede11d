"""Result stores: append-only collections and keyed tables, backed by Parquet files or a Spark connector."""

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, max_by, sequence, struct
from pyspark.sql.types import StructType

from tonemill.functions.hashing import content_digest
from tonemill.sources.folders import Folder

RESULT_COLUMNS = ("id", "asin", "review_text", "prediction", "processing_time")
RESULT_SCHEMA = "id string, asin string, review_text string, prediction string, processing_time timestamp"


class Store(Protocol):
    def write(self, df: DataFrame, tag: str | None = None) -> None:
        """Write the rows. Stores that track tags use ``tag`` as an idempotency key and skip duplicate writes."""


class ReadableStore(Store, Protocol):
    def read(self) -> DataFrame:
        """Return the stored rows."""


@dataclass(frozen=True)
class ConnectorStore:
    """A store backed by any Spark batch sink. Replaying a batch is idempotent only if the sink upserts by key.

    For rows without a natural key, set ``generated_key`` to add a surrogate key that is stable across replays.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    generated_key: str | None = None

    def write(self, df: DataFrame, tag: str | None = None) -> None:
        if self.generated_key and tag:
            grouped_df = df.groupBy(*df.columns).agg(
                sequence(lit(1), count("*")).alias("_copies")
            )
            key = F.hex(content_digest(lit(tag), "_copy", *df.columns)).alias(
                self.generated_key
            )
            df = grouped_df.withColumn("_copy", explode("_copies")).select(
                key, *df.columns
            )
        df.write.format(self.format).options(**self.options).mode("append").save()

    def read(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()


def mongodb_collection(
    spark: SparkSession, uri: str, key: str | None = None
) -> ConnectorStore:
    """Return a store for ``mongodb://host/database.collection``. Requires ``mongo-spark-connector``.

    If ``key`` is set, rows are upserted on that field, replacing the matching document.
    """
    if key:
        return ConnectorStore(
            spark, "mongodb", {"connection.uri": uri, "idFieldList": key}
        )
    return ConnectorStore(
        spark, "mongodb", {"connection.uri": uri}, generated_key="_id"
    )


def cassandra_table(
    spark: SparkSession, hosts: str, keyspace: str, table: str
) -> ConnectorStore:
    """Return a Cassandra store, where every insert is an upsert. Requires ``spark-cassandra-connector``."""
    options = {
        "spark.cassandra.connection.host": hosts,
        "keyspace": keyspace,
        "table": table,
    }
    return ConnectorStore(spark, "org.apache.spark.sql.cassandra", options)


def create_cassandra_table(
    spark: SparkSession, hosts: str, keyspace: str, table: str
) -> None:
    """Create the keyed result table if it does not exist. The keyspace must already exist."""
    catalog = f"cassandra_{uuid.uuid5(uuid.NAMESPACE_DNS, hosts).hex}"
    spark.conf.set(
        f"spark.sql.catalog.{catalog}",
        "com.datastax.spark.connector.datasource.CassandraCatalog",
    )
    spark.conf.set(
        f"spark.sql.catalog.{catalog}.spark.cassandra.connection.host", hosts
    )
    qualified_name = ".".join(
        "`" + part.replace("`", "``") + "`" for part in (catalog, keyspace, table)
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({RESULT_SCHEMA}) USING cassandra PARTITIONED BY (id)"
    )


class Collection:
    """A Parquet table with one ``batch=<tag>`` partition per write. Its directory is created if missing.

    Batches are committed atomically, and replays are detected by checking for the partition directory.
    Writes therefore need no directory listing or extra state, regardless of the number of earlier batches.
    """

    _bookkeeping = "batch string"

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.columns = self.schema.fieldNames()
        self.folder = Folder(spark, path)
        self.folder.create()

    def has(self, tag: str) -> bool:
        return self.folder.exists(f"batch={tag}")

    def write(self, df: DataFrame, tag: str | None = None) -> None:
        tag = tag or uuid.uuid4().hex
        if self.has(tag):
            # A stateful query must still execute a replayed batch to update its state store.
            df.write.format("noop").mode("append").save()
        else:
            self.folder.move(
                self.folder.stage(self._to_store(df).write.parquet), f"batch={tag}"
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._stored(self.spark.read).select(*self.columns)

    def read_batch(self, tag: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder.path}/batch={tag}"
        )

    def stream(self) -> DataFrame:
        """Return a stream of all existing and future rows for downstream jobs."""
        return self._stored(self.spark.readStream).select(*self.columns)

    def _to_store(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns)

    def _stored(self, reader) -> DataFrame:
        schema = StructType(
            self.schema.fields + StructType.fromDDL(self._bookkeeping).fields
        )
        return reader.schema(schema).parquet(self.folder.path)


def current_write_timestamp() -> int:
    """Return the current time in epoch nanoseconds, used to order writes to keyed tables."""
    return time.time_ns()


class KeyedTable(Collection):
    """A merge-on-read collection that returns the latest row per key. Writes never rewrite existing data."""

    _bookkeeping = "written_at bigint, batch string"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def _to_store(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.columns, lit(current_write_timestamp()).alias("written_at")
        )

    def read(self) -> DataFrame:
        return self.read_with_times().select(*self.columns)

    def read_with_times(self) -> DataFrame:
        """Return each key's latest row with ``first_write`` and ``last_write`` (see ``current_write_timestamp``)."""
        values = struct(*(name for name in self.columns if name not in self.keys))
        write_times = F.min("written_at").alias("first_write"), F.max(
            "written_at"
        ).alias("last_write")
        grouped = self._stored(self.spark.read).groupBy(*self.keys)
        latest_df = grouped.agg(
            max_by(values, "written_at").alias("values"), *write_times
        ).select("*", "values.*")
        return latest_df.select(*self.columns, "first_write", "last_write")


class CounterTable(KeyedTable):
    """A collection that sums its value columns per key on read."""

    def read(self) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        ]
        return (
            self._stored(self.spark.read)
            .groupBy(*self.keys)
            .agg(*sums)
            .select(*self.columns)
        )


def result_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of scored reviews, keyed by ``id``."""
    return KeyedTable(spark, path, RESULT_SCHEMA, ["id"])
