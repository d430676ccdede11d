"""Open topics and stores by URI. A URI without a known connector scheme is treated as a directory."""

from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from tonemill.errors import TonemillError
from tonemill.sources.stores import (
    Collection,
    ConnectorStore,
    ReadableStore,
    cassandra_table,
    create_cassandra_table,
    mongodb_collection,
    result_table,
)
from tonemill.sources.topics import (
    TOPIC_NAME,
    FolderTopic,
    KafkaTopic,
    Subscription,
    WritableTopic,
)


def open_topic(
    spark: SparkSession, uri: str, subscription: Subscription = Subscription()
) -> WritableTopic:
    """Open a topic at ``kafka://host:port[,host:port]/topic`` or in a directory."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.strip("/") or TOPIC_NAME, subscription
        )
    return FolderTopic(spark, uri, subscription=subscription)


def _open_connector_store(spark: SparkSession, uri: str) -> ConnectorStore | None:
    parts = urlsplit(uri)
    if parts.scheme in ("mongodb", "mongodb+srv"):
        return mongodb_collection(spark, uri)
    if parts.scheme == "cassandra":
        keyspace, _, table = parts.path.strip("/").partition(".")
        if not table:
            raise TonemillError(f"Expected cassandra://host/keyspace.table, not {uri}")
        return cassandra_table(spark, parts.netloc, keyspace, table)
    return None


def open_collection(spark: SparkSession, uri: str, schema: str) -> ReadableStore:
    """Open a store at ``mongodb://host/database.collection``, ``cassandra://host/keyspace.table`` or a directory."""
    return _open_connector_store(spark, uri) or Collection(spark, uri, schema)


def open_result_table(spark: SparkSession, uri: str) -> ReadableStore:
    """Open the keyed result table, creating it if needed. Accepts the same URIs as ``open_collection``."""
    store = _open_connector_store(spark, uri)
    if store and store.format == "mongodb":
        return mongodb_collection(spark, uri, key="id")
    if store:
        create_cassandra_table(
            spark,
            urlsplit(uri).netloc,
            store.options["keyspace"],
            store.options["table"],
        )
    return store or result_table(spark, uri)
