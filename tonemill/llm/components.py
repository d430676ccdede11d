"""Distributed connected components, computed without collecting edges to the driver."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tonemill.llm.frames import checkpoint_narrow_step
from tonemill.session import shuffle_partitions

EDGE_SCHEMA = "node bigint, other bigint"

_EDGE_BATCH_SIZE = 500_000


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the edges ``(left, right)`` and return the updated roots.

    ``roots`` maps each node index to the smallest index in its component.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root, a minimal edge set that preserves connectivity."""
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract the edges within a partition into stars, which eliminates most distributed rounds."""
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < _EDGE_BATCH_SIZE
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
        edges = pa.concat_batches(buffer)
        nodes, node_indices = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        yield build_star_edges(
            nodes, union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every endpoint of the edges ``node, other``.

    A component is identified by its smallest node. Small-star and large-star rounds (Kiveris et al.,
    2014) alternate until only stars remain. The edge count never grows, and a path graph converges in a
    polylogarithmic number of rounds. The join key is salted, so the edges of a high-degree node are
    spread across all tasks.
    """
    node = col("node")
    other = col("other")
    min_neighbour = col("lowest")
    salt = pmod(xxhash64(other), lit(shuffle_partitions(edges.sparkSession))).alias(
        "salt"
    )
    reverse_edge = struct(
        other.alias("node"), node.alias("other"), lit(None).alias("salt")
    )
    neighbour_aggs = (
        F.min(other).alias("lowest"),
        F.max(other).alias("highest"),
        collect_set("salt").alias("salts"),
    )
    endpoints_desc = greatest(node, other), least(node, other)
    edges = edges.select(*endpoints_desc).toDF("node", "other").distinct()
    for is_small_star in itertools.cycle((True, False)):
        edges = checkpoint_narrow_step(
            edges.mapInArrow(_contract_local_edges, EDGE_SCHEMA)
        )
        edges = (
            edges.select(*endpoints_desc[:: 1 if is_small_star else -1])
            .toDF("node", "other")
            .select("*", salt)
        )
        nodes = checkpoint_narrow_step(
            edges.select(inline(array(struct("*"), reverse_edge)))
            .groupBy(node)
            .agg(*neighbour_aggs)
        )
        if nodes.filter(
            (min_neighbour < node) & (min_neighbour != col("highest"))
        ).isEmpty():
            return nodes.select(node, least(node, min_neighbour).alias("component"))
        edges = edges.join(
            nodes.select(node, min_neighbour, explode("salts").alias("salt")),
            ["node", "salt"],
        )
        if is_small_star:
            edges = edges.select(
                when(other == min_neighbour, node).otherwise(other).alias("node"),
                min_neighbour,
            )
        else:
            edges = edges.select(other, least(node, min_neighbour).alias("lowest"))
