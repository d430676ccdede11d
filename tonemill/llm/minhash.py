"""Find edges between similar shingle sets: generate candidates with MinHash LSH, verify with exact Jaccard similarity."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tonemill.functions.columns import array_sum
from tonemill.functions.hashing import DEFAULT_SEED
from tonemill.llm.batches import rebatch_by_group
from tonemill.llm.components import EDGE_SCHEMA
from tonemill.llm.frames import checkpoint_step, checkpoint_narrow_step
from tonemill.llm.windows import mix64
from tonemill.operators.ordering import top_n_per_group

TILE_SIZE = 128

_MEMBER_BATCH_SIZE = 2000
_ROUNDING_TOLERANCE = 1e-9
_SIZE_CLASS_RATIO = 1.04
_LEADER_CANDIDATES = 16


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if their MinHash values match in all ``rows`` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, shingles: np.ndarray, set_starts: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set of hashed shingles. ``set_starts`` holds each set's offset."""
        seeds = np.arange(self.bands * self.rows, dtype=np.uint64) + np.uint64(
            DEFAULT_SEED
        )
        multipliers = (mix64(seeds).astype(np.uint32) | np.uint32(1)).reshape(
            self.rows, self.bands
        )
        shingles, keys = shingles.astype(np.uint32), np.arange(
            self.bands, dtype=np.uint64
        )
        for row in multipliers:
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(shingles * multiplier, set_starts)
                    for multiplier in row
                ]
            )
            keys = mix64(keys) + min_hashes
        return keys.view(np.int64)


def find_candidate_buckets(node_bands: DataFrame) -> DataFrame:
    """Return ``bucket, members, node`` for nodes that share a key in ``bands`` with another node.

    Bands that contain the same nodes are deduplicated into one bucket.
    """
    entries = node_bands.select("node", explode("bands").alias("band"))
    shared_bands = (
        entries.groupBy("band")
        .agg((F.min("node") != F.max("node")).alias("shared"))
        .filter("shared")
    )
    entries = checkpoint_narrow_step(
        entries.join(
            checkpoint_narrow_step(shared_bands), "band", "left_semi"
        ).distinct()
    )
    bucket_id = bit_xor(xxhash64("node")).alias("bucket")
    buckets = entries.groupBy("band").agg(bucket_id, count("*").alias("members"))
    buckets = checkpoint_narrow_step(
        buckets.groupBy("bucket", "members").agg(F.min("band").alias("band"))
    )
    return checkpoint_narrow_step(entries.join(buckets, "band").drop("band"))


def _min_overlap(size, other_size, similarity: float):
    """Return the intersection size two sets need to reach ``similarity``. Sizes may be numbers or columns."""
    return (size + other_size) * (similarity / (1 + similarity)) - _ROUNDING_TOLERANCE


def _find_tile_edges(
    nodes: dict[int, list[frozenset]], similarity: float
) -> Iterator[tuple[int, int]]:
    """Yield edges to the smallest node in each connected component of similar nodes.

    Uses breadth-first search, removing visited nodes from ``nodes`` to avoid redundant comparisons.
    """

    def is_similar(left_sets: list[frozenset], right_sets: list[frozenset]) -> bool:
        return any(
            len(a & b) >= _min_overlap(len(a), len(b), similarity)
            for a in left_sets
            for b in right_sets
        )

    while nodes:
        component = [nodes.popitem()]
        for _, shingle_sets in component:
            neighbours = [
                node
                for node, candidate_sets in nodes.items()
                if is_similar(shingle_sets, candidate_sets)
            ]
            component.extend((node, nodes.pop(node)) for node in neighbours)
        root, *other_nodes = sorted(node for node, _ in component)
        yield from ((node, root) for node in other_nodes)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", _MEMBER_BATCH_SIZE):
        tiles = defaultdict(lambda: defaultdict(list))
        for tile, node, shingles in zip(
            batch["tile"].to_pylist(), batch["node"].to_pylist(), batch["shingles"]
        ):
            tiles[tile][node].append(shingles.values.to_numpy())
        edges = []
        for tile in tiles.values():
            nodes = {
                node: [frozenset(shingles.tolist()) for shingles in shingle_sets]
                for node, shingle_sets in tile.items()
            }
            edges.extend(_find_tile_edges(nodes, similarity))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )


def _jaccard(other: Column) -> Column:
    return array_size(array_intersect("shingles", other)) / array_size(
        array_union("shingles", other)
    )


def _select_leaders(large_buckets: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Select a ``leader`` for each large bucket: the medoid of the few members with the most collisions."""
    collisions = large_buckets.withColumn(
        "collisions", F.sum("members").over(Window.partitionBy("node"))
    )
    candidates = top_n_per_group(
        collisions,
        ["bucket"],
        [desc("collisions"), "node"],
        _LEADER_CANDIDATES,
        "place",
    )
    peer_shingles = collect_list("shingles").over(Window.partitionBy("bucket"))
    candidates_with_peers = candidates.join(shingle_sets, "node").withColumn(
        "panel", peer_shingles
    )
    total_similarity = array_sum(sort_array(transform("panel", _jaccard)))
    return checkpoint_narrow_step(
        candidates_with_peers.groupBy("bucket").agg(
            F.max(struct(total_similarity, "node"))["node"].alias("leader")
        )
    )


def _assign_to_leaders(
    large_buckets: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Compare each member with the leader of its largest bucket, which resolves most of a near-duplicate cluster.

    ``label`` is the leader if the two are similar, otherwise the member itself. ``shared`` counts the
    member's shingles that occur in any other member, giving an upper bound on any pairwise overlap.
    """
    leaders_by_node = large_buckets.join(
        _select_leaders(large_buckets, shingle_sets), "bucket"
    ).groupBy("node")
    members = checkpoint_step(
        shingle_sets.join(
            leaders_by_node.agg(
                F.max(struct("members", "leader"))["leader"].alias("leader")
            ),
            "node",
        )
    )
    node_shingles = members.select("node", explode("shingles").alias("shingle"))
    shingle_counts = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    unshared_counts = (
        shingle_counts.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    leaders = members.select(
        col("node").alias("leader"), col("shingles").alias("leading")
    )
    label = when(_jaccard(col("leading")) >= similarity, col("leader")).otherwise(
        col("node")
    )
    shared_count = array_size("shingles") - coalesce("private", lit(0))
    members_with_leaders = members.join(unshared_counts, "node", "left").join(
        leaders, "leader"
    )
    return checkpoint_step(
        members_with_leaders.select(
            "node", "shingles", label.alias("label"), shared_count.alias("shared")
        )
    )


def _build_outlier_tiles(
    members: DataFrame, similarity: float, tile_size: int
) -> DataFrame:
    """Build tiles that pair a bucket's outliers with every member they could match, so no edge is missed.

    An outlier is a member that does not have its bucket's most common label. It is compared only with
    the size classes in the bucket for which it has enough shared shingles.
    """
    size = array_size("shingles")
    members = members.withColumn(
        "grid", xxhash64("bucket", floor(log(_SIZE_CLASS_RATIO, size)))
    )
    label_stats = members.groupBy("bucket", "grid", "label").agg(
        F.min(size).alias("size"),
        F.max("shared").alias("shared"),
        count("*").alias("rows"),
    )
    size_classes = label_stats.groupBy("bucket", "grid").agg(
        F.min("size").alias("smallest"),
        F.max("shared").alias("most_shared"),
        ceil(F.sum("rows") / tile_size).alias("down"),
        F.max(F.max(struct("rows", "label")))
        .over(Window.partitionBy("bucket"))["label"]
        .alias("main_label"),
    )
    may_match = least("shared", "most_shared") >= _min_overlap(
        size, col("smallest"), similarity
    )
    outliers = (
        members.drop("grid")
        .join(checkpoint_narrow_step(size_classes), "bucket")
        .filter(col("label") != col("main_label"))
    )
    outliers = checkpoint_step(
        outliers.filter(may_match).select("grid", "down", "node", "label", "shingles")
    )
    grids = checkpoint_narrow_step(
        outliers.groupBy("grid", "down").agg(
            ceil(count("*") / tile_size).alias("across")
        )
    )

    def assign_tiles(df: DataFrame, hash_axis: str, other: str) -> DataFrame:
        blocks = df.join(grids, "grid").withColumn(
            other, explode(sequence(lit(1), col(other).cast("int")))
        )
        blocks = blocks.withColumn(
            hash_axis, pmod(xxhash64("node"), hash_axis).cast("int") + 1
        )
        return blocks.select(
            xxhash64("grid", "across", "down").alias("tile"), "label", "shingles"
        )

    return assign_tiles(outliers.drop("down"), "across", "down").union(
        assign_tiles(members, "down", "across")
    )


def find_verified_edges(
    buckets: DataFrame,
    shingle_sets: DataFrame,
    similarity: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``node, other`` that connect exactly the similar nodes of each bucket, without listing all pairs.

    ``shingle_sets`` holds each ``node`` with its distinct ``shingles``. A task processes about
    ``2 * tile_size`` sets from a bucket at a time. The resulting components do not depend on ``tile_size``.
    """
    is_large_bucket = col("members") > tile_size
    tiles = (
        buckets.filter(~is_large_bucket)
        .join(shingle_sets, "node")
        .select(col("bucket").alias("tile"), "node", "shingles")
    )
    large_buckets = buckets.filter(is_large_bucket)
    leader_edges = None
    if not large_buckets.isEmpty():
        labelled = _assign_to_leaders(large_buckets, shingle_sets, similarity)
        leader_edges = labelled.filter(col("label") != col("node")).select(
            "node", "label"
        )
        tiles = tiles.union(
            _build_outlier_tiles(
                checkpoint_step(large_buckets.join(labelled, "node")),
                similarity,
                tile_size,
            )
        )
    verify = partial(_verify_tiles, similarity=similarity)
    edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify, EDGE_SCHEMA)
    )
    return edges if leader_edges is None else edges.union(leader_edges)
