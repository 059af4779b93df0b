"""Cluster similar sets into connected components using star comparisons within MinHash buckets.

Identical sets are deduplicated first. Each bucket's members are then compared with a single centre, so a bucket of
a million near-duplicates costs a million comparisons. One star can miss two members that are similar to each other
but not to the centre, so a bucket stays active while it spans multiple components, and further centres are sampled
from outside its largest component. Hot buckets are first split with an exact prefix filter. On completion, every
pair in a bucket has been connected, compared, or proved to be below the threshold, without capping bucket sizes.

Every join on a bucket, shingle or component has a materialized table on the other side. This plan shape lets
adaptive query execution split a skewed key across tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from ledgerfold.llm.key_filter import possibly_in, surely_not_in
from ledgerfold.llm.prefix_filter import select_prefix_shingles
from ledgerfold.llm.tasks import release_memory, ship_package
from ledgerfold.operators.graphs import find_connected_components
from ledgerfold.operators.skew import estimate_size_bytes
from ledgerfold.session import get_shuffle_partitions
from ledgerfold.sources.scratch import materialize

SHINGLE_SET_SCHEMA = "node BIGINT, shingles ARRAY<BIGINT>"

# The number of centres per active bucket grows by this factor each iteration, keeping the iteration count low.
_CENTRE_GROWTH = 32
_SHINGLES_PER_TILE = 2**22
_HASH_RANGE = 2**40
# ``shared`` is an upper bound on a member's shingle overlap with any candidate it must be compared to in this bucket.
_MEMBER_COLUMNS = ("bucket", "node", "size", "shared", "component")


def find_similarity_components(
    signatures: DataFrame, load_sets: Callable[[DataFrame], DataFrame], percent: int
) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest connected node), omitting rows where they are equal.

    Two nodes are linked if they share a bucket and the Jaccard similarity of their full sets is at least ``percent``.
    ``signatures`` is a materialized table with a unique ``node`` and the ``SIGNATURE_SCHEMA`` columns. ``load_sets``
    returns a ``SHINGLE_SET_SCHEMA`` row for each ``node`` in a DataFrame. Empty sets are never linked.
    """
    ship_package(signatures.sparkSession)
    non_empty = signatures.filter("size > 0")
    # Buckets dominate a signature's size, so only shuffle and rewrite them for sets that may have duplicates.
    duplicate_digests = materialize(
        non_empty.groupBy("digest").count().filter("count > 1").drop("count")
    )
    candidates = possibly_in(non_empty, duplicate_digests, ["digest"])
    representatives = materialize(
        candidates.groupBy("digest", "size", "buckets").agg(F.min("node").alias("node"))
    )
    singletons = surely_not_in(non_empty, duplicate_digests, ["digest"]).select(
        *representatives.columns
    )
    labels = _label_distinct_sets(singletons.union(representatives), load_sets, percent)
    labelled = representatives.join(labels, "node", "left")
    by_digest = materialize(
        labelled.selectExpr(
            "digest", "node AS original", "coalesce(component, node) AS component"
        )
    )
    duplicates = (
        candidates.join(by_digest, "digest")
        .filter("node != original")
        .select("node", "component")
    )
    return duplicates.unionByName(labels).filter("node != component")


def _label_distinct_sets(
    signatures: DataFrame, load_sets: Callable[[DataFrame], DataFrame], percent: int
) -> DataFrame:
    exploded = signatures.select("node", "size", explode("buckets").alias("bucket"))
    bucket_stats = exploded.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("members")
    )
    collisions = materialize(bucket_stats.filter("members > 1"))
    members = materialize(
        possibly_in(exploded, collisions, ["bucket"])
        .join(collisions, "bucket")
        .selectExpr(
            "bucket",
            "node",
            "size",
            "size AS shared",
            "node AS component",
            "node = centre AS is_centre",
        )
    )
    labels = members.select("node", "component").limit(0)
    sets = materialize(load_sets(members.select("node").distinct()))
    for iteration in itertools.count(1):
        verified_edges = _confirmed(_star_edges(members, percent), sets, percent)
        remaining = members.filter("NOT is_centre").select(*_MEMBER_COLUMNS)
        if not verified_edges.isEmpty():
            merges = find_connected_components(verified_edges)
            labels = materialize(_relabel(labels, merges).unionByName(merges))
            remaining = materialize(_relabel(remaining, merges))
        members = _filter_active_buckets(remaining, percent)
        if iteration == 1:
            members = _split_hot_buckets(members, sets, percent)
        if members.isEmpty():
            return labels
        hash_fraction = pmod(xxhash64("node"), lit(_HASH_RANGE)) / _HASH_RANGE
        is_sampled = hash_fraction * col("outsiders") < float(_CENTRE_GROWTH**iteration)
        members = members.withColumn(
            "is_centre", is_sampled & (col("component") != col("largest"))
        )


def _star_edges(members: DataFrame, percent: int) -> DataFrame:
    """Return the distinct centre-member candidate pairs that span two components and pass the size filter."""
    centres = members.filter("is_centre").select(
        "bucket", struct("node", "size", "shared", "component").alias("hub")
    )
    pairs = members.join(centres, "bucket").filter(
        "component != hub.component AND (NOT is_centre OR node > hub.node)"
    )
    candidates = pairs.filter(
        f"(100 + {percent}) * least(shared, hub.shared) >= {percent} * (size + hub.size)"
    )
    columns = (
        "node",
        "hub.node AS centre",
        "component",
        "hub.component AS parent",
        "size + hub.size AS shingles",
    )
    return materialize(candidates.selectExpr(*columns).distinct())


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the component pairs (``node``, ``parent``) linked by an edge that meets the Jaccard threshold.

    Edges are verified in tiles of bounded size. A set is shuffled to each tile once, rather than once per edge.
    """
    total_shingles = edges.agg(F.sum("shingles")).first()[0]
    if not total_shingles:
        return edges.select("node", "parent")
    # A saturated key filter passes every set, so allocate enough tiles for all of them.
    n_tiles = max(
        get_shuffle_partitions(edges.sparkSession),
        (total_shingles + estimate_size_bytes(sets) // 8) // _SHINGLES_PER_TILE,
    )
    node_tile = pmod(xxhash64("node"), lit(n_tiles))
    tiled_edges = edges.withColumn("tile", node_tile)
    # Edges are hash-partitioned by member, so only centres need a join to look up their target tiles.
    member_sets = possibly_in(sets, edges, ["node"]).withColumn("for_tile", node_tile)
    centre_tiles = tiled_edges.selectExpr("centre AS node", "tile AS for_tile")
    centre_sets = possibly_in(sets, centre_tiles, ["node"]).join(
        centre_tiles.distinct(), "node"
    )

    def verify_edges(tile_edges: pa.Table, tile_sets: pa.Table) -> pa.Table:
        release_memory()
        sets_by_node = dict(
            zip(tile_sets["node"].to_pylist(), tile_sets["shingles"].to_numpy())
        )
        linked = set()
        for edge in tile_edges.to_pylist():
            components = edge["component"], edge["parent"]
            if components not in linked:
                merged = np.sort(
                    np.concatenate(
                        [sets_by_node[edge["node"]], sets_by_node[edge["centre"]]]
                    ),
                    kind="stable",
                )
                overlap = np.count_nonzero(merged[1:] == merged[:-1])
                if 100 * overlap >= percent * (len(merged) - overlap):
                    linked.add(components)
        pairs = np.array(list(linked), np.int64).reshape(-1, 2)
        return pa.table({"node": pairs[:, 0], "parent": pairs[:, 1]})

    sets_by_tile = member_sets.unionByName(centre_sets).groupBy("for_tile")
    return materialize(
        tiled_edges.groupBy("tile")
        .cogroup(sets_by_tile)
        .applyInArrow(verify_edges, "node BIGINT, parent BIGINT")
    )


def _relabel(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(
        merges.selectExpr("node AS component", "component AS merged"),
        "component",
        "left",
    )
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_active_buckets(members: DataFrame, percent: int) -> DataFrame:
    """Keep members that may still be linked, adding their bucket's ``largest`` component and ``outsiders`` count."""
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("count"), F.min("size").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        (F.sum("count") > _CENTRE_GROWTH).alias("is_crowded"),
        F.min("size").alias("least_size"),
    )
    active_members = members.join(
        materialize(bucket_stats.filter("outsiders > 0")), "bucket"
    )
    return materialize(
        active_members.filter(
            f"(100 + {percent}) * shared >= {percent} * (size + least_size)"
        )
    )


def _split_hot_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Reassign the members of hot buckets to one bucket for each of their rarest shingles.

    Hot buckets form when different texts share a passage or template. Prefix filtering loses no links, and stops
    that shared boilerplate from generating candidate pairs.
    """
    hot_nodes = materialize(
        members.filter("is_crowded").select("node", "size", "component").distinct()
    )
    total_shingles = hot_nodes.agg(F.sum("size")).first()[0]
    if not total_shingles:
        return members
    prefixes = select_prefix_shingles(
        possibly_in(sets, hot_nodes, ["node"]).join(hot_nodes, "node"),
        total_shingles,
        percent,
    )
    rebucketed = prefixes.withColumnRenamed("shingle", "bucket").select(
        *_MEMBER_COLUMNS
    )
    return _filter_active_buckets(
        materialize(
            members.filter("NOT is_crowded").select(*_MEMBER_COLUMNS).union(rebucketed)
        ),
        percent,
    )
