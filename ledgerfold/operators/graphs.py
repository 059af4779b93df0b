"""Graph algorithms over ``node`` to ``parent`` edges, supporting arbitrary depth and cycles.

Each iteration applies pointer jumping, so the number of iterations is logarithmic in the depth. Each iteration is
materialized to shared storage, and joins are salted to handle skew from nodes with a high in-degree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import Measure, measure_names, reaggregate
from ledgerfold.operators.rows import union_by_name
from ledgerfold.sources.scratch import materialize

_MAX_HOPS = 2**31 - 1


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node that has a parent other than itself.

    A node with several parents follows the smallest. The root of a path that enters a cycle is the smallest
    node on that cycle.
    """
    min_parents = (
        _filter_valid_edges(edges)
        .groupBy("node")
        .agg(F.min("parent").alias("ancestor"))
    )
    active = materialize(min_parents).selectExpr(
        "*", "node AS smallest", "nullif(node, node) AS root"
    )
    resolved: list[DataFrame] = []
    while True:
        all_nodes = union_by_name([active.withColumn("done", lit(False)), *resolved])
        ancestors = all_nodes.selectExpr(
            "node AS ancestor", "struct(ancestor, smallest, root, done) AS ahead"
        )
        # An unresolved node's candidate root is the smallest node on its ancestor's path segment. On a cycle,
        # an iteration leaves all candidates unchanged only if they equal the cycle's smallest node.
        root = "CASE WHEN ahead IS NULL THEN ancestor WHEN ahead.done THEN ahead.root ELSE ahead.smallest END"
        updated = materialize(
            join_lookup(active, ancestors, ["ancestor"]).selectExpr(
                "node",
                "ahead.ancestor",
                "least(smallest, ahead.smallest) AS smallest",
                f"{root} AS root",
                "coalesce(ahead.done, true) AS done",
                f"NOT root <=> {root} AS changed",
            )
        )
        active = updated.filter("NOT done").drop("done", "changed")
        if active.isEmpty() or updated.filter("done OR changed").isEmpty():
            return union_by_name([*resolved, updated]).select("node", "root")
        resolved.append(updated.filter("done").drop("changed"))


def aggregate_subtrees(
    node_measures: DataFrame, edges: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate measures over each node and its descendants, without building the transitive closure.

    ``node_measures`` has one row for every node, parents included, and ``edges`` has at most one parent per node.
    Nodes on a cycle are all descendants of each other, and each is counted once.
    """
    # Break each cycle at its smallest node's parent edge. The parent gets a cycle id that propagates around the cycle.
    marked_edges = _filter_valid_edges(edges).join(
        find_roots(edges).filter("node = root"), "node", "left"
    )
    propagated_measures = [*measures, Measure("cycle", F.max, "cycle")]
    all_measures = [*propagated_measures, Measure("ancestor", F.max, "ancestor")]
    contributions = [
        node_measures,
        marked_edges.filter("root IS NULL").selectExpr("node", "parent AS ancestor"),
        marked_edges.filter("root IS NOT NULL").selectExpr(
            "parent AS node", "root AS cycle"
        ),
    ]
    # After k iterations a node's totals cover descendants under 2**k hops away, and its ancestor is 2**k hops up.
    while True:
        totals = materialize(
            reaggregate(union_by_name(contributions), ["node"], all_measures)
        )
        active = totals.filter("ancestor IS NOT NULL")
        if active.isEmpty():
            break
        next_ancestors = active.selectExpr("node AS ancestor", "ancestor AS further")
        contributions = [
            totals.drop("ancestor"),
            active.selectExpr("ancestor AS node", *measure_names(propagated_measures)),
            join_lookup(active, next_ancestors, ["ancestor"], "inner").selectExpr(
                "node", "further AS ancestor"
            ),
        ]
    node_map = totals.selectExpr("node", "coalesce(cycle, node) AS holder")
    return join_lookup(
        node_map,
        totals.selectExpr("node AS holder", *measure_names(measures)),
        ["holder"],
    ).drop("holder")


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node in its weakly connected component, where the two differ.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step increases the number of edges.
    """
    oriented = _filter_valid_edges(input_edges).selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges = materialize(oriented.distinct())
    while True:
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("smallest")
        )
        large_star = join_lookup(edges, min_neighbours, ["parent"]).selectExpr(
            "node",
            "coalesce(smallest, parent) AS parent",
            "smallest IS NOT NULL AS moved",
        )
        edges = materialize(large_star)
        # Small-star: connect each node's other smaller neighbours to its smallest neighbour.
        min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        small_star = join_lookup(edges, min_neighbours, ["node"]).selectExpr(
            "IF(parent = smallest, node, parent) AS node",
            "smallest AS parent",
            "moved OR parent != smallest AS moved",
        )
        edges = materialize(
            small_star.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "parent AS component")


def find_nearest_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``node``, ``hops``, ``label`` and ``source`` for each unlabelled node that has a labelled ancestor.

    ``labels`` has one non-null ``label`` per ``node``. All parents are followed. The source with the fewest hops
    is chosen, with ties broken by smallest label, then smallest source. Pointer jumping skips only single-parent
    nodes, so the edge count never grows; each multi-parent node on the chosen path costs one iteration.
    """
    unlabelled_edges = (
        _filter_valid_edges(edges).distinct().join(labels, "node", "anti")
    )
    paths = materialize(
        join_lookup(
            unlabelled_edges, labels.withColumnRenamed("node", "parent"), ["parent"]
        ).selectExpr(
            "node",
            "IF(label IS NULL, parent, NULL) AS target",
            "1L AS length",
            "IF(label IS NULL, NULL, struct(1L AS hops, label, parent AS source)) AS best",
        )
    )
    while True:
        target_states = paths.groupBy(col("node").alias("target")).agg(
            F.min("best").alias("found"),
            expr("IF(count(*) = 1, min(struct(target, length)), NULL) AS sole"),
        )
        candidate = "IF(found IS NULL, NULL, struct(length + found.hops AS hops, found.label, found.source))"
        paths = materialize(
            join_lookup(paths, target_states, ["target"]).selectExpr(
                "node",
                f"CASE WHEN sole IS NULL THEN target WHEN length <= {_MAX_HOPS} THEN sole.target END AS target",
                "length + coalesce(sole.length, 0) AS length",
                f"least(best, {candidate}) AS best",
                f"NOT best <=> least(best, {candidate}) AS improved",
            )
        )
        if paths.filter("improved").isEmpty():
            nearest = (
                paths.filter("best IS NOT NULL")
                .groupBy("node")
                .agg(F.min("best").alias("best"))
            )
            return nearest.selectExpr(
                "node", "CAST(best.hops AS INT) AS hops", "best.label", "best.source"
            )


def _filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.select("node", "parent").filter("node != parent")
