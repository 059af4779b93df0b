"""Roll up report measures over ownership hierarchies. Invoices are aggregated before being joined to the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from ledgerfold.catalog import job
from ledgerfold.operators.graphs import (
    find_connected_components,
    find_nearest_labels,
    find_roots,
    aggregate_subtrees,
)
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import (
    Measure,
    finalize_measures,
    reaggregate,
    summarize,
)
from ledgerfold.operators.rows import union_by_name
from ledgerfold.plans.figures import (
    MEASURES_WITH_COUNT,
    ENTITY,
    MEASURES,
    PARTY,
    SUMS,
    TIER,
)
from ledgerfold.plans.tier_lookup import get_min_tiers
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_tables

_MEMBER_COUNT = Measure("member_count", F.sum, "1")


def consolidate_entities(invoices: DataFrame, tree: DataFrame) -> DataFrame:
    """For each entity in either input, aggregate the member count and measures over itself and its descendants."""
    edges = tree.selectExpr(f"{ENTITY} AS node", "parent_entity AS parent")
    totals = _add_missing_nodes(
        _summarize_by_node(invoices, ENTITY, MEASURES_WITH_COUNT),
        edges,
        MEASURES_WITH_COUNT,
    )
    consolidated = aggregate_subtrees(
        totals, edges, [_MEMBER_COUNT, *MEASURES_WITH_COUNT]
    )
    return finalize_measures(consolidated, MEASURES_WITH_COUNT).withColumnRenamed(
        "node", ENTITY
    )


def totals_by_ultimate_parent(invoices: DataFrame, party_links: DataFrame) -> DataFrame:
    """Aggregate measures by ``ultimate_parent``. Multiple parents and cycles resolve to the smallest party name."""
    with_roots = _summarize_by_node(invoices, PARTY, MEASURES).join(
        find_roots(_to_edges(party_links)), "node", "left"
    )
    with_roots = with_roots.withColumns(
        {"ultimate_parent": coalesce("root", "node"), _MEMBER_COUNT.name: lit(1)}
    )
    totals = finalize_measures(
        reaggregate(with_roots, ["ultimate_parent"], [_MEMBER_COUNT, *MEASURES]),
        MEASURES,
    )
    return totals.withColumnRenamed(_MEMBER_COUNT.name, "counterparties")


def party_groups(invoices: DataFrame, party_links: DataFrame) -> DataFrame:
    """For each party in either input, return its connected component's ``group_key`` (smallest name), size and sums."""
    edges = _to_edges(party_links)
    parties = _add_missing_nodes(_summarize_by_node(invoices, PARTY, SUMS), edges, SUMS)
    members = parties.join(find_connected_components(edges), "node", "left")
    members = materialize(
        members.withColumn("group_key", coalesce("component", "node")).drop("component")
    )
    group_totals = finalize_measures(
        reaggregate(members, ["group_key"], [_MEMBER_COUNT, *SUMS]), SUMS
    )
    return join_lookup(
        members.selectExpr(f"node AS {PARTY}", "group_key"),
        group_totals.toDF("group_key", "group_size", "group_arap", "group_accr"),
        ["group_key"],
    )


def resolve_inherited_tiers(
    invoices: DataFrame, tiers: DataFrame, party_links: DataFrame
) -> DataFrame:
    """Resolve each non-null counterparty's tier, ``source_party`` and distance in ``hops`` (nulls if none is found)."""
    labels = get_min_tiers(tiers.dropna(subset=TIER)).toDF("node", "label")
    direct_tiers = labels.selectExpr("*", "node AS source", "0 AS hops")
    resolved_tiers = union_by_name(
        [direct_tiers, find_nearest_labels(_to_edges(party_links), labels)]
    )
    parties = invoices.select(PARTY).dropna().distinct()
    return parties.join(
        resolved_tiers.toDF(PARTY, TIER, "source_party", "hops"), PARTY, "left"
    )


@job
def entity_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each legal entity's measures with those of its direct and indirect subsidiaries."""
    return consolidate_entities(
        *read_tables(spark, data_dir, "invoices", "entity_tree")
    )


@job
def ultimate_parent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by each counterparty's ultimate parent."""
    return totals_by_ultimate_parent(
        *read_tables(spark, data_dir, "invoices", "party_links")
    )


@job
def connected_party_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's connected component in the undirected ownership graph, with its size and totals."""
    return party_groups(*read_tables(spark, data_dir, "invoices", "party_links"))


@job
def inherit_missing_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger counterparty's tier, falling back to its nearest ancestor that has one."""
    return resolve_inherited_tiers(
        *read_tables(spark, data_dir, "invoices", "tiers", "party_links")
    )


def _to_edges(party_links: DataFrame) -> DataFrame:
    return party_links.selectExpr(f"{PARTY} AS node", "parent_party AS parent")


def _summarize_by_node(
    invoices: DataFrame, key: str, measures: tuple[Measure, ...]
) -> DataFrame:
    return summarize(
        invoices.dropna(subset=key).withColumnRenamed(key, "node"), ["node"], measures
    )


def _add_missing_nodes(
    totals: DataFrame, edges: DataFrame, measures: tuple[Measure, ...]
) -> DataFrame:
    """Add nodes that appear only in ``edges``, and set every node's member count to 1."""
    nodes = edges.selectExpr("explode(array(node, parent)) AS node").dropna()
    return reaggregate(union_by_name([totals, nodes]), ["node"], measures).withColumn(
        _MEMBER_COUNT.name, lit(1)
    )
