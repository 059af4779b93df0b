"""Concentration analysis of ledger value across entities, counterparties and tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from ledgerfold.catalog import job
from ledgerfold.operators.joins import join_lookup, join_on
from ledgerfold.operators.measures import (
    Measure,
    finalize_measures,
    reaggregate,
    summarize,
)
from ledgerfold.operators.ordered import RowNumber, RunningSum, with_window_columns
from ledgerfold.operators.subtotals import LEVEL_ID, GroupingSets, compute_subtotals
from ledgerfold.plans.figures import (
    ENTITY,
    EXPOSURE,
    MEASURES,
    PAIR,
    PARTY,
    REPORT_KEYS,
    SUM_ARAP,
    TIER,
    summarize_pairs,
)
from ledgerfold.plans.reports import HAS_BOTH_KEYS
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_table, read_tables

_SHARE_LEVELS = GroupingSets((ENTITY, TIER), [(ENTITY,), (TIER,), ()])


def rank_top_pairs(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return each entity's ``top_n`` pairs by ARAP value with their rank (``place``), breaking ties by counterparty.

    Spark also applies the row number limit before the shuffle, so no single task gets all rows of a large entity.
    """
    rank_window = Window.partitionBy(ENTITY).orderBy(
        desc(SUM_ARAP.name), asc_nulls_last(PARTY)
    )
    return pairs.select(*PAIR, row_number().over(rank_window).alias("place")).filter(
        col("place") <= top_n
    )


def top_counterparties_with_others(invoices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each entity's ``top_n`` counterparties, aggregating the rest into one row with a null counterparty."""
    pairs = materialize(finalize_measures(summarize_pairs(invoices), [SUM_ARAP]))
    top_pairs = materialize(rank_top_pairs(pairs, top_n))
    party_count = Measure("counterparties", F.sum, "1")
    ranked = join_on(pairs, top_pairs, PAIR, "left").withColumns(
        {
            PARTY: when(isnotnull("place"), col(PARTY)),
            "place": coalesce("place", lit(top_n + 1)),
            party_count.name: lit(1),
        }
    )
    return finalize_measures(
        reaggregate(ranked, [ENTITY, "place", PARTY], [party_count, *MEASURES]),
        MEASURES,
    )


def subtotal_shares(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute each pair's share of the entity, counterparty, tier and grand ARAP totals (null if the total is 0)."""
    pairs = materialize(
        finalize_measures(
            with_tier(summarize_pairs(invoices, [SUM_ARAP]), tiers), [SUM_ARAP]
        )
    )
    totals = materialize(compute_subtotals(pairs, _SHARE_LEVELS, [SUM_ARAP]))

    def get_totals(*keys: str) -> DataFrame:
        return totals.filter(col(LEVEL_ID) == _SHARE_LEVELS.id_of(keys)).select(
            *keys, SUM_ARAP.name
        )

    joined = join_lookup(
        pairs,
        reaggregate(pairs, [PARTY], [SUM_ARAP]).toDF(PARTY, "of_counterparty"),
        [PARTY],
    )
    joined = join_lookup(joined, get_totals(ENTITY).toDF(ENTITY, "of_entity"), [ENTITY])
    joined = join_lookup(joined, get_totals(TIER).toDF(TIER, "of_tier"), [TIER])
    shares = [
        try_divide(SUM_ARAP.name, divisor).alias(f"share_{divisor}")
        for divisor in ("of_entity", "of_counterparty", "of_tier", "of_total")
    ]
    return joined.withColumn("of_total", get_totals().scalar()).select(
        *REPORT_KEYS, SUM_ARAP.name, *shares
    )


def cumulative_exposure(invoices: DataFrame) -> DataFrame:
    """Rank counterparties by exposure (``place``) and add the running total and cumulative share."""
    exposures = finalize_measures(summarize(invoices, [PARTY], [EXPOSURE]), [EXPOSURE])
    order = [desc(EXPOSURE.name), asc_nulls_last(PARTY)]
    ranked = with_window_columns(
        exposures,
        [],
        order,
        place=RowNumber(),
        running_exposure=RunningSum(EXPOSURE.name),
    )
    share = try_divide("running_exposure", reaggregate(ranked, [], [EXPOSURE]).scalar())
    return ranked.select(
        PARTY, "place", EXPOSURE.name, "running_exposure", share.alias("running_share")
    )


def entity_overlaps(invoices: DataFrame, entities_per_tile: int = 256) -> DataFrame:
    """Compute ``shared_count`` and both exposures for each ``entity_a < entity_b`` with a shared counterparty.

    Invoices are pre-aggregated to one row per entity and counterparty before the self-join, and the join output
    is partially aggregated in the same task. No counterparty therefore produces more joined rows than the result
    has. Skewed counterparties are salted into buckets (tiles) to spread them across tasks.
    """
    pairs = materialize(
        finalize_measures(
            summarize_pairs(invoices.filter(HAS_BOTH_KEYS), [EXPOSURE]), [EXPOSURE]
        )
    )
    shared_parties = pairs.groupBy(PARTY).count().filter("count > 1")
    tile_counts = shared_parties.select(
        PARTY, ceil(col("count") / entities_per_tile).alias("tiles")
    )
    shared_pairs = join_lookup(pairs, tile_counts, [PARTY], "inner")
    salted = shared_pairs.selectExpr(
        PARTY,
        f"pmod(xxhash64({ENTITY}), tiles) AS tile",
        f"{ENTITY} AS entity_a",
        "exposure AS exposure_a",
    )
    replicated = shared_pairs.selectExpr(
        PARTY,
        "explode(sequence(0, tiles - 1)) AS tile",
        f"{ENTITY} AS entity_b",
        "exposure AS exposure_b",
    )
    return (
        salted.join(replicated.hint("shuffle_merge"), [PARTY, "tile"])
        .filter("entity_a < entity_b")
        .groupBy("entity_a", "entity_b")
        .agg(
            count("*").alias("shared_count"),
            *(F.sum(name).alias(name) for name in ("exposure_a", "exposure_b")),
        )
    )


@job
def top_counterparties_with_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's top ten counterparties by ARAP value, plus one row aggregating the rest."""
    return top_counterparties_with_others(read_table(spark, data_dir, "invoices"))


@job
def share_of_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's ARAP value as a share of the entity, counterparty, tier and grand totals."""
    return subtotal_shares(*read_tables(spark, data_dir, "invoices", "tiers"))


@job
def counterparty_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counterparties by descending ARAP plus ACCR value, with the running total and cumulative share."""
    return cumulative_exposure(read_table(spark, data_dir, "invoices"))


@job
def shared_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the counterparties shared by any two entities, and sum each entity's exposure to them."""
    return entity_overlaps(read_table(spark, data_dir, "invoices"))
