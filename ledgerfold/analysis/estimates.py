"""Approximate aggregations with known error, for when an exact result isn't worth the shuffle cost."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
)

from ledgerfold.catalog import job
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import (
    Measure,
    finalize_measures,
    reaggregate,
    summarize,
)
from ledgerfold.operators.rows import union_by_name
from ledgerfold.operators.subtotals import label_totals, compute_subtotals
from ledgerfold.plans.figures import (
    SUMS_WITH_COUNT,
    ENTITY,
    HAS_REPORTED_STATUS,
    OVERVIEW_LEVELS,
    PARTY,
    TIER,
)
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.tables import read_table, read_tables

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Gives a normalized rank error of about 0.2%.
_KLL_K = 1600
# Number of sketch buckets. Each bucket's sketches are merged in a separate task.
_SKETCHED_PARTS = 32
# Keeps the sketch error below one fifth of the heavy-hitter threshold.
_COUNTERS_PER_CANDIDATE = 10
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Estimate distinct invoice id and counterparty counts at the entity and tier levels using HyperLogLog."""
    sketch_agg = partial(hll_sketch_agg, lgConfigK=_HLL_LG_CONFIG_K)
    # Hash the names first because the sketch ignores empty strings.
    input_exprs = {
        "approx_invoices": "invoice_id",
        "approx_counterparties": f"nvl2({PARTY}, xxhash64({PARTY}), NULL)",
    }
    sketches = [
        Measure(name, sketch_agg, expr, merge=hll_union_agg)
        for name, expr in input_exprs.items()
    ]
    merged = _build_merged_sketches(invoices, tiers, sketches)
    return merged.withColumns({name: hll_sketch_estimate(name) for name in input_exprs})


def estimate_quantiles(
    invoices: DataFrame, tiers: DataFrame, ranks: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Compute exact counts and KLL quantile estimates of ARAP and ACCR values at the entity and tier levels."""
    reported = invoices.filter(f"{HAS_REPORTED_STATUS} AND value IS NOT NULL")
    sketch_agg, merge_agg = (
        partial(func, k=_KLL_K)
        for func in (kll_sketch_agg_bigint, kll_merge_agg_bigint)
    )
    sketches = [
        Measure("value_count", F.sum, "1"),
        Measure("sketch", sketch_agg, "value", merge=merge_agg),
    ]
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in ranks.items()
    }
    return (
        _build_merged_sketches(reported, tiers, sketches)
        .withColumns(quantiles)
        .drop("sketch")
    )


def find_heavy_hitters(invoices: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return row counts for counterparties with at least ``min_share`` of the invoices with a non-null counterparty.

    The first pass builds a frequent-items sketch per bucket of partitions. A global heavy hitter is a heavy hitter
    in at least one bucket, regardless of row order. The second pass counts only those candidates, so the long tail
    of counterparties is never shuffled.
    """
    parties = invoices.select(PARTY).dropna()
    top_k = math.ceil(2 / min_share)
    frequent_items = parties.groupBy(spark_partition_id() % _SKETCHED_PARTS).agg(
        F.expr(
            f"approx_top_k({PARTY}, {top_k}, {top_k * _COUNTERS_PER_CANDIDATE}).item AS items"
        )
    )
    # There are at most _SKETCHED_PARTS * top_k candidates, which bounds the broadcast and collect_list below.
    candidates = frequent_items.selectExpr("explode(items) AS candidate").distinct()
    joined = parties.join(broadcast(candidates), F.expr(f"{PARTY} = candidate"), "left")
    counts = joined.groupBy("candidate").count().toDF(PARTY, "approx_rows")
    counts_with_total = counts.agg(
        F.sum("approx_rows").alias("total"), collect_list(struct("*")).alias("counts")
    )
    is_heavy_hitter = isnotnull(PARTY) & (F.expr("approx_rows / total") >= min_share)
    return (
        counts_with_total.select("total", inline("counts"))
        .filter(is_heavy_hitter)
        .drop("total")
    )


def estimate_tier_totals(
    invoices: DataFrame, tiers: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Extrapolate sums from a random sample. Every listed tier and the null tier appear, even with no sampled rows."""
    sampled = invoices.select(PARTY, "status", "value").sample(
        1 / downsample_factor, seed
    )
    all_tiers = [
        tiers.select(TIER),
        tiers.sparkSession.sql(f"SELECT CAST(NULL AS BIGINT) AS {TIER}"),
    ]
    combined = union_by_name(
        [with_tier(summarize(sampled, [PARTY], SUMS_WITH_COUNT), tiers), *all_tiers]
    )
    return finalize_measures(
        reaggregate(combined, [TIER], SUMS_WITH_COUNT), SUMS_WITH_COUNT
    ).selectExpr(
        TIER,
        "invoice_count AS sampled_rows",
        f"sum_value_arap * {downsample_factor} AS est_arap",
        f"sum_value_accr * {downsample_factor} AS est_accr",
    )


@job
def approx_distinct_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice and counterparty counts per entity and tier subtotal."""
    return estimate_distinct(*read_tables(spark, data_dir, "invoices", "tiers"))


@job
def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ARAP and ACCR values per entity and tier subtotal."""
    return estimate_quantiles(*read_tables(spark, data_dir, "invoices", "tiers"))


@job
def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties that account for at least 0.5% of invoices."""
    return find_heavy_hitters(read_table(spark, data_dir, "invoices"))


@job
def sampled_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tier's ARAP and ACCR totals from a 10% sample of invoices."""
    return estimate_tier_totals(*read_tables(spark, data_dir, "invoices", "tiers"))


def _build_merged_sketches(
    invoices: DataFrame, tiers: DataFrame, sketches: list[Measure]
) -> DataFrame:
    """Build sketches per (entity, tier) and merge them for coarser levels, so each invoice is sketched only once."""
    base_sketches = summarize(
        with_tier(invoices, tiers, join_lookup), [ENTITY, TIER], sketches
    )
    return label_totals(
        compute_subtotals(base_sketches, OVERVIEW_LEVELS, sketches), OVERVIEW_LEVELS
    )
