"""Exact subtotals for non-additive measures."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerfold.catalog import job
from ledgerfold.operators.cogroup import cogroup_by_key
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.quantiles import exact_quantiles
from ledgerfold.operators.subtotals import (
    LEVEL_ID,
    count_distinct_per_level,
    label_totals,
)
from ledgerfold.plans.figures import (
    ACCR,
    ARAP,
    ENTITY,
    HAS_REPORTED_STATUS,
    OVERVIEW_LEVELS,
    PAIR,
    PARTY,
    TIER,
)
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_tables


def medians_and_counts(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute exact distinct counts and lower medians per entity and tier level, without a single-task bottleneck."""
    keys = [LEVEL_ID, ENTITY, TIER]
    tiered = materialize(
        with_tier(invoices, tiers, join_lookup).select(
            "invoice_id", *PAIR, TIER, "status", "value"
        )
    )
    reported = tiered.filter(HAS_REPORTED_STATUS)
    quantiles = {"median": Fraction(1, 2)}
    medians = materialize(
        exact_quantiles(
            reported, [ENTITY, TIER, "status"], "value", quantiles, OVERVIEW_LEVELS
        )
    )
    count_input = tiered.withColumnRenamed(PARTY, "party")
    measure_dfs = {
        "distinct_invoices": count_distinct_per_level(
            count_input, OVERVIEW_LEVELS, "invoice_id"
        ),
        "distinct_counterparties": count_distinct_per_level(
            count_input, OVERVIEW_LEVELS, "party"
        ),
        "median_arap": medians.filter(col("status") == ARAP).drop("status"),
        "median_accr": medians.filter(col("status") == ACCR).drop("status"),
    }
    return label_totals(cogroup_by_key(measure_dfs, keys), OVERVIEW_LEVELS)


@job
def subtotal_medians_and_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct invoice and counterparty counts and each status's lower median per entity and tier subtotal."""
    return medians_and_counts(*read_tables(spark, data_dir, "invoices", "tiers"))
