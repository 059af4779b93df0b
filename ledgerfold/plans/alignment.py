"""Cogroup and outer join jobs that align multiple inputs by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from ledgerfold.catalog import job
from ledgerfold.functions.arrays import collect_sorted
from ledgerfold.operators.cogroup import (
    PAGE_NO,
    PAGE_SIZE,
    cogroup_by_key,
    cogroup,
    collect_pages,
)
from ledgerfold.operators.joins import join_lookup, join_on, join_outer
from ledgerfold.operators.measures import Measure
from ledgerfold.plans.figures import (
    MEASURES_WITH_COUNT,
    MEASURES,
    PAIR,
    PARTY,
    REPORT_KEYS,
    TIER,
    summarize_pairs,
)
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_table, read_tables


def split_by_measure(
    summary: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> dict[str, DataFrame]:
    """Return one DataFrame per measure, dropping rows where it is null. ``summary`` is evaluated only once."""
    materialized = materialize(summary)
    return {
        measure.name: materialized.select(*keys, measure.name).dropna(
            subset=measure.name
        )
        for measure in measures
    }


def collect_tiers_and_invoice_ids(
    invoices: DataFrame, tiers: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each counterparty's ``invoice_ids``, with its full ``tier_list`` on every page. Both are non-null."""
    pages = materialize(collect_pages(invoices, [PARTY], "invoice_id", page_size))
    tier_lists = tiers.groupBy(PARTY).agg(collect_sorted(TIER).alias("tier_list"))
    unmatched_tiers = join_on(
        tier_lists, pages.filter(col(PAGE_NO) == 1), [PARTY], "anti"
    )
    return (
        join_lookup(pages, tier_lists, [PARTY])
        .unionByName(unmatched_tiers, allowMissingColumns=True)
        .select(
            PARTY,
            coalesce(PAGE_NO, lit(1)).alias(PAGE_NO),
            coalesce("tier_list", array()).alias("tier_list"),
            coalesce("invoice_id", array()).alias("invoice_ids"),
        )
    )


@job
def cogroup_invoices_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup tiers and paginated invoice ids for every counterparty present in either table."""
    return collect_tiers_and_invoice_ids(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


@job
def cogroup_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup each counterparty's tiers with its deduplicated, timestamped tier changes, paginating both."""
    tiers, changes = read_tables(spark, data_dir, "tiers", "tier_changes")
    dated_changes = (
        changes.filter("changed_at IS NOT NULL")
        .select("change_id", PARTY, TIER)
        .distinct()
    )
    return cogroup(
        {"listed_tiers": tiers, "changed_tiers": dated_changes.select(PARTY, TIER)},
        [PARTY],
    )


@job
def join_measures_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join the rating, ARAP and ACCR tables on entity and counterparty, leaving missing measures null."""
    tables = split_by_measure(
        summarize_pairs(read_table(spark, data_dir, "invoices")), PAIR, MEASURES
    )
    return join_outer(list(tables.values()), PAIR)


@job
def cogroup_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the count, rating, ARAP and ACCR tables on the report keys, defaulting missing measures to 0."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    summary = with_tier(summarize_pairs(invoices, MEASURES_WITH_COUNT), tiers)
    return cogroup_by_key(
        split_by_measure(summary, REPORT_KEYS, MEASURES_WITH_COUNT),
        REPORT_KEYS,
        default=0,
    )
