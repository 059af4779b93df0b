"""Variants of the invoice report: custom grouping sets, cleaned input and drill-through to individual invoices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.catalog import job
from ledgerfold.functions.text import empty_as_null, fold
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import (
    Measure,
    finalize_measures,
    measure_names,
    reaggregate,
    summarize,
)
from ledgerfold.operators.rows import pack_key, spread_key
from ledgerfold.operators.subtotals import (
    LEVEL_ID,
    GroupingSets,
    expand_grouping_sets,
    label_totals,
    compute_labelled_subtotals,
)
from ledgerfold.plans.figures import (
    MEASURES_WITH_COUNT,
    CUBE_LEVELS,
    INVOICE_COUNT,
    MAX_RATING,
    MEASURES,
    PAIR,
    PARTY,
    REPORT_KEYS,
    SUMS,
    summarize_pairs,
)
from ledgerfold.plans.tier_lookup import with_listed_tier, with_tier
from ledgerfold.sources.scratch import materialize, new_scratch_path
from ledgerfold.sources.stored import write_batch
from ledgerfold.sources.tables import read_tables

ALL_LEVELS = GroupingSets(
    REPORT_KEYS,
    [level for size in range(4) for level in combinations(REPORT_KEYS, size)],
)

RISK_LEVELS = GroupingSets(
    dimensions=("tier", "status", "rating"),
    kept=[
        ("tier", "status", "rating"),
        ("tier", "status"),
        ("status",),
        ("rating",),
        (),
    ],
    label="All",
)
RISK_MEASURES = (
    INVOICE_COUNT,
    Measure("max_value", F.max, "value", when_empty=None),
    Measure("sum_value", F.sum, "value"),
)


def build_custom_report(
    invoices: DataFrame,
    tiers: DataFrame,
    levels: GroupingSets,
    measures: Sequence[Measure],
) -> DataFrame:
    """Compute subtotals over all invoices. Dimensions and measures may use any invoice column and ``tier``."""
    summary = summarize(
        with_tier(invoices, tiers, join_lookup), levels.dimensions, measures
    )
    return compute_labelled_subtotals(summary, levels, measures)


def build_cleaned_report(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute the cube's levels after normalising keys and statuses and deduplicating. No other rows are dropped."""
    cleaned_invoices = invoices.withColumns(
        {name: _normalize_text(name) for name in (*PAIR, "status")}
    ).distinct()
    pairs = with_tier(
        summarize_pairs(cleaned_invoices),
        tiers.withColumn(PARTY, _normalize_text(PARTY)),
    )
    return compute_labelled_subtotals(pairs, CUBE_LEVELS, MEASURES)


def build_detail_with_overall_rating(
    invoices: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Return one row per pair, with ``max_rating_in_pair`` and the counterparty's maximum rating across entities."""
    pairs = materialize(finalize_measures(summarize_pairs(invoices), SUMS))
    party_ratings = with_tier(reaggregate(pairs, [PARTY], [MAX_RATING]), tiers)
    detail = join_lookup(
        pairs.withColumnRenamed(MAX_RATING.name, "max_rating_in_pair"),
        party_ratings,
        [PARTY],
    )
    return detail.select(*REPORT_KEYS, "max_rating_in_pair", *measure_names(MEASURES))


def key_by_report_row(
    invoices: DataFrame, tiers: DataFrame, levels: GroupingSets = CUBE_LEVELS
) -> DataFrame:
    """Pair each invoice ``record`` with the ``key`` of every cube row that it contributes to."""
    expanded = expand_grouping_sets(
        with_listed_tier(invoices, tiers, join=join_lookup), levels
    )
    return pack_key(label_totals(expanded, levels), [LEVEL_ID, *levels.dimensions])


@job
def report_chosen_levels(
    spark: SparkSession,
    data_dir: str,
    levels: GroupingSets = RISK_LEVELS,
    measures: Sequence[Measure] = RISK_MEASURES,
) -> DataFrame:
    """Compute subtotals for custom grouping sets and measures, by default over tier, status and rating."""
    return build_custom_report(
        *read_tables(spark, data_dir, "invoices", "tiers"), levels, measures
    )


@job
def report_full_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all eight levels over all invoices and write them so that each level can be read independently.

    Each run appends a new batch to ``<output_dir>/cube``, partitioned by ``level_id``.
    """
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    pairs = with_tier(summarize_pairs(invoices, MEASURES_WITH_COUNT), tiers)
    cube = compute_labelled_subtotals(pairs, ALL_LEVELS, MEASURES_WITH_COUNT)
    return write_batch(
        cube, f"{output_dir or new_scratch_path(spark)}/cube", partition_by=[LEVEL_ID]
    )


@job
def report_cleaned_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main report's levels after normalising case and whitespace and deduplicating invoices."""
    return build_cleaned_report(*read_tables(spark, data_dir, "invoices", "tiers"))


@job
def report_counterparty_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail rows with the maximum rating both per pair and per counterparty across all entities."""
    return build_detail_with_overall_rating(
        *read_tables(spark, data_dir, "invoices", "tiers")
    )


@job
def report_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source invoices for every row of the main report; filter on a row's keys to drill through."""
    return spread_key(
        key_by_report_row(*read_tables(spark, data_dir, "invoices", "tiers"))
    )


def _normalize_text(column: str) -> Column:
    return empty_as_null(fold(column))
