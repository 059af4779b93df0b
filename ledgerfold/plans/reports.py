"""Invoice reports: maximum rating and ARAP and ACCR sums by entity, counterparty and tier.

The two reports follow different rules:

- The **ordered report** tolerates missing and duplicate tier records. An unmatched counterparty gets a null tier,
  and one with two tier records is counted twice. Invoices without an entity or counterparty are dropped, and a
  detail row's sum is null if it has no invoices with that status.
- The **cube** counts each invoice once, under its counterparty's minimum tier, and rejects invoices with no
  matching tier record. Null is a valid grouping key, and null measures are filled with 0.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from ledgerfold.catalog import job
from ledgerfold.operators.measures import finalize_measures
from ledgerfold.operators.ordered import RowNumber, with_window_columns
from ledgerfold.operators.subtotals import (
    LEVEL_ID,
    GroupingSets,
    label_totals,
    compute_labelled_subtotals,
    compute_subtotals,
)
from ledgerfold.plans.figures import (
    CUBE_LEVELS,
    MEASURES,
    ORDERED_LEVELS,
    REPORT_COLUMNS,
    REPORT_KEYS,
    SPEC_LEVELS,
    SUMS,
    TIER,
    summarize_pairs,
)
from ledgerfold.plans.tier_lookup import (
    quarantine,
    split_listed,
    with_all_tiers,
    with_listed_tier,
)
from ledgerfold.sources.csv_output import write_csv_shards
from ledgerfold.sources.scratch import materialize, new_scratch_path
from ledgerfold.sources.tables import read_tables

HAS_BOTH_KEYS = "legal_entity != '' AND counter_party != ''"


def build_detail_rows(pairs: DataFrame, tiers: DataFrame) -> DataFrame:
    """Build the ordered report's detail rows from an entity-counterparty summary."""
    return with_all_tiers(pairs.filter(HAS_BOTH_KEYS), tiers).select(*REPORT_COLUMNS)


def with_subtotals(detail: DataFrame) -> DataFrame:
    """Append five unlabelled subtotal levels to the detail rows. Subtotals are computed from detail rows only."""
    subtotal_levels = replace(
        ORDERED_LEVELS,
        kept=[level for level in ORDERED_LEVELS.kept if level != REPORT_KEYS],
    )
    subtotals = finalize_measures(
        compute_subtotals(detail, subtotal_levels, MEASURES), SUMS
    )
    subtotals = subtotals.filter(isnotnull(TIER) | ~ORDERED_LEVELS.keeps(TIER))
    return detail.select(lit(0).alias(LEVEL_ID), "*").unionByName(subtotals)


def build_numbered_report(detail: DataFrame) -> DataFrame:
    """Build the ordered report from detail rows, assigning ``row_no`` by level, then keys (tiers sort numerically)."""
    numbered = with_window_columns(
        with_subtotals(detail), [], ORDERED_LEVELS.report_order(), row_no=RowNumber()
    )
    return label_totals(numbered, ORDERED_LEVELS).select(
        "row_no", LEVEL_ID, *REPORT_COLUMNS
    )


def build_ordered_report(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Build the ordered report from invoices."""
    return build_numbered_report(build_detail_rows(summarize_pairs(invoices), tiers))


def build_cube_report(
    invoices: DataFrame,
    tiers: DataFrame,
    levels: GroupingSets = CUBE_LEVELS,
    strict: bool = False,
) -> DataFrame:
    """Build the cube at the given levels. Invoices with no tier record are dropped, or fail the job if ``strict``."""
    return compute_labelled_subtotals(
        with_listed_tier(summarize_pairs(invoices), tiers, strict), levels, MEASURES
    )


@job
def report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the ordered report's detail rows: the three measures and tier per entity and counterparty."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    return build_detail_rows(summarize_pairs(invoices), tiers)


@job
def report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered report: numbered detail rows followed by five subtotal levels."""
    return build_ordered_report(*read_tables(spark, data_dir, "invoices", "tiers"))


@job
def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered report's rows, globally sorted and with typed keys, for consumers that read sequentially."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    report = with_subtotals(build_detail_rows(summarize_pairs(invoices), tiers))
    return report.orderBy(*ORDERED_LEVELS.report_order())


@job
def report_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the main report: detail rows, four subtotal levels and the grand total.

    Invoices with no matching tier record are written to ``<output_dir>/quarantine``, or fail the job if ``strict``.
    """
    return _build_validated_cube(
        spark, data_dir, CUBE_LEVELS, output_dir or new_scratch_path(spark), strict
    )


@job
def report_spec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the cube with totals per entity, counterparty, tier and pair, and write it as CSV shards.

    Shards are written to ``<output_dir>/report-*.csv``. Unmatched counterparties are handled as in ``report_cube``.
    """
    output_dir = output_dir or new_scratch_path(spark)
    report = materialize(
        _build_validated_cube(spark, data_dir, SPEC_LEVELS, output_dir, strict)
    )
    write_csv_shards(report, f"{output_dir}/report", REPORT_COLUMNS)
    return report


def _build_validated_cube(
    spark: SparkSession,
    data_dir: str,
    levels: GroupingSets,
    output_dir: str,
    strict: bool,
) -> DataFrame:
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    if strict:
        return build_cube_report(invoices, tiers, levels, strict)
    pairs, unmatched = split_listed(summarize_pairs(invoices), invoices, tiers)
    quarantine(unmatched, output_dir)
    return compute_labelled_subtotals(pairs, levels, MEASURES)
