"""Reconcile the reports against the source ledger."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from ledgerfold.catalog import job
from ledgerfold.operators.measures import (
    Measure,
    finalize_measures,
    measure_names,
    reaggregate,
    summarize,
)
from ledgerfold.operators.rows import union_by_name, union_with_source, observe_metrics
from ledgerfold.operators.subtotals import LEVEL_ID, compute_labelled_subtotals
from ledgerfold.plans.figures import (
    MEASURES_WITH_COUNT,
    SUMS_WITH_COUNT,
    CUBE_LEVELS,
    ENTITY,
    MEASURES,
    ORDERED_LEVELS,
    PARTY,
    SUMS,
    invoice_stats,
    summarize_pairs,
)
from ledgerfold.plans.reports import HAS_BOTH_KEYS, build_detail_rows, with_subtotals
from ledgerfold.plans.tier_lookup import with_listed_tier
from ledgerfold.sources.scratch import materialize, new_scratch_path
from ledgerfold.sources.stored import write_batch
from ledgerfold.sources.tables import read_table, read_tables


def write_report_with_metrics(
    invoices: DataFrame, tiers: DataFrame, path: str
) -> DataFrame:
    """Write the main report as a new batch at ``path``, and return the row count and sums for each ``stage``.

    Metrics are computed from the persisted pair summary and report, so the ledger is scanned once. Unlike
    task counters, they stay exact when Spark recomputes a stage.
    """
    pairs = materialize(summarize_pairs(invoices, MEASURES_WITH_COUNT))
    matched = with_listed_tier(pairs, tiers)
    report = write_batch(
        compute_labelled_subtotals(matched, CUBE_LEVELS, MEASURES), path
    )
    stage_metrics = {
        "read": _stage_totals(pairs, "invoice_count"),
        "matched": _stage_totals(matched, "invoice_count"),
        "detail": _stage_totals(report.filter(col(LEVEL_ID) == 0), "1"),
        "report": _stage_totals(report, "1"),
    }
    return union_with_source(stage_metrics, "stage")


def control_totals(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute the row count, sums and differences from the ledger totals for each level of the ordered report.

    A negative gap means value was dropped due to a missing key or tier; a positive gap means double counting.
    """
    pairs = materialize(summarize_pairs(invoices))
    report = with_subtotals(build_detail_rows(pairs, tiers)).withColumn(
        "report_rows", lit(1)
    )
    # Replicate the ledger totals row for every level, which also keeps empty levels in the result.
    ledger = reaggregate(pairs, [], SUMS).toDF("ledger_arap", "ledger_accr")
    ledger = ledger.withColumn(LEVEL_ID, explode(lit(list(ORDERED_LEVELS.by_id))))
    measures = _sum_measures(
        ["report_rows", *measure_names(SUMS), "ledger_arap", "ledger_accr"]
    )
    return finalize_measures(
        summarize(union_by_name([report, ledger]), [LEVEL_ID], measures), measures
    ).selectExpr(
        LEVEL_ID,
        "report_rows",
        *measure_names(SUMS),
        "sum_value_arap - ledger_arap AS arap_gap",
        "sum_value_accr - ledger_accr AS accr_gap",
    )


def compare_policies(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Compute each entity's sums under the tolerant and strict policies, and count invoices they weight differently."""
    tier_counts = tiers.groupBy(PARTY).agg(count("*").alias("listings"))
    pairs = summarize_pairs(invoices, SUMS_WITH_COUNT).join(tier_counts, PARTY, "left")
    weighted_pairs = pairs.selectExpr(
        "*",
        f"IF({HAS_BOTH_KEYS}, coalesce(listings, 1), 0) AS tolerant",
        "IF(listings IS NULL, 0, 1) AS strict",
    )
    measures = [
        Measure("disputed_invoices", F.sum, "IF(tolerant = strict, 0, invoice_count)")
    ] + [
        Measure(f"{policy}_{status}", F.sum, f"{policy} * sum_value_{status}")
        for status in ("arap", "accr")
        for policy in ("tolerant", "strict")
    ]
    return finalize_measures(summarize(weighted_pairs, [ENTITY], measures), measures)


@job
def report_stage_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main report to ``<output_dir>/report``, and return the row count and sums for each stage."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    return write_report_with_metrics(
        invoices, tiers, f"{output_dir or new_scratch_path(spark)}/report"
    )


@job
def observe_tap(
    spark: SparkSession, data_dir: str, observation: Observation | str = "invoices_read"
) -> DataFrame:
    """Return the entity totals, and report the input invoice count and sums to ``observation``."""
    return invoice_stats(
        observe_metrics(read_table(spark, data_dir, "invoices"), observation, SUMS),
        [ENTITY],
    )


@job
def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, sums and differences from the ledger totals for each level of the ordered report."""
    return control_totals(*read_tables(spark, data_dir, "invoices", "tiers"))


@job
def report_policy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare entity totals in the tolerant ordered report and the strict cube, and count the affected invoices."""
    return compare_policies(*read_tables(spark, data_dir, "invoices", "tiers"))


def _stage_totals(df: DataFrame, row_count_expr: str) -> DataFrame:
    measures = [
        Measure("row_count", F.sum, row_count_expr),
        *_sum_measures(measure_names(SUMS)),
    ]
    return finalize_measures(summarize(df, [], measures), measures)


def _sum_measures(columns: Iterable[str]) -> list[Measure]:
    return [Measure(name, F.sum, name) for name in columns]
