"""Single-level aggregations of the ledger and their roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerfold.catalog import job
from ledgerfold.operators.measures import (
    Measure,
    finalize_measures,
    reaggregate,
    summarize,
)
from ledgerfold.operators.rows import pack_key, spread_key
from ledgerfold.operators.subtotals import (
    GroupingSets,
    compute_labelled_subtotals,
    pad_totals,
)
from ledgerfold.plans.figures import (
    ENTITY,
    MAX_RATING,
    MEASURES,
    OVERVIEW_LEVELS,
    PAIR,
    PARTY,
    REPORT_KEYS,
    SUMS,
    TIER,
    invoice_stats,
    summarize_pairs,
)
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.scratch import new_scratch_path
from ledgerfold.sources.stored import write_batch
from ledgerfold.sources.tables import read_table, read_tables

SUMMARY_ROWS = Measure("summary_rows", F.sum, "1")


def roll_up_summary(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate a summary's three measures to a coarser grain, counting the summary rows in each group."""
    summary_with_count = summary.withColumn(SUMMARY_ROWS.name, lit(1))
    return finalize_measures(
        reaggregate(summary_with_count, keys, [SUMMARY_ROWS, *MEASURES]), SUMS
    )


@job
def agg_max(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PAIR
) -> DataFrame:
    """Compute the maximum rating per entity and counterparty across all statuses."""
    return summarize(read_table(spark, data_dir, "invoices"), keys, [MAX_RATING])


@job
def agg_sum_where(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PAIR
) -> DataFrame:
    """Sum ARAP and ACCR values per entity and counterparty, returning null where no invoice has that status."""
    return summarize(read_table(spark, data_dir, "invoices"), keys, SUMS)


@job
def agg_stats(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PAIR
) -> DataFrame:
    """Compute all three measures per entity and counterparty in one pass, filling null measures with 0."""
    return invoice_stats(read_table(spark, data_dir, "invoices"), keys)


@job
def agg_reaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the entity-counterparty summary by tier."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    return roll_up_summary(with_tier(summarize_pairs(invoices), tiers), [TIER])


@job
def agg_grouping_sets(
    spark: SparkSession, data_dir: str, levels: GroupingSets = OVERVIEW_LEVELS
) -> DataFrame:
    """Build an overview of all invoices: subtotals by entity and tier, and the grand total."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    return compute_labelled_subtotals(
        with_tier(summarize_pairs(invoices), tiers), levels, MEASURES
    )


@job
def reaggregate_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the entity-counterparty summary to ``<output_dir>/summary`` and roll up the stored rows by counterparty."""
    summary = summarize_pairs(read_table(spark, data_dir, "invoices"))
    return roll_up_summary(
        write_batch(summary, f"{output_dir or new_scratch_path(spark)}/summary"),
        [PARTY],
    )


@job
def pad_total_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity totals padded to the report schema so they can be unioned with other reports."""
    return pad_totals(
        invoice_stats(read_table(spark, data_dir, "invoices"), [ENTITY]), REPORT_KEYS
    )


@job
def unpack_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices by a composite key of entity and status, then flatten the key back into columns."""
    keyed = pack_key(
        read_table(spark, data_dir, "invoices"),
        [ENTITY, "status"],
        ["rating", "status", "value"],
    )
    return spread_key(invoice_stats(keyed.select("key", "record.*"), ["key"]))
