"""Export invoices and their aggregates as CSV lines and files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from ledgerfold.catalog import job
from ledgerfold.functions.csv_text import STANDARD, Dialect
from ledgerfold.operators.measures import finalize_measures, measure_names, reaggregate
from ledgerfold.operators.ordered import RowNumber, with_window_columns
from ledgerfold.operators.rows import conform_columns
from ledgerfold.operators.subtotals import (
    LEVEL_ID,
    TOTAL,
    GroupingSets,
    label_totals,
    pad_totals,
    compute_subtotals,
)
from ledgerfold.plans.figures import (
    ENTITY,
    MEASURES,
    PARTY,
    REPORT_COLUMNS,
    REPORT_KEYS,
    TIER,
    invoice_stats,
    summarize_pairs,
)
from ledgerfold.plans.reports import build_detail_rows
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.csv_output import (
    csv_line,
    with_csv_line,
    write_csv_file,
    write_csv_per_key,
    write_csv_shards,
)
from ledgerfold.sources.csv_types import read_csv
from ledgerfold.sources.scratch import materialize, new_scratch_path
from ledgerfold.sources.tables import INVOICE_COLUMNS, read_table, read_tables

LINE_FORMATS = {
    "csv_line": (INVOICE_COLUMNS, STANDARD),
    "quoted_line": ((PARTY, ENTITY, "value"), Dialect(separator=";", quote_all=True)),
}
ENTITY_REPORT_LEVELS = GroupingSets(
    REPORT_KEYS, [REPORT_KEYS, (ENTITY, TIER), (ENTITY,)]
)


def build_entity_reports(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Build a report per entity, numbered by ``row_no``: each tier's counterparties and subtotal, then the total."""
    pairs = with_tier(summarize_pairs(invoices), tiers)
    subtotals = materialize(
        finalize_measures(
            compute_subtotals(pairs, ENTITY_REPORT_LEVELS, MEASURES), MEASURES
        )
    )
    order = [
        ENTITY_REPORT_LEVELS.keeps(TIER).desc(),
        asc_nulls_last(TIER),
        LEVEL_ID,
        asc_nulls_last(PARTY),
    ]
    numbered = label_totals(
        with_window_columns(subtotals, [ENTITY], order, row_no=RowNumber()),
        ENTITY_REPORT_LEVELS,
    )
    return numbered.select(
        ENTITY, "row_no", LEVEL_ID, PARTY, TIER, *measure_names(MEASURES)
    )


@job
def encode_csv_lines(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, tuple[Sequence[str], Dialect]] = LINE_FORMATS,
) -> DataFrame:
    """Encode each invoice as one CSV line per format, where a format is a column order and a dialect."""
    invoices = read_table(spark, data_dir, "invoices")
    lines = [
        csv_line(invoices, columns, dialect).alias(name)
        for name, (columns, dialect) in formats.items()
    ]
    return invoices.select("invoice_id", *lines)


@job
def compose_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each counterparty's totals as a CSV line by chaining aggregation, padding and encoding transforms."""
    return (
        read_table(spark, data_dir, "invoices")
        .transform(invoice_stats, [PARTY])
        .transform(pad_totals, REPORT_KEYS)
        .transform(with_csv_line, REPORT_COLUMNS)
        .select(PARTY, "csv_line")
    )


@job
def stats_to_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the measures per entity and tier to ``<output_dir>/stats-*.csv`` and return them as CSV lines."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    stats = reaggregate(
        with_tier(summarize_pairs(invoices), tiers), [ENTITY, TIER], MEASURES
    )
    stats = conform_columns(
        materialize(finalize_measures(stats, MEASURES)), REPORT_COLUMNS, fill=TOTAL
    )
    write_csv_shards(
        stats, f"{output_dir or new_scratch_path(spark)}/stats", REPORT_COLUMNS
    )
    return with_csv_line(stats, REPORT_COLUMNS).select(ENTITY, TIER, "csv_line")


@job
def export_entity_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sorted CSV report per entity to ``output_dir`` and return the rows of all reports."""
    reports = materialize(
        build_entity_reports(*read_tables(spark, data_dir, "invoices", "tiers"))
    )
    write_csv_per_key(
        reports,
        output_dir or new_scratch_path(spark),
        ENTITY,
        REPORT_COLUMNS,
        order=["row_no"],
    )
    return reports


@job
def sink_csv_single(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted entity totals to ``<output_dir>/entity_totals.csv`` and read them back."""
    path = f"{output_dir or new_scratch_path(spark)}/entity_totals.csv"
    totals = materialize(
        invoice_stats(read_table(spark, data_dir, "invoices"), [ENTITY])
    )
    write_csv_file(totals, path, totals.columns, order=[ENTITY])
    return read_csv(spark, path, dict(totals.dtypes))


@job
def sink_csv_sharded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the detail rows as shards to ``<output_dir>/detail/part-*.csv`` and read them back."""
    detail_dir = f"{output_dir or new_scratch_path(spark)}/detail"
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    detail = materialize(build_detail_rows(summarize_pairs(invoices), tiers))
    write_csv_shards(detail, f"{detail_dir}/part", REPORT_COLUMNS)
    return read_csv(spark, detail_dir, dict(detail.dtypes))
