"""Jobs that read invoice and tier CSV files and write the ordered report or the cube as CSV.

Columns are resolved from each file's own header. Empty and missing fields are null, as are non-integer ratings and
tiers and non-numeric values. Each run appends its rejected records, with their raw text and a reject reason, to a
quarantine table as a new batch; ``read_last_run`` returns that batch.

``dialect`` applies to the input and ``output_dialect`` to the report. Values are parsed as ``value_type``: ``double``,
or ``bigint`` for exact integer sums, in which case records with any other numeric value are quarantined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerfold.functions.csv_text import STANDARD, Dialect
from ledgerfold.functions.numbers import normalise_integer, parse_integer, parse_number
from ledgerfold.operators.rows import union_with_source
from ledgerfold.operators.subtotals import compute_labelled_subtotals
from ledgerfold.plans.figures import CUBE_LEVELS, MEASURES, PAIR, REPORT_COLUMNS
from ledgerfold.plans.reports import build_detail_rows, build_numbered_report
from ledgerfold.plans.tier_lookup import split_listed, with_listed_tier
from ledgerfold.sources.csv_output import write_csv_file, write_csv_shards
from ledgerfold.sources.csv_records import layout_reject_reason, read_records
from ledgerfold.sources.csv_types import (
    filter_accepted,
    filter_rejected,
    summarize_accepted,
    parse_typed_records,
)
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.stored import write_batch
from ledgerfold.sources.tables import INVOICE_CSV_TYPES, TIER_CSV_TYPES


def publish_ordered_report(
    spark: SparkSession,
    invoice_path: str,
    tier_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    dialect: Dialect = STANDARD,
    value_type: str = "double",
    output_dialect: Dialect = STANDARD,
) -> DataFrame:
    """Write the ordered report to a single file at ``output_path`` and return it with row numbers.

    Records with fewer fields than the header are accepted and padded with nulls. ``quarantine_path``
    defaults to ``<output_path>.quarantine``.
    """
    tiers = materialize(
        _read_typed(spark, tier_path, TIER_CSV_TYPES, dialect, allow_short=True)
    )
    invoices = _read_typed(
        spark, invoice_path, _invoice_types(value_type), dialect, allow_short=True
    )
    pairs, rejected_invoices = summarize_accepted(invoices, PAIR, MEASURES)
    report = build_numbered_report(build_detail_rows(pairs, filter_accepted(tiers)))

    rejected_records = union_with_source(
        {"invoices": rejected_invoices, "tiers": filter_rejected(tiers)}
    )
    write_batch(rejected_records, quarantine_path or f"{output_path}.quarantine")
    write_csv_file(report, output_path, REPORT_COLUMNS, ["row_no"], output_dialect)
    return report


def publish_cube_report(
    spark: SparkSession,
    invoice_path: str,
    tier_path: str,
    output_prefix: str,
    quarantine_path: str | None = None,
    dialect: Dialect = STANDARD,
    strict: bool = False,
    shards: int | None = None,
    value_type: str = "double",
    output_dialect: Dialect = STANDARD,
) -> DataFrame:
    """Write the cube as shards to ``<output_prefix>-*.csv`` and return it with level ids.

    Records must have exactly as many fields as the header. The tier lookup uses the raw counterparty as the join key;
    integer keys are normalised afterwards, so ``007`` is grouped with ``7``. Invoices with no matching tier record
    are quarantined or, if ``strict``, fail the job before anything is published.
    """
    tiers = materialize(_read_typed(spark, tier_path, TIER_CSV_TYPES, dialect))
    invoices = _read_typed(spark, invoice_path, _invoice_types(value_type), dialect)
    pairs, rejected_invoices = summarize_accepted(invoices, PAIR, MEASURES)
    if strict:
        pairs = with_listed_tier(pairs, filter_accepted(tiers), strict)
    else:
        pairs, unmatched = split_listed(
            pairs, filter_accepted(invoices), filter_accepted(tiers)
        )
        rejected_invoices = rejected_invoices.unionByName(
            filter_rejected(unmatched.withColumn("reject_reason", lit("no tier")))
        )
    pairs = pairs.withColumns({key: normalise_integer(col(key)) for key in PAIR})
    report = materialize(compute_labelled_subtotals(pairs, CUBE_LEVELS, MEASURES))

    rejected_records = union_with_source(
        {"invoices": rejected_invoices, "tiers": filter_rejected(tiers)}
    )
    write_batch(rejected_records, quarantine_path or f"{output_prefix}.quarantine")
    write_csv_shards(report, output_prefix, REPORT_COLUMNS, shards, output_dialect)
    return report


def _invoice_types(value_type: str) -> dict[str, str]:
    if value_type not in ("double", "bigint"):
        raise ValueError(f"value_type must be 'double' or 'bigint', not {value_type!r}")
    return {**INVOICE_CSV_TYPES, "value": value_type}


def _read_typed(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    dialect: Dialect,
    allow_short: bool = False,
) -> DataFrame:
    reason = layout_reject_reason(allow_short)
    if column_types.get("value") == "bigint":
        value = col("fields.value")
        reason = coalesce(
            reason,
            when(
                parse_integer(value).isNull() & parse_number(value).isNotNull(),
                "number",
            ),
        )
    return parse_typed_records(
        read_records(spark, path, list(column_types), dialect), column_types, reason
    )
