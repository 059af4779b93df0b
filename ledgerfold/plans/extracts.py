"""Row-level extracts of the ledger. None of them requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from ledgerfold.catalog import job
from ledgerfold.operators.rows import (
    mask,
    pack_key,
    project,
    union_by_name,
    union_with_source,
)
from ledgerfold.plans.bundles import extract_bundled_invoices
from ledgerfold.plans.figures import ARAP, HAS_REPORTED_STATUS, PAIR
from ledgerfold.sources.tables import INVOICE_COLUMNS, read_table, read_tables

NARROW_LEDGER_COLUMNS = {
    "status": "ledger",
    "invoice_id": "invoice_id",
    "legal_entity": "legal_entity",
    "counter_party": "counter_party",
    "value": "amount",
}


@job
def filter_status(spark: SparkSession, data_dir: str, status: str = ARAP) -> DataFrame:
    """Return the invoices whose status exactly matches ``status``."""
    return read_table(spark, data_dir, "invoices").filter(col("status") == status)


@job
def mask_rows(spark: SparkSession, data_dir: str, status: str = ARAP) -> DataFrame:
    """Mask the invoices that don't match ``status``, preserving the row count."""
    return mask(read_table(spark, data_dir, "invoices"), col("status") == status)


@job
def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all invoices to the narrow ledger schema, where ``status`` is renamed to ``ledger``."""
    return project(read_table(spark, data_dir, "invoices"), NARROW_LEDGER_COLUMNS)


@job
def split_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ARAP and ACCR invoices in the narrow ledger schema."""
    return project(
        read_table(spark, data_dir, "invoices").filter(HAS_REPORTED_STATUS),
        NARROW_LEDGER_COLUMNS,
    )


@job
def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode invoices as JSON key-value pairs, keyed by entity and counterparty."""
    keyed = pack_key(read_table(spark, data_dir, "invoices"), PAIR)
    return keyed.select(
        *(
            to_json(name, {"ignoreNullFields": "false"}).alias(name)
            for name in keyed.columns
        )
    )


@job
def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ledger and the bundled invoices into one invoice table usable as input to any report."""
    invoices, bundles = read_tables(spark, data_dir, "invoices", "invoice_bundles")
    return union_by_name([invoices, extract_bundled_invoices(bundles)])


@job
def union_invoice_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ledger invoices, bundled invoices and change feed inserts, tagging each row with its source."""
    invoices, bundles, changes = read_tables(
        spark, data_dir, "invoices", "invoice_bundles", "invoice_changes"
    )
    inserts = changes.filter("op = 'insert'").select(*INVOICE_COLUMNS, "changed_at")
    return union_with_source(
        {
            "ledger": invoices,
            "bundle": extract_bundled_invoices(bundles),
            "feed": inserts,
        }
    )
