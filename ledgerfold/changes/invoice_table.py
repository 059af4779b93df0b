"""A persistent invoice table that supports out-of-order inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct

from ledgerfold.catalog import job
from ledgerfold.changes.log import (
    IS_APPLICABLE,
    VERSION,
    split_by_arrival,
    latest_invoice_changes,
)
from ledgerfold.sources.scratch import materialize, new_scratch_path, scratch_scope
from ledgerfold.sources.stored import BatchTable, KeyedTable
from ledgerfold.sources.tables import INVOICE_COLUMNS, SCHEMAS, read_tables

_SCHEMA = f"{SCHEMAS['invoices']}, changed_at TIMESTAMP_NTZ, change_id BIGINT, deleted BOOLEAN"
_QUARANTINE_SCHEMA = f"{SCHEMAS['invoice_changes']}, reject_reason STRING"


class InvoiceTable:
    """An invoice table stored under ``path``, with a ``quarantine`` table for invalid changes.

    Each row stores the version of the change that wrote it, and deletes leave tombstones, so stale late-arriving
    changes are detected and ignored. A merge looks up and writes only the affected invoices.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._quarantine = BatchTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)
        self._rows = KeyedTable(spark, f"{path}/invoices", _SCHEMA, ["invoice_id"])

    def initialise(self, invoices: DataFrame) -> None:
        """Load an initial ledger snapshot. Subsequent calls are no-ops."""
        self._rows.initialise(
            invoices.select(*INVOICE_COLUMNS, lit(False).alias("deleted"))
        )

    def next_batch_id(self) -> int:
        """Return the id that follows the last merged batch."""
        return self._rows.next_batch_id()

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes idempotently: an already merged batch id is skipped."""
        if self._rows.has_batch(batch_id):
            return
        reason = expr("IF(changed_at IS NULL, 'undated', 'unknown op')")
        rejected = changes.filter(f"({IS_APPLICABLE}) IS NOT TRUE").withColumn(
            "reject_reason", reason
        )
        with scratch_scope(self._spark):
            # Deduplicating against the quarantine takes two passes, so materialize to avoid rescanning the batch.
            if self._quarantine.batch_ids():
                rejected = materialize(rejected, self._spark)
            self._quarantine.append(self._quarantine.unseen(rejected, ["change_id"]))
            self._rows.upsert(
                self._newer_than_stored(latest_invoice_changes(changes)), batch_id
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return active invoices, optionally as of batch ``as_of``. ``last_change_id`` is null for unchanged rows."""
        return (
            self._rows.read(as_of)
            .filter("NOT deleted")
            .selectExpr(*INVOICE_COLUMNS, "change_id AS last_change_id")
        )

    def effect_of(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows that a merged batch upserted, and the previous rows that it replaced or deleted."""
        batch = self._rows.read_batch(batch_id)
        return batch.filter("NOT deleted"), self._rows.lookup(
            batch, batch_id - 1
        ).filter("NOT deleted")

    def _newer_than_stored(self, latest: DataFrame) -> DataFrame:
        """Filter ``latest`` to the changes that are newer than their invoice's stored version, if it has one."""
        # The initial snapshot is unversioned, so the first batch needs no version check.
        if self.next_batch_id() == 0:
            return latest
        # Materialize the keys because the lookup scans them several times.
        ids = materialize(latest.select("invoice_id"), self._spark)
        version = struct(*VERSION)
        stored = self._rows.lookup(ids, where="change_id IS NOT NULL").select(
            "invoice_id", version.alias("stored")
        )
        return latest.join(stored, "invoice_id", "left").filter(
            isnull("stored") | (version > col("stored"))
        )


@job
def upsert_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the change log in batches into an ``InvoiceTable`` at ``output_dir`` and return the active invoices."""
    invoices, changes = read_tables(spark, data_dir, "invoices", "invoice_changes")
    table = InvoiceTable(spark, output_dir or new_scratch_path(spark))
    table.initialise(invoices)
    for batch in split_by_arrival(changes, batches):
        table.merge(batch, table.next_batch_id())
    return table.read()
