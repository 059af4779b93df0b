"""Validate delivered invoice files and load each one exactly once into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_size, coalesce, expr, lit, when

from ledgerfold.functions.csv_text import STANDARD, Dialect
from ledgerfold.sources.csv_lines import check_readable, stream_lines
from ledgerfold.sources.csv_records import (
    RECORD_KEY,
    layout_reject_reason,
    parse_records,
)
from ledgerfold.sources.csv_types import filter_rejected, parse_typed_fields
from ledgerfold.sources.stored import BatchTable
from ledgerfold.sources.tables import INVOICE_COLUMNS, INVOICE_CSV_TYPES
from ledgerfold.streaming.runner import await_streams, start_foreach_batch

REQUIRED_COLUMNS = [name for name in INVOICE_COLUMNS if name != "rating"]

_SCHEMA = ", ".join(
    [
        "file_name STRING, line_no BIGINT, reject_reason STRING",
        *(f"{name} {data_type}" for name, data_type in INVOICE_CSV_TYPES.items()),
        "raw_line STRING, outcome STRING",
    ]
)


def validate_invoices(records: DataFrame) -> DataFrame:
    """Parse non-empty invoice CSV records into typed columns, or set the first applicable reject reason.

    The reasons are ``header`` (unparseable, or missing a required column), ``quoting``, ``width``, ``key`` (no
    integer id, no entity or no counterparty) and ``number`` (an unparseable rating or value). Rejected records
    keep their ``raw_line`` and have null invoice fields; accepted records have a null ``raw_line``.
    """
    has_missing_columns = array_size(array_except(lit(REQUIRED_COLUMNS), "header")) > 0
    content_reject_reason = expr(
        """CASE WHEN invoice_id IS NULL OR legal_entity IS NULL OR counter_party IS NULL THEN 'key'
                WHEN rating IS NULL AND fields.rating != '' OR value IS NULL AND fields.value != '' THEN 'number'
           END"""
    )
    reject_reason = coalesce(
        when(has_missing_columns, "header"),
        layout_reject_reason(),
        content_reject_reason,
    )
    typed = records.filter("raw_line != ''").select(
        "*", *parse_typed_fields(INVOICE_CSV_TYPES)
    )
    return typed.withColumn("reject_reason", reject_reason).selectExpr(
        *RECORD_KEY,
        "reject_reason",
        *(
            f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
            for name in INVOICE_COLUMNS
        ),
        "IF(reject_reason IS NULL, NULL, raw_line) AS raw_line",
    )


class InvoiceLoader:
    """Incrementally loads invoice files into a table stored under ``path``.

    Accepted and quarantined records are two partitions of one table, so a single pass writes both and a
    single rename commits both.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._checkpoint_path = f"{path}/checkpoint"
        self._records = BatchTable(spark, f"{path}/records", _SCHEMA)

    def load(self, input_dir: str, dialect: Dialect = STANDARD) -> None:
        """Load new files from ``input_dir``, tracked by file name. Safe to rerun after an interruption."""
        lines = stream_lines(self._spark, input_dir, dialect)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            check_readable(self._spark, input_dir)
            validated = validate_invoices(
                parse_records(batch, INVOICE_COLUMNS, dialect)
            )
            outcome = expr("IF(reject_reason IS NULL, 'accepted', 'quarantined')")
            self._records.append(
                validated.withColumn("outcome", outcome),
                batch_id,
                partition_by=["outcome"],
            )

        await_streams(start_foreach_batch(lines, process_batch, self._checkpoint_path))

    def invoices(self) -> DataFrame:
        """Return the accepted invoices with their source file and line number."""
        return (
            self._records.read()
            .filter("outcome = 'accepted'")
            .select(*RECORD_KEY, *INVOICE_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their raw text and reject reason."""
        return filter_rejected(self._records.read().filter("outcome = 'quarantined'"))

    def outcomes(self) -> DataFrame:
        """Return every loaded record with either its invoice fields or its reject reason."""
        return self._records.read().select(
            *RECORD_KEY, "reject_reason", *INVOICE_COLUMNS
        )
