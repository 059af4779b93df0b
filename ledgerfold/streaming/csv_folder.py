"""Streaming per-entity aggregates over a landing directory of invoice CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerfold.functions.csv_text import STANDARD, Dialect
from ledgerfold.operators.measures import Measure, finalize_measures, reaggregate
from ledgerfold.plans.figures import ENTITY, MEASURES
from ledgerfold.sources.csv_lines import check_readable, stream_lines
from ledgerfold.sources.csv_records import layout_reject_reason, parse_records
from ledgerfold.sources.csv_types import summarize_accepted, parse_typed_records
from ledgerfold.sources.stored import KeyedTable, write_batch
from ledgerfold.sources.tables import INVOICE_CSV_TYPES
from ledgerfold.streaming.runner import await_streams, start_foreach_batch

_FILE_MEASURES = (Measure("record_count", F.sum, "1"), *MEASURES)
# A file never spans micro-batches, so file counts are additive across batches.
_ENTITY_MEASURES = (Measure("file_count", F.sum, "1"), *_FILE_MEASURES)
_SCHEMA = (
    "legal_entity STRING, file_count BIGINT, record_count BIGINT, "
    "max_rating_by_counterparty BIGINT, sum_value_arap DOUBLE, sum_value_accr DOUBLE"
)


class FolderTotals:
    """File counts, record counts and measures per entity, stored under ``path``.

    Empty lines and records that don't match their file's header go to a ``quarantine`` table under the same path.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._entities = KeyedTable(spark, f"{path}/entities", _SCHEMA, [ENTITY])

    def follow(
        self, input_dir: str, dialect: Dialect = STANDARD, every: str | None = None
    ) -> None:
        """Aggregate the files in ``input_dir`` that earlier runs have not processed."""

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            check_readable(self._spark, input_dir)
            self._add_records(
                parse_records(lines, list(INVOICE_CSV_TYPES), dialect), batch_id
            )

        lines = stream_lines(self._spark, input_dir, dialect)
        await_streams(
            start_foreach_batch(lines, process_batch, f"{self._path}/checkpoint", every)
        )

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return finalize_measures(self._entities.read(), MEASURES)

    def _add_records(self, records: DataFrame, batch_id: int) -> None:
        reject_reason = coalesce(
            when(col("raw_line") == "", "empty"), layout_reject_reason()
        )
        typed_df = parse_typed_records(records, INVOICE_CSV_TYPES, reject_reason)
        file_totals, rejected_df = summarize_accepted(
            typed_df, [ENTITY, "file_name"], _FILE_MEASURES
        )
        write_batch(rejected_df, f"{self._path}/quarantine", batch_id)
        batch_totals = reaggregate(
            file_totals.withColumn("file_count", lit(1)), [ENTITY], _ENTITY_MEASURES
        )
        self._entities.accumulate(batch_totals, _ENTITY_MEASURES, batch_id)
