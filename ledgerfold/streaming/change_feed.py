"""Tables maintained from the invoice change feed, whose events may be late, duplicated or out of order.

Changes are processed no matter how late they arrive. A watermark would drop late changes, and deduplication state
would grow unbounded without one, so changes are deduplicated against the stored tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from ledgerfold.catalog import job
from ledgerfold.changes.invoice_table import InvoiceTable
from ledgerfold.changes.log import IS_BOOKING
from ledgerfold.changes.tallies import BY_PAIR, IncrementalAggregates, by_rating
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import Measure, finalize_measures, summarize
from ledgerfold.plans.figures import ENTITY, MEASURE_SCHEMA, MEASURES, PAIR, PAIR_SCHEMA
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.scratch import new_scratch_path
from ledgerfold.sources.stored import BatchTable, KeyedTable
from ledgerfold.sources.tables import SCHEMAS, read_table, stream_table
from ledgerfold.streaming.runner import await_streams, start_foreach_batch

_DAYS_LATE = (
    "datediff(CAST(received_at AS DATE), CAST(changed_at AS DATE)) AS days_late"
)
_DAY_KEYS = ("booking_day", ENTITY)
_DAY_MEASURES = (
    Measure("booking_count", F.sum, "1"),
    Measure("late_count", count_if, "days_late > 0", merge=F.sum),
    *MEASURES,
)

_INGESTED_SCHEMA = f"change_id BIGINT, op STRING, {SCHEMAS['invoices']}, changed_at TIMESTAMP_NTZ, tier BIGINT, days_late INT"
_BOOKING_SCHEMA = "change_id BIGINT, booking_day DATE, legal_entity STRING, rating BIGINT, status STRING, value BIGINT, days_late INT"
_DAY_SCHEMA = f"booking_day DATE, legal_entity STRING, booking_count BIGINT, late_count BIGINT, {MEASURE_SCHEMA}"
_PAIR_TOTALS_SCHEMA = f"{PAIR_SCHEMA}, invoice_count BIGINT, {MEASURE_SCHEMA}"


class IngestedChanges:
    """Deduplicated changes enriched with a static tier lookup and arrival delay in days, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, tiers: DataFrame) -> None:
        self._checkpoint_path = f"{path}/checkpoint"
        self._tiers = tiers
        self._changes = BatchTable(spark, f"{path}/changes", _INGESTED_SCHEMA)

    def follow(self, changes: DataFrame, every: str | None = None) -> None:
        """Consume a change stream, resuming from the checkpoint."""
        await_streams(
            start_foreach_batch(changes, self._store, self._checkpoint_path, every)
        )

    def read(self) -> DataFrame:
        """Return the changes ingested so far."""
        return self._changes.read()

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        new_changes = self._changes.unseen(changes, ["change_id"]).selectExpr(
            "*", _DAYS_LATE
        )
        self._changes.append(with_tier(new_changes, self._tiers, join_lookup), batch_id)


class DailyTotals:
    """Aggregates of new invoices by entity and booking day, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint_path = f"{path}/checkpoint"
        self._bookings = BatchTable(spark, f"{path}/bookings", _BOOKING_SCHEMA)
        self._days = KeyedTable(spark, f"{path}/days", _DAY_SCHEMA, _DAY_KEYS)

    def follow(self, changes: DataFrame, every: str | None = None) -> None:
        """Consume a change stream, resuming from the checkpoint and upserting only the affected days."""
        dated_df = changes.filter(IS_BOOKING).selectExpr(
            "*", "CAST(changed_at AS DATE) AS booking_day", _DAYS_LATE
        )
        bookings = dated_df.select(*self._bookings.schema.names)
        await_streams(
            start_foreach_batch(bookings, self._store, self._checkpoint_path, every)
        )

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return finalize_measures(self._days.read(), MEASURES)

    def _store(self, bookings: DataFrame, batch_id: int) -> None:
        self._bookings.append(self._bookings.unseen(bookings, ["change_id"]), batch_id)
        batch_totals = summarize(
            self._bookings.read([batch_id]), _DAY_KEYS, _DAY_MEASURES
        )
        self._days.accumulate(batch_totals, _DAY_MEASURES, batch_id)


class CurrentTotals:
    """Aggregates of active invoices by entity and counterparty, built from an empty ledger and stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._checkpoint_path = f"{path}/checkpoint"
        self._invoices = InvoiceTable(spark, path)
        self._tallies = IncrementalAggregates(spark, f"{path}/pair_tallies", BY_PAIR)
        self._pairs = KeyedTable(
            spark, f"{path}/pairs", _PAIR_TOTALS_SCHEMA, PAIR, live="invoice_count > 0"
        )

    def follow(self, changes: DataFrame, every: str | None = None) -> None:
        """Consume a change stream, resuming from the checkpoint."""
        await_streams(
            start_foreach_batch(changes, self._store, self._checkpoint_path, every)
        )

    def read(self) -> DataFrame:
        """Return the current aggregates."""
        return finalize_measures(self._pairs.read(), MEASURES)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self._invoices.merge(changes, batch_id)
        added, removed = map(by_rating, self._invoices.effect_of(batch_id))
        self._pairs.upsert(self._tallies.apply(added, removed, batch_id), batch_id)


@job
def stream_land_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate changes, add their tier and arrival delay in days, and append them to a table."""
    ingested = IngestedChanges(
        spark,
        output_dir or new_scratch_path(spark),
        read_table(spark, data_dir, "tiers"),
    )
    ingested.follow(stream_table(spark, data_dir, "invoice_changes"), every)
    return ingested.read()


@job
def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain aggregates of new invoices by entity and booking day, updating past days when late data arrives."""
    totals = DailyTotals(spark, output_dir or new_scratch_path(spark))
    totals.follow(stream_table(spark, data_dir, "invoice_changes"), every)
    return totals.read()


@job
def stream_current_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain entity-counterparty aggregates across inserts, updates and deletes, retracting superseded values."""
    totals = CurrentTotals(spark, output_dir or new_scratch_path(spark))
    totals.follow(stream_table(spark, data_dir, "invoice_changes"), every)
    return totals.read()
