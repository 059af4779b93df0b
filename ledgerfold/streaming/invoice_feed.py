"""Subtotal reports over a stream of invoices.

Invoices are aggregated per entity-counterparty pair in Spark's state store, and each micro-batch emits only the
updated pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerfold.catalog import job
from ledgerfold.changes.stored_report import MaterializedReport
from ledgerfold.changes.tallies import BY_ENTITY_AND_TIER, IncrementalAggregates
from ledgerfold.changes.tier_history import tier_transitions
from ledgerfold.operators.measures import Measure, summarize
from ledgerfold.operators.pruning import build_pushdown_filter
from ledgerfold.operators.rows import union_by_name
from ledgerfold.operators.subtotals import compute_labelled_subtotals
from ledgerfold.plans.figures import (
    MEASURES_WITH_COUNT,
    ENTITY,
    INVOICE_COUNT,
    MEASURE_SCHEMA,
    MEASURES,
    OVERVIEW_LEVELS,
    PAIR_SCHEMA,
    PARTY,
    TIER,
    summarize_pairs,
)
from ledgerfold.plans.tier_lookup import quarantine_unlisted
from ledgerfold.sources.scratch import materialize, new_scratch_path
from ledgerfold.sources.stored import BatchTable, KeyedTable
from ledgerfold.sources.tables import read_table, stream_table
from ledgerfold.streaming.runner import (
    await_streams,
    start_aggregate_stream,
    start_foreach_batch,
)

_LATEST_CHANGE = Measure("latest", F.max, "struct(changed_at, change_id, tier)")
_LATEST_SCHEMA = "counter_party STRING, latest STRUCT<changed_at: TIMESTAMP_NTZ, change_id: BIGINT, tier: BIGINT>"
_SUBTOTAL_SCHEMA = f"level_id INT, legal_entity STRING, tier STRING, {MEASURE_SCHEMA}"


class LiveReport:
    """The main report for a static tier table, stored under ``path`` with a ``quarantine`` of unmatched invoices."""

    def __init__(self, spark: SparkSession, path: str, tiers: DataFrame) -> None:
        self._path = path
        self._report = MaterializedReport(spark, path, tiers)

    def follow(self, invoices: DataFrame, every: str | None = None) -> None:
        """Consume an invoice stream, resuming from the checkpoints."""
        tiers = self._report.tiers

        def write_quarantine(batch_df: DataFrame, batch_id: int) -> None:
            quarantine_unlisted(batch_df, tiers, self._path, batch_id)

        changed_pairs = summarize_pairs(invoices, MEASURES_WITH_COUNT)
        await_streams(
            start_aggregate_stream(
                changed_pairs,
                self._report.update,
                f"{self._path}/checkpoint/report",
                every,
            ),
            start_foreach_batch(
                invoices, write_quarantine, f"{self._path}/checkpoint/quarantine", every
            ),
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self._report.read()


class TierTotals:
    """Entity and tier subtotals using each counterparty's latest tier, stored under ``path``.

    Aggregates are stored per pair without a tier, so a tier change reclassifies all of a counterparty's earlier
    invoices without rescanning them. Each batch reads only the pairs of the counterparties it affects.
    """

    def __init__(self, spark: SparkSession, path: str, tiers: DataFrame) -> None:
        self._checkpoint_path = f"{path}/checkpoint"
        self._tiers = tiers
        self._pairs = KeyedTable(
            spark, f"{path}/pairs", f"{PAIR_SCHEMA}, {MEASURE_SCHEMA}", [PARTY, ENTITY]
        )
        self._latest = KeyedTable(
            spark, f"{path}/latest_tier_changes", _LATEST_SCHEMA, [PARTY]
        )
        self._overview = IncrementalAggregates(
            spark, f"{path}/overview_tallies", BY_ENTITY_AND_TIER
        )
        self._subtotals = BatchTable(spark, f"{path}/subtotals", _SUBTOTAL_SCHEMA)

    def follow(
        self, invoices: DataFrame, tier_changes: DataFrame, every: str | None = None
    ) -> None:
        """Consume both streams, interleaved in any order, resuming from the checkpoint."""
        events = union_by_name(
            [summarize_pairs(invoices), tier_changes.filter("changed_at IS NOT NULL")]
        )
        await_streams(
            start_aggregate_stream(events, self._store, self._checkpoint_path, every)
        )

    def read(self) -> DataFrame:
        """Return the current subtotals."""
        return self._subtotals.read_latest()

    def _store(self, events: DataFrame, batch_id: int) -> None:
        changed_pairs = events.filter("changed_at IS NULL")
        tier_changes = events.filter("changed_at IS NOT NULL")
        self._pairs.upsert(changed_pairs, batch_id)
        self._latest.accumulate(
            summarize(tier_changes, [PARTY], [_LATEST_CHANGE]),
            [_LATEST_CHANGE],
            batch_id,
        )

        parties = materialize(events.select(PARTY).distinct())
        self._overview.apply(
            self._tiered_pairs(parties, batch_id),
            self._tiered_pairs(parties, batch_id - 1),
            batch_id,
        )
        self._subtotals.append(
            compute_labelled_subtotals(
                self._overview.read(batch_id), OVERVIEW_LEVELS, MEASURES
            ),
            batch_id,
        )

    def _tiered_pairs(self, parties: DataFrame, as_of: int) -> DataFrame:
        """Return the pairs for ``parties`` with their tier at ``as_of``. Each counts as 1 to keep its group active."""
        base_tiers = self._tiers.filter(build_pushdown_filter(parties, PARTY))
        transitions = tier_transitions(
            base_tiers, self._latest.lookup(parties, as_of).select(PARTY, "latest.*")
        )
        tiered_df = (
            self._pairs.lookup(parties, as_of)
            .join(transitions, PARTY, "left")
            .withColumnRenamed("new_tier", TIER)
        )
        return tiered_df.withColumn(INVOICE_COUNT.name, lit(1))


@job
def stream_report_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the main report as invoices arrive, quarantining those whose counterparty is not in the tier table."""
    report = LiveReport(
        spark,
        output_dir or new_scratch_path(spark),
        read_table(spark, data_dir, "tiers"),
    )
    report.follow(stream_table(spark, data_dir, "invoices"), every)
    return report.read()


@job
def stream_retier_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update entity and tier subtotals as invoices and tier changes arrive."""
    totals = TierTotals(
        spark,
        output_dir or new_scratch_path(spark),
        read_table(spark, data_dir, "tiers"),
    )
    totals.follow(
        stream_table(spark, data_dir, "invoices"),
        stream_table(spark, data_dir, "tier_changes"),
        every,
    )
    return totals.read()
