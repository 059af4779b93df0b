"""Tier history: latest tiers, validity periods (SCD Type 2) and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, struct

from ledgerfold.catalog import job
from ledgerfold.changes.log import (
    split_by_arrival,
    bookings,
    latest_changes,
    month_of_change,
)
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import (
    Measure,
    finalize_measures,
    reaggregate,
    summarize,
)
from ledgerfold.operators.ordered import (
    Lead,
    PreviousNonNull,
    RowNumber,
    with_window_columns,
)
from ledgerfold.operators.rows import union_by_name
from ledgerfold.operators.subtotals import compute_labelled_subtotals
from ledgerfold.plans.figures import (
    SUMS_WITH_COUNT,
    ENTITY,
    INVOICE_COUNT,
    MEASURES,
    OVERVIEW_LEVELS,
    PARTY,
    SUMS,
    TIER,
    summarize_pairs,
)
from ledgerfold.plans.tier_lookup import get_min_tiers
from ledgerfold.sources.scratch import materialize, new_scratch_path, scratch_scope
from ledgerfold.sources.stored import BatchTable, KeyedTable
from ledgerfold.sources.tables import INVOICE_FIELDS, read_tables

_CHANGE_SCHEMA = (
    "counter_party STRING, changed_at TIMESTAMP_NTZ, change_id BIGINT, tier BIGINT"
)
_PERIOD_SCHEMA = "counter_party STRING, period_no INT, tier BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"


def tier_transitions(tiers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each counterparty's initial ``old_tier`` and its ``new_tier`` after applying the changes."""
    initial_tiers = get_min_tiers(tiers).withColumnRenamed(TIER, "old_tier")
    return initial_tiers.join(
        latest_changes(changes, [PARTY], [TIER]), PARTY, "full"
    ).selectExpr(
        PARTY, "old_tier", "IF(changed_at IS NULL, old_tier, tier) AS new_tier"
    )


def tier_events(tiers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each counterparty's initial tier, with a null ``changed_at``, and its latest change per timestamp."""
    change_events = latest_changes(changes, [PARTY, "changed_at"], [TIER]).drop(
        "change_id"
    )
    changed_parties = changes.filter("changed_at IS NOT NULL").select(PARTY)
    return union_by_name(
        [get_min_tiers(union_by_name([tiers, changed_parties])), change_events]
    )


def tier_periods(tiers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each counterparty's numbered periods, from ``valid_from`` up to ``valid_to``; null is open-ended."""
    # Wrap the tier in a struct so that a withdrawn (null) tier is treated like any other value.
    events = materialize(tier_events(tiers, changes)).withColumn("held", struct(TIER))
    lagged = with_window_columns(
        events, [PARTY], ["changed_at"], held_before=PreviousNonNull("held")
    )
    starts = materialize(
        lagged.filter("NOT held <=> held_before").selectExpr(
            PARTY, TIER, "changed_at AS valid_from"
        )
    )
    periods = with_window_columns(
        starts,
        [PARTY],
        ["valid_from"],
        period_no=RowNumber(),
        valid_to=Lead("valid_from"),
    )
    return periods.selectExpr(
        PARTY, "CAST(period_no AS INT) AS period_no", TIER, "valid_from", "valid_to"
    )


def with_tier_as_of(df: DataFrame, tiers: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the counterparty's tier as of each row's ``changed_at``.

    Rows and tier changes are sorted into one timeline and the tier is forward-filled. Unlike a range join on
    periods, this has no extra cost when a counterparty has both many rows and many changes.
    """
    events = tier_events(tiers, changes).select(
        PARTY, "changed_at", struct(TIER).alias("_set")
    )
    timeline = materialize(
        union_by_name([df, events]).withColumn("_is_row", isnull("_set"))
    )
    forward_filled = with_window_columns(
        timeline, [PARTY], ["changed_at", "_is_row"], _held=PreviousNonNull("_set")
    )
    return forward_filled.filter("_is_row").select(*df.columns, "_held.tier")


def restatement(invoices: DataFrame, tiers: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate invoices by entity, ``old_tier`` and ``new_tier``, including those whose tier is unchanged."""
    party_count = Measure("counterparties", F.sum, f"IF({PARTY} IS NULL, 0, 1)")
    pairs = summarize_pairs(invoices, SUMS_WITH_COUNT).withColumn(
        party_count.name, expr(party_count.value)
    )
    joined = pairs.join(tier_transitions(tiers, changes), PARTY, "left")
    return finalize_measures(
        reaggregate(
            joined,
            [ENTITY, "old_tier", "new_tier"],
            [INVOICE_COUNT, party_count, *SUMS],
        ),
        SUMS,
    )


def monthly_report(
    invoice_changes: DataFrame, tiers: DataFrame, tier_changes: DataFrame
) -> DataFrame:
    """Compute booking subtotals by entity and tier for each ``month_start``."""
    tiered_bookings = with_tier_as_of(
        bookings(invoice_changes, [*INVOICE_FIELDS, "changed_at"]), tiers, tier_changes
    )
    summary = summarize(
        tiered_bookings.select("*", month_of_change()),
        ["month_start", ENTITY, TIER],
        MEASURES,
    )
    return compute_labelled_subtotals(
        summary, OVERVIEW_LEVELS, MEASURES, within=["month_start"]
    )


class TierHistory:
    """Tier validity periods per counterparty, starting from an initial tier list and stored under ``path``.

    The change log is stored too, because a change that only repeated a tier becomes significant when a
    late-arriving change is ordered before it.
    """

    def __init__(self, spark: SparkSession, path: str, tiers: DataFrame) -> None:
        self._tiers = tiers
        self._changes = BatchTable(spark, f"{path}/changes", _CHANGE_SCHEMA)
        self._periods = KeyedTable(spark, f"{path}/periods", _PERIOD_SCHEMA, [PARTY])

    def initialise(self) -> None:
        """Create one open-ended period per counterparty in the tier list. Subsequent calls are no-ops."""
        self._periods.initialise(
            get_min_tiers(self._tiers).withColumn("period_no", lit(1))
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge changes, including late or duplicate ones, rewriting only the affected counterparties' periods."""
        timestamped = changes.filter("changed_at IS NOT NULL").select(
            *self._changes.schema.names
        )
        batch_id = self._changes.append(
            self._changes.unseen(timestamped, ["change_id"])
        )
        # Also apply any batches that an interrupted run stored but didn't apply.
        pending_batch_ids = range(self._periods.next_batch_id(), batch_id + 1)
        changed_parties = self._changes.read(pending_batch_ids).select(PARTY).distinct()
        tiers, log = (
            join_lookup(df, changed_parties, [PARTY], "semi")
            for df in (self._tiers, self._changes.read())
        )
        self._periods.upsert(tier_periods(tiers, log), batch_id)

    def read(self) -> DataFrame:
        """Return all stored validity periods."""
        return self._periods.read()


@job
def tier_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the tier changes, batch by batch, into a ``TierHistory`` at ``output_dir``; return its periods."""
    tiers, changes = read_tables(spark, data_dir, "tiers", "tier_changes")
    history = TierHistory(spark, output_dir or new_scratch_path(spark), tiers)
    history.initialise()
    for batch in split_by_arrival(changes, batches):
        with scratch_scope(spark):
            history.merge(batch)
    return history.read()


@job
def restate_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoice count, counterparty count and value by entity and tier transition."""
    return restatement(
        *read_tables(spark, data_dir, "invoices", "tiers", "tier_changes")
    )


@job
def monthly_report_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's new invoices by entity and tier, using the tier as of booking time."""
    return monthly_report(
        *read_tables(spark, data_dir, "invoice_changes", "tiers", "tier_changes")
    )
