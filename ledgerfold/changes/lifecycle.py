"""Invoice status transitions and late-arriving bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from ledgerfold.catalog import job
from ledgerfold.changes.log import IS_APPLICABLE, VERSION, bookings, month_of_change
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import Measure, finalize_measures, summarize
from ledgerfold.operators.ordered import PreviousNonNull, with_window_columns
from ledgerfold.operators.rows import union_by_name
from ledgerfold.plans.figures import ACCR, ARAP, ENTITY
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_table, read_tables

_TRANSITION_MEASURES = (
    Measure("change_count", F.sum, "1"),
    Measure("sum_value", F.sum, "value"),
)
_CLOSE_MEASURES = (
    Measure("booking_count", F.sum, "1"),
    Measure("late_count", count_if, "days_after > 0", merge=F.sum),
    Measure(
        "late_arap", F.sum, f"IF(days_after > 0 AND status = '{ARAP}', value, NULL)"
    ),
    Measure(
        "late_accr", F.sum, f"IF(days_after > 0 AND status = '{ACCR}', value, NULL)"
    ),
    Measure("days_until_complete", F.max, "greatest(days_after, 0)"),
)


def status_moves(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate invoice status transitions by entity, ``from_status`` and ``to_status``.

    The opening ledger provides an invoice's first version. If its rows have conflicting statuses, the first change
    is a transition from a null status, flagged ``from_disputed``. Entity and value are taken after the change.
    Neither a delete nor the change that follows one counts as a transition.
    """
    change_versions = changes.filter(IS_APPLICABLE).selectExpr(
        "invoice_id",
        *VERSION,
        ENTITY,
        "value",
        "struct(op != 'delete' AS live, status, false AS disputed) AS state",
    )
    change_versions = materialize(change_versions.distinct())
    ledger_rows = join_lookup(
        invoices,
        change_versions.select("invoice_id").distinct(),
        ["invoice_id"],
        "semi",
    )
    initial_statuses = ledger_rows.groupBy("invoice_id").agg(
        F.min("status").alias("status"),
        expr("min(struct(status)) != max(struct(status)) AS disputed"),
    )
    state_expr = (
        "struct(true AS live, IF(disputed, NULL, status) AS status, disputed) AS state"
    )
    versions = materialize(
        union_by_name(
            [change_versions, initial_statuses.selectExpr("invoice_id", state_expr)]
        )
    )

    lagged = with_window_columns(
        versions, ["invoice_id"], VERSION, earlier=PreviousNonNull("state")
    )
    transitions = lagged.filter(
        "earlier.live AND state.live AND (earlier.disputed OR NOT earlier.status <=> state.status)"
    )
    group_keys = {
        "from_status": "earlier.status",
        "to_status": "state.status",
        "from_disputed": "earlier.disputed",
    }
    keyed_transitions = transitions.withColumns(
        {name: col(source) for name, source in group_keys.items()}
    )
    totals = summarize(keyed_transitions, [ENTITY, *group_keys], _TRANSITION_MEASURES)
    return finalize_measures(totals, _TRANSITION_MEASURES)


def late_bookings(changes: DataFrame) -> DataFrame:
    """Summarize bookings received after month end, and the maximum delay, by ``month_start`` and entity."""
    booking_rows = bookings(
        changes, [ENTITY, "status", "value", "changed_at", "received_at"]
    )
    days_after = expr(
        "datediff(CAST(received_at AS DATE), last_day(CAST(changed_at AS DATE))) AS days_after"
    )
    with_delay = booking_rows.select("*", month_of_change(), days_after)
    return finalize_measures(
        summarize(with_delay, ["month_start", ENTITY], _CLOSE_MEASURES), _CLOSE_MEASURES
    )


@job
def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoice value by entity and status transition, such as from accrued to receivable."""
    return status_moves(*read_tables(spark, data_dir, "invoices", "invoice_changes"))


@job
def bookings_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each entity's bookings received after month end, and the days until the month was complete."""
    return late_bookings(read_table(spark, data_dir, "invoice_changes"))
