"""Overall and monthly impact of the invoice change log on report measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lead,
    lit,
    struct,
    when,
)

from ledgerfold.catalog import job
from ledgerfold.changes.log import latest_invoice_changes, month_of_change
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.key_filter import mark_possibly_in
from ledgerfold.operators.measures import (
    finalize_measures,
    measure_names,
    reaggregate,
    summarize,
)
from ledgerfold.operators.rows import union_by_name
from ledgerfold.operators.skew import fits_broadcast
from ledgerfold.plans.figures import (
    SUMS_WITH_COUNT,
    ENTITY,
    MAX_RATING,
    MEASURES,
    PAIR,
    SUM_ACCR,
    SUM_ARAP,
)
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import INVOICE_COLUMNS, read_tables

COMPARED_MEASURES = {
    "max_rating": MAX_RATING,
    "sum_arap": SUM_ARAP,
    "sum_accr": SUM_ACCR,
}


def diff_pairs(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` pairs. Measures are null on the side where a pair is absent.

    Each row is flagged as part of the old state, the new state or both, so a single aggregation computes both sides.
    """
    latest_changes = latest_invoice_changes(changes)
    ledger = _partial_pair_measures(
        invoices, latest_changes.select("invoice_id", lit(True).alias("changed"))
    )
    columns = [*PAIR, *measure_names(MEASURES)]
    flagged = ledger.selectExpr(
        *columns, "true AS old", "changed IS NULL AS new"
    ).unionByName(
        _with_measures(latest_changes.filter("NOT deleted")).selectExpr(
            *columns, "false AS old", "true AS new"
        )
    )

    def aggregate_side(side: str) -> Column:
        measures = (
            coalesce(
                measure.combine(expr(f"IF({side}, {measure.name}, NULL)")), lit(0)
            ).alias(name)
            for name, measure in COMPARED_MEASURES.items()
        )
        return when(F.max(side), struct(*measures)).alias(side)

    compared = flagged.groupBy(*PAIR).agg(aggregate_side("old"), aggregate_side("new"))
    return compared.filter("NOT old <=> new").selectExpr(
        *PAIR,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS difference",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in COMPARED_MEASURES
            for side in ("old", "new")
        ),
    )


def balances_by_month(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each entity's month-end count and sums of active invoices for every ``month_start`` with a change.

    To avoid rebuilding the ledger per month, each invoice version is added in the month it takes effect and
    subtracted in the month it expires. The balances are running sums of those deltas.
    """
    monthly_changes = materialize(
        latest_invoice_changes(changes.select("*", month_of_change()), ["month_start"])
    )
    measure_cols = measure_names(SUMS_WITH_COUNT)

    # An entity has at most one delta per calendar month, and the opening ledger's null month sorts first.
    month_window = Window.partitionBy(ENTITY).orderBy("month_start")
    balances = _monthly_deltas(invoices, monthly_changes).select(
        ENTITY,
        col("month_start").alias("since"),
        lead("month_start").over(month_window).alias("until"),
        *(F.sum(name).over(month_window).alias(name) for name in measure_cols),
    )
    months = monthly_changes.agg(collect_set("month_start")).scalar()
    effective_months = "filter(months, month -> (month < since) IS NOT TRUE AND (month >= until) IS NOT TRUE)"
    return (
        balances.filter("invoice_count > 0")
        .withColumn("months", months)
        .selectExpr(
            f"explode({effective_months}) AS month_start", ENTITY, *measure_cols
        )
    )


@job
def report_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs added, removed or updated by the change log, with their old and new measures."""
    return diff_pairs(*read_tables(spark, data_dir, "invoices", "invoice_changes"))


@job
def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's month-end invoice count and ARAP and ACCR balances for every month with a change."""
    return balances_by_month(
        *read_tables(spark, data_dir, "invoices", "invoice_changes")
    )


def _partial_pair_measures(invoices: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Return partial aggregates of the pair measures, left-joined to ``changed_ids`` on invoice id.

    If ``changed_ids`` is too large to broadcast, a direct join would shuffle and sort the entire ledger. Instead,
    invoices that a key filter proves unchanged are pre-aggregated per pair, and only the rest are joined.
    """
    join_keys = ["invoice_id"]
    # Equal ids of different types hash differently, so the key filter is only safe when the types match.
    if (
        not fits_broadcast(changed_ids)
        and invoices.select(join_keys).dtypes == changed_ids.select(join_keys).dtypes
    ):
        changed_ids = materialize(changed_ids)
        flagged = mark_possibly_in(
            invoices.select(*INVOICE_COLUMNS), changed_ids, join_keys, "doubtful"
        )
        if flagged is not None:
            masked = flagged.withColumn(
                "invoice_id", expr("IF(doubtful, invoice_id, NULL)")
            )
            aggs = materialize(
                summarize(masked, [*PAIR, "doubtful", *join_keys], MEASURES)
            )
            return union_by_name(
                [
                    join_lookup(aggs.filter("doubtful"), changed_ids, join_keys),
                    aggs.filter("NOT doubtful"),
                ]
            )
    return join_lookup(_with_measures(invoices), changed_ids, join_keys)


def _with_measures(invoices: DataFrame) -> DataFrame:
    """Add row-level measure columns so that invoices can be re-aggregated like summary rows."""
    return invoices.withColumns(
        {measure.name: expr(measure.value) for measure in MEASURES}
    )


def _monthly_deltas(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the net change in each entity's measures per month, given each invoice's latest change per month."""
    first_change = changes.groupBy("invoice_id").agg(F.min("month_start").alias("ends"))
    next_change = lead("month_start").over(
        Window.partitionBy("invoice_id").orderBy("month_start")
    )
    versions = union_by_name(
        [
            join_lookup(invoices, first_change, ["invoice_id"]),
            changes.withColumn("ends", next_change)
            .withColumnRenamed("month_start", "starts")
            .filter("NOT deleted"),
        ]
    )
    intervals = finalize_measures(
        summarize(versions, [ENTITY, "starts", "ends"], SUMS_WITH_COUNT),
        SUMS_WITH_COUNT,
    )
    deltas = intervals.selectExpr(
        "*", "stack(2, starts, 1, ends, -1) AS (month_start, sign)"
    )
    deltas = deltas.filter("sign = 1 OR ends IS NOT NULL").withColumns(
        {name: expr(f"sign * {name}") for name in measure_names(SUMS_WITH_COUNT)}
    )
    return reaggregate(deltas, [ENTITY, "month_start"], SUMS_WITH_COUNT)
