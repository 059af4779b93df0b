"""A materialized main report, updated incrementally per entity-counterparty pair."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerfold.catalog import job
from ledgerfold.changes.invoice_table import InvoiceTable
from ledgerfold.changes.log import split_by_arrival
from ledgerfold.changes.tallies import (
    BY_ENTITY_AND_TIER,
    BY_PAIR,
    IncrementalAggregates,
    by_rating,
)
from ledgerfold.operators.measures import finalize_measures, reaggregate
from ledgerfold.operators.pruning import build_pushdown_filter
from ledgerfold.operators.rows import union_by_name
from ledgerfold.operators.subtotals import (
    LEVEL_ID,
    expand_grouping_sets,
    label_totals,
    compute_subtotals,
)
from ledgerfold.plans.figures import (
    MEASURES_WITH_COUNT,
    CUBE_LEVELS,
    ENTITY,
    MEASURE_SCHEMA,
    MEASURES,
    OVERVIEW_LEVELS,
    PAIR,
    PAIR_SCHEMA,
    PARTY,
    REPORT_COLUMNS,
    REPORT_KEYS,
    TIER,
)
from ledgerfold.plans.tier_lookup import get_min_tiers, with_listed_tier
from ledgerfold.sources.scratch import materialize, new_scratch_path, scratch_scope
from ledgerfold.sources.stored import INITIAL_BATCH, BatchTable, KeyedTable
from ledgerfold.sources.tables import SCHEMAS, read_tables

_PAIR_LEVELS = replace(CUBE_LEVELS, kept=[REPORT_KEYS, PAIR])
_KEYS = (PARTY, ENTITY, TIER, LEVEL_ID)
_SCHEMA = (
    f"level_id INT, {PAIR_SCHEMA}, tier BIGINT, invoice_count BIGINT, {MEASURE_SCHEMA}"
)


class MaterializedReport:
    """The main report, stored under ``path``. All levels are updated atomically."""

    def __init__(self, spark: SparkSession, path: str, tiers: DataFrame) -> None:
        self._path = path
        self._offered_tiers = tiers
        self._tiers = BatchTable(spark, f"{path}/tiers", SCHEMAS["tiers"])
        self._pairs = IncrementalAggregates(spark, f"{path}/pair_tallies", BY_PAIR)
        self._overview = IncrementalAggregates(
            spark, f"{path}/overview_tallies", BY_ENTITY_AND_TIER
        )
        self._rows = KeyedTable(
            spark, f"{path}/report", _SCHEMA, _KEYS, "invoice_count > 0", unique=True
        )

    @cached_property
    def tiers(self) -> DataFrame:
        """The stored tier list. Raises ``ValueError`` if the supplied list differs, as totals would be inconsistent."""
        supplied = get_min_tiers(self._offered_tiers).withColumn(
            TIER, col(TIER).cast("bigint")
        )
        if not self._tiers.batch_ids():
            self._tiers.append(supplied.orderBy(PARTY))
        elif (
            not supplied.union(self._tiers.read())
            .groupBy(PARTY, TIER)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            raise ValueError(
                f"the report at {self._path} was built on another tier list; start a new one for this"
            )
        return self._tiers.read()

    def initialise(self, invoices: DataFrame) -> None:
        """Build the initial report from ``invoices``. Subsequent calls only validate the tier list."""
        tiers = self.tiers
        if self._rows.has_content():
            return
        self._pairs.initialise(by_rating(invoices))
        pairs = reaggregate(self._pairs.read(INITIAL_BATCH), PAIR, MEASURES_WITH_COUNT)
        detail = materialize(with_listed_tier(pairs, tiers))
        self._overview.initialise(detail)
        subtotals = compute_subtotals(
            self._overview.read(INITIAL_BATCH), OVERVIEW_LEVELS, MEASURES_WITH_COUNT
        )
        self._rows.initialise(
            union_by_name([expand_grouping_sets(detail, _PAIR_LEVELS), subtotals])
        )

    def next_batch_id(self) -> int:
        """Return the batch id for the next update."""
        return self._rows.next_batch_id()

    def replace_invoices(
        self, added: DataFrame, removed: DataFrame, batch_id: int
    ) -> None:
        """Apply the ``added`` invoices to the report and retract the ``removed`` ones."""
        self.update(
            materialize(
                self._pairs.apply(by_rating(added), by_rating(removed), batch_id)
            ),
            batch_id,
        )

    def update(self, changed_pairs: DataFrame, batch_id: int) -> None:
        """Upsert the new count and measures of ``changed_pairs``. A group whose count drops to 0 is removed.

        Only those pairs and their few parent subtotals are read and written; subtotals are adjusted by the delta.
        ``changed_pairs`` is evaluated several times, so it should be materialized.
        """
        new_rows = materialize(
            with_listed_tier(
                changed_pairs,
                self.tiers.filter(build_pushdown_filter(changed_pairs, PARTY)),
            )
        )
        # The tier list is fixed, so a pair's current tier matches the tier in its stored detail row.
        old_rows = self._rows.lookup(
            new_rows.withColumn(LEVEL_ID, lit(0)), batch_id - 1
        )
        empty_groups = self._overview.apply(new_rows, old_rows, batch_id).filter(
            "invoice_count = 0"
        )
        subtotals = compute_subtotals(
            self._overview.read(batch_id).unionByName(empty_groups),
            OVERVIEW_LEVELS,
            MEASURES_WITH_COUNT,
        )
        self._rows.upsert(
            union_by_name([expand_grouping_sets(new_rows, _PAIR_LEVELS), subtotals]),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return label_totals(
            finalize_measures(self._rows.read(), MEASURES), CUBE_LEVELS
        ).select(LEVEL_ID, *REPORT_COLUMNS)


def catch_up(report: MaterializedReport, table: InvoiceTable) -> None:
    """Apply every batch that has been merged into the table but not yet into the report."""
    for batch_id in range(report.next_batch_id(), table.next_batch_id()):
        report.replace_invoices(*table.effect_of(batch_id), batch_id)


@job
def refresh_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Materialize the main report at ``output_dir``, then update it with each batch of invoice changes."""
    output_dir = output_dir or new_scratch_path(spark)
    invoices, changes, tiers = read_tables(
        spark, data_dir, "invoices", "invoice_changes", "tiers"
    )
    table = InvoiceTable(spark, output_dir)
    report = MaterializedReport(spark, output_dir, tiers)
    table.initialise(invoices)
    report.initialise(invoices)
    for batch in split_by_arrival(changes, batches):
        with scratch_scope(spark):
            table.merge(batch, table.next_batch_id())
            catch_up(report, table)
    return report.read()
