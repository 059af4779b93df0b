"""Stored incremental aggregates that support retracting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from ledgerfold.operators.measures import measure_names, reaggregate, summarize
from ledgerfold.operators.rows import union_by_name
from ledgerfold.plans.figures import (
    MEASURES_WITH_COUNT,
    SUMS_WITH_COUNT,
    MAX_RATING,
    MEASURE_SCHEMA,
    PAIR,
)
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.stored import KeyedTable

# The counterparty comes first because stored rows are looked up by their first key.
BY_PAIR = "counter_party STRING, legal_entity STRING"
BY_ENTITY_AND_TIER = "legal_entity STRING, tier BIGINT"
_IS_LIVE = "invoice_count > 0"


def by_rating(invoices: DataFrame) -> DataFrame:
    """Aggregate the count and measures by pair and rating, as input for ``IncrementalAggregates``."""
    # Use the same grouping keys as ``IncrementalAggregates`` to avoid a second shuffle there.
    return summarize(
        invoices.withColumn(MAX_RATING.name, col("rating")),
        [*PAIR, MAX_RATING.name],
        SUMS_WITH_COUNT,
    )


class IncrementalAggregates:
    """The count and sums per group and rating, stored under ``path``.

    Counts and sums can be subtracted, and a group's maximum is its highest rating with a positive count, so a maximum
    can decrease without rescanning the source rows. Input rows must contain the keys, count and measures.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str) -> None:
        self._keys = StructType.fromDDL(key_schema).names
        schema = f"{key_schema}, invoice_count BIGINT, {MEASURE_SCHEMA}"
        self._rows = KeyedTable(spark, path, schema, self._keys, live=_IS_LIVE)

    def initialise(self, df: DataFrame) -> None:
        """Build the initial aggregates from ``df``. Subsequent calls are no-ops."""
        self._rows.initialise(self._added_up(df))

    def apply(self, added: DataFrame, removed: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch idempotently and return the new aggregates of its groups. Emptied groups have a count of 0."""
        if batch_id > self._rows.next_batch_id():
            raise ValueError(
                f"batch {self._rows.next_batch_id()} hasn't been counted in, so {batch_id} can't be"
            )
        if not self._rows.has_batch(batch_id):
            retractions = removed.withColumns(
                {name: -col(name) for name in measure_names(SUMS_WITH_COUNT)}
            )
            deltas = materialize(self._added_up(added, retractions))
            self._rows.upsert(
                self._added_up(self._rows.lookup(deltas, batch_id - 1), deltas),
                batch_id,
            )
        upserted = self._rows.read_batch(batch_id)
        with_live_ratings = upserted.withColumn(
            MAX_RATING.name, when(expr(_IS_LIVE), col(MAX_RATING.name))
        )
        return reaggregate(with_live_ratings, self._keys, MEASURES_WITH_COUNT)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return one row per group and rating, which can be reaggregated like any summary."""
        return self._rows.read(as_of)

    def _added_up(self, *dfs: DataFrame) -> DataFrame:
        return reaggregate(
            union_by_name(dfs), [*self._keys, MAX_RATING.name], SUMS_WITH_COUNT
        )
