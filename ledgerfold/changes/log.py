"""Helpers for reading change logs.

Logs are delivered at least once and out of order. For each key, the latest change by ``changed_at`` and then
``change_id`` wins, so neither duplicates nor arrival order can affect a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from ledgerfold.sources.tables import INVOICE_FIELDS

VERSION = ("changed_at", "change_id")
IS_APPLICABLE = "changed_at IS NOT NULL AND op IN ('insert', 'update', 'delete')"
IS_BOOKING = "changed_at IS NOT NULL AND op = 'insert'"


def latest_changes(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the latest timestamped change per key. Uses an aggregate, not a window, to reduce hot keys pre-shuffle."""
    columns = [name for name in (*VERSION, *fields) if name not in keys]
    timestamped = changes.filter("changed_at IS NOT NULL")
    return (
        timestamped.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("latest"))
        .select(*keys, "latest.*")
    )


def latest_invoice_changes(
    changes: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per invoice id and any ``extra_keys``, with a ``deleted`` flag in place of its op."""
    applicable = changes.filter(IS_APPLICABLE).withColumn(
        "deleted", expr("op = 'delete'")
    )
    return latest_changes(
        applicable, ["invoice_id", *extra_keys], ["deleted", *INVOICE_FIELDS]
    )


def bookings(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the timestamped inserts, deduplicating redelivered changes."""
    return (
        changes.filter(IS_BOOKING)
        .select("change_id", *columns)
        .distinct()
        .drop("change_id")
    )


def month_of_change() -> Column:
    """Return ``month_start``, the first day of the month in which a change took effect."""
    return expr("trunc(CAST(changed_at AS DATE), 'month') AS month_start")


def split_by_arrival(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a log into at most ``num_batches`` batches in arrival order, for incremental loading."""
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return []
    boundaries = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    id_ranges = [
        (start, end - 1)
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    ]
    return [
        changes.filter(col("change_id").between(*id_range)) for id_range in id_ranges
    ]
