"""Pushdown filters that enable data skipping when scanning a sorted table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    count,
    isnotnull,
    isnull,
    lit,
)

_MAX_VALUES = 128


def compute_key_stats(keys_df: DataFrame, key: str) -> Row:
    """Compute the number of ``rows``, ``lowest`` and ``highest`` key and approximate ``distinct`` count in one pass."""
    stats = keys_df.agg(count("*"), F.min(key), F.max(key), approx_count_distinct(key))
    return stats.toDF("rows", "lowest", "highest", "distinct").first()


def build_pushdown_filter(
    keys_df: DataFrame, key: str, stats: Row | None = None
) -> Column:
    """Build a predicate that matches every ``key`` value in ``keys_df`` and can be tested on Parquet statistics.

    It uses equality checks at low cardinality and ranges otherwise, so a join must still follow.
    Pass the result of ``compute_key_stats`` as ``stats`` to avoid an extra pass.
    """
    stats = stats or compute_key_stats(keys_df, key)
    # The estimate only avoids collecting values when there are clearly too many. Either predicate covers all keys.
    if stats.distinct <= 2 * _MAX_VALUES:
        values = [
            row[0] for row in keys_df.select(key).distinct().take(_MAX_VALUES + 1)
        ]
        if len(values) <= _MAX_VALUES:
            return _any_of(
                [lit(False), *(col(key).eqNullSafe(value) for value in values)]
            )
    return _any_of(
        [
            isnull(key),
            *(
                col(key).between(*bounds)
                for bounds in _compute_key_ranges(keys_df, key, stats)
            ),
        ]
    )


def _compute_key_ranges(keys_df: DataFrame, key: str, stats: Row) -> list[tuple]:
    """Return ranges covering the keys, splitting integer ranges at gaps wider than one of ``_MAX_VALUES`` buckets.

    This prevents a few old ids among many new ones from forcing a scan of everything in between.
    """
    if not isinstance(stats.lowest, int):
        return [(stats.lowest, stats.highest)]
    width = (stats.highest - stats.lowest) // _MAX_VALUES + 1
    bounds = F.min(key).alias("lowest"), F.max(key).alias("highest")
    buckets = (
        keys_df.filter(isnotnull(key))
        .groupBy(call_function("div", col(key), lit(width)))
        .agg(*bounds)
    )
    ranges = []
    for lower, upper in sorted(buckets.select("lowest", "highest").collect()):
        if ranges and lower - ranges[-1][1] <= width:
            lower = ranges.pop()[0]
        ranges.append((lower, upper))
    return ranges


def _any_of(conditions: Sequence[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
