"""Window calculations over groups of any size, up to a whole table.

A native Spark window sorts each group in one task, so it is used directly only for non-skewed groups. A hot
group is range-partitioned into ordered slices that are processed in parallel, and each slice is then adjusted
with a carry value computed from the other slices of its group.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ledgerfold.operators.joins import join_on
from ledgerfold.operators.skew import estimate_salt_buckets
from ledgerfold.session import get_shuffle_partitions
from ledgerfold.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"
_WHOLE = "_whole"


class WindowCalculation(ABC):
    """A window calculation that can be computed slice by slice."""

    # Whether ``in_slice`` uses its window, which requires repartitioning the rows by slice.
    needs_window = True

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Return the window expression for a group processed in a single task."""

    @abstractmethod
    def slice_summary(self) -> Column:
        """Return the per-slice aggregate used to compute carry values."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return a slice's carry value, using a window over its group's slice summaries."""

    def in_slice(self, window: WindowSpec, carry_value: Column) -> Column:
        """Return a row's result within a slice, adjusted by the slice's carry value."""
        return coalesce(self.over(window), carry_value)


@dataclass(frozen=True)
class RowNumber(WindowCalculation):
    """The 1-based row number within a group, as a bigint."""

    needs_window = False

    def over(self, window: WindowSpec) -> Column:
        return count("*").over(_cumulative_frame(window, 0))

    def slice_summary(self) -> Column:
        return struct(count("*").alias("rows"), F.min(_POSITION).alias("start"))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return (
            F.sum(summary["rows"]).over(_cumulative_frame(summary_window, 0))
            - summary["rows"]
            - summary["start"]
            + 1
        )

    def in_slice(self, window: WindowSpec, carry_value: Column) -> Column:
        return col(_POSITION) + carry_value


@dataclass(frozen=True)
class RunningSum(WindowCalculation):
    """The cumulative sum of a column through the current row, treating null as 0."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return coalesce(F.sum(self.column).over(_cumulative_frame(window, 0)), lit(0))

    def slice_summary(self) -> Column:
        return F.sum(self.column)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return coalesce(
            F.sum(summary).over(_cumulative_frame(summary_window, -1)), lit(0)
        )

    def in_slice(self, window: WindowSpec, carry_value: Column) -> Column:
        return self.over(window) + carry_value


@dataclass(frozen=True)
class PreviousNonNull(WindowCalculation):
    """The last non-null value of a column before the current row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return self.carry(col(self.column), window)

    def slice_summary(self) -> Column:
        return max_by(self.column, when(isnotnull(self.column), col(_POSITION)))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            _cumulative_frame(summary_window, -1)
        )


@dataclass(frozen=True)
class Lead(WindowCalculation):
    """A column's value in the next row. The column may be null only in a group's first row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return self.carry(col(self.column), window)

    def slice_summary(self) -> Column:
        return min_by(self.column, _POSITION)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **calculations: WindowCalculation,
) -> DataFrame:
    """Add one column per window calculation, partitioned by ``keys`` and sorted by ``order_by``.

    Without keys the whole table is one group. With keys, ``df`` is evaluated more than once, so materialize
    it first if it is expensive to compute.
    """
    if not keys:
        return _compute_by_slice(
            df.withColumn(_WHOLE, lit(0)), [_WHOLE], order_by, calculations
        ).drop(_WHOLE)

    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {
        name: calculation.over(window) for name, calculation in calculations.items()
    }
    salt_buckets = estimate_salt_buckets(df, keys)
    if salt_buckets is None:
        return df.withColumns(window_columns)
    skewed_df = _compute_by_slice(
        df.filter(salt_buckets > 1), keys, order_by, calculations
    )
    return (
        df.filter(salt_buckets == 1).withColumns(window_columns).unionByName(skewed_df)
    )


def _compute_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    calculations: Mapping[str, WindowCalculation],
) -> DataFrame:
    # Range boundaries are resampled on every evaluation, so materialize to keep the slices stable.
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_SLICE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    slice_keys = [*keys, _SLICE]
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    slice_window = Window.partitionBy(*slice_keys).orderBy(_POSITION)

    summaries = sliced.groupBy(*slice_keys).agg(
        *(
            calculation.slice_summary().alias(name)
            for name, calculation in calculations.items()
        )
    )
    carry_values = summaries.withColumns(
        {
            name: calculation.carry(col(name), summary_window)
            for name, calculation in calculations.items()
        }
    )
    # The broadcast is bounded: neither slices nor hot keys outnumber the shuffle partitions.
    joined = join_on(sliced, broadcast(carry_values), slice_keys)
    if any(calculation.needs_window for calculation in calculations.values()):
        # Use one task per slice. The window's own shuffle could hash slices together, or AQE could coalesce them.
        joined = joined.repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)
    return joined.withColumns(
        {
            name: calculation.in_slice(slice_window, col(name))
            for name, calculation in calculations.items()
        }
    ).drop(_SLICE, _POSITION)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
