"""Measures that can be aggregated per group and then rolled up from those partial aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    mean,
    struct,
    try_divide,
)

# Maps each aggregate function to the function that merges its partial results.
_MERGES = {F.sum: F.sum, F.min: F.min, F.max: F.max, F.count: F.sum, count_if: F.sum}
_AVERAGES = (avg, mean)


@dataclass(frozen=True)
class Measure:
    """An aggregate metric in a report.

    Attributes:
        name: The output column name.
        combine: The aggregate function for input rows, such as ``F.sum``, ``F.max`` or ``F.min``.
        value: The SQL expression to aggregate, evaluated per input row; nulls are ignored.
        when_empty: The default that ``finalize_measures`` uses for a group with no non-null values.
        merge: The aggregate function for partial results of ``combine``. Not needed for sums, minima, maxima and
            counts, or for averages, which are stored as a sum and a count until ``finalize_measures`` divides them.
            Rolling up any other measure without one raises ``ValueError``.
    """

    name: str
    combine: Callable[[Column | str], Column]
    value: str
    when_empty: int | None = 0
    merge: Callable[[Column | str], Column] | None = None

    def of_rows(self) -> Column:
        """Return the expression that aggregates input rows."""
        value = expr(self.value)
        if self._is_average:
            return self._average_parts(F.sum(value.cast("double")), F.count(value))
        return self.combine(value).alias(self.name)

    def of_summaries(self) -> Column:
        """Return the expression that merges partial aggregates of this measure."""
        if self._is_average:
            return self._average_parts(
                F.sum(col(self.name)["total"]), F.sum(col(self.name)["count"])
            )
        merge = self.merge or _MERGES.get(self.combine)
        if merge is None:
            raise ValueError(
                f"{self.name} can't be rolled up from its own results unless it is given a merge"
            )
        return merge(self.name).alias(self.name)

    def shown(self) -> Column:
        """Return the expression that converts this measure's partial aggregate to its final value."""
        partial = col(self.name)
        final_value = (
            try_divide(partial["total"], partial["count"])
            if self._is_average
            else partial
        )
        return coalesce(final_value, lit(self.when_empty))

    @property
    def _is_average(self) -> bool:
        return self.merge is None and self.combine in _AVERAGES

    def _average_parts(self, total: Column, count: Column) -> Column:
        return struct(total.alias("total"), count.alias("count")).alias(self.name)


def summarize(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate all measures by key in one pass. Map-side aggregation prevents skew from hot keys."""
    return df.groupBy(*keys).agg(*(measure.of_rows() for measure in measures))


def reaggregate(
    summary: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Roll a summary up to coarser keys."""
    return summary.groupBy(*keys).agg(*(measure.of_summaries() for measure in measures))


def finalize_measures(summary: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Finalize averages and fill nulls with defaults. Call this last: a filled 0 would override a negative maximum."""
    return summary.withColumns({measure.name: measure.shown() for measure in measures})


def measure_names(measures: Sequence[Measure]) -> list[str]:
    """Return the output column names of ``measures``."""
    return [measure.name for measure in measures]
