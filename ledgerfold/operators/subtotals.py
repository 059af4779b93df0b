"""Subtotals over a configurable list of grouping sets (levels).

Rows are grouped on typed keys and labelled afterwards based on ``level_id``, so a null key is never mistaken for a
subtotal, and a key whose value equals the label is never merged into one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    transform,
    when,
)

from ledgerfold.operators.measures import Measure, finalize_measures, measure_names

LEVEL_ID = "level_id"
TOTAL = "Total"


@dataclass(frozen=True)
class GroupingSets:
    """The aggregation levels of a report.

    Attributes:
        dimensions: The key columns. A dimension that no level groups by may be absent from the data.
        kept: The dimensions to group by at each level, in report order. Duplicate levels are ignored.
        label: The text shown for rolled-up dimensions.
    """

    dimensions: Sequence[str]
    kept: Sequence[Sequence[str]]
    label: str = TOTAL

    def __post_init__(self) -> None:
        if not self.dimensions or not self.kept:
            raise ValueError("at least one dimension and one level are needed")
        unknown = {name for level in self.kept for name in level} - set(self.dimensions)
        if unknown:
            raise ValueError(
                f"levels name columns that aren't dimensions: {sorted(unknown)}"
            )

    @property
    def by_id(self) -> dict[int, Sequence[str]]:
        """The distinct levels in report order, keyed by ``level_id``."""
        return {self.id_of(level): level for level in self.kept}

    def id_of(self, level: Sequence[str]) -> int:
        """Return the ``level_id``: a bitmask of rolled-up dimensions, with the last dimension as the lowest bit."""
        return sum(self._bit(name) for name in self.dimensions if name not in level)

    def columns_in(self, df: DataFrame) -> list[str]:
        """Return the dimensions present in ``df``."""
        existing_columns = df.columns
        return [name for name in self.dimensions if name in existing_columns]

    def keeps(self, dimension: str) -> Column:
        """Return a predicate that is true when the row's level groups by ``dimension``."""
        return expr(f"({LEVEL_ID} & {self._bit(dimension)}) = 0")

    def report_order(self) -> list[Column]:
        """Return sort keys for unlabelled rows: level order, then each dimension ascending with nulls last."""
        position = array_position(lit(list(self.by_id)), col(LEVEL_ID))
        return [position.asc(), *map(asc_nulls_last, self.dimensions)]

    def _bit(self, dimension: str) -> int:
        return 1 << (len(self.dimensions) - 1 - self.dimensions.index(dimension))


def compute_subtotals(
    summary: DataFrame,
    levels: GroupingSets,
    measures: Sequence[Measure],
    within: Sequence[str] = (),
) -> DataFrame:
    """Roll up a summary to every level in one shuffle, leaving rolled-up dimensions null.

    Spark replicates each input row once per level, so the input is a pre-aggregated summary rather than raw rows.
    The ``within`` columns are part of every grouping set. An empty summary produces no rows, not even a grand total.
    """
    keys = levels.columns_in(summary)
    always_rolled_up = set(levels.dimensions).difference(keys, *levels.kept)
    padded = summary.withColumns({name: lit(0) for name in sorted(always_rolled_up)})
    grouping_sets = [[*within, *level] for level in levels.by_id.values()]
    grouped = padded.groupingSets(grouping_sets, *within, *levels.dimensions).agg(
        grouping_id().cast("int").alias(LEVEL_ID),
        *(measure.of_summaries() for measure in measures),
    )
    return grouped.select(*within, LEVEL_ID, *keys, *measure_names(measures))


def label_totals(df: DataFrame, levels: GroupingSets) -> DataFrame:
    """Cast the dimensions to strings and replace rolled-up dimensions with the total label."""
    return df.withColumns(
        {
            name: when(levels.keeps(name), col(name).cast("string")).otherwise(
                levels.label
            )
            for name in levels.columns_in(df)
        }
    )


def compute_labelled_subtotals(
    summary: DataFrame,
    levels: GroupingSets,
    measures: Sequence[Measure],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute subtotals, fill null measures with their defaults and label the rolled-up dimensions."""
    return label_totals(
        finalize_measures(
            compute_subtotals(summary, levels, measures, within), measures
        ),
        levels,
    )


def expand_grouping_sets(df: DataFrame, levels: GroupingSets) -> DataFrame:
    """Replicate each row once per level without aggregating, setting rolled-up dimensions to null."""
    expanded = df.select(explode(lit(list(levels.by_id))).alias(LEVEL_ID), "*")
    return expanded.withColumns(
        {name: when(levels.keeps(name), col(name)) for name in levels.columns_in(df)}
    )


def count_distinct_per_level(
    df: DataFrame, levels: GroupingSets, column: str
) -> DataFrame:
    """Compute ``distinct_count``, the exact number of distinct non-null values of ``column`` in each group.

    All levels share one shuffle by value, so even the grand total is distributed across all tasks. Each value's
    finest-grained groups are collected into one row, so this is best suited to levels with modest cardinality.
    """
    keys = levels.columns_in(df)
    groups_by_value = df.groupBy(column).agg(
        collect_set(struct(*keys)).alias("_groups")
    )

    def get_level_groups(level_id: int, level: Sequence[str]) -> Column:
        def roll_up_group(group: Column) -> Column:
            return struct(
                lit(level_id), *(when(lit(name in level), group[name]) for name in keys)
            )

        return array_distinct(transform("_groups", roll_up_group))

    groups = concat(
        *(get_level_groups(level_id, level) for level_id, level in levels.by_id.items())
    )
    memberships = groups_by_value.select(column, inline(groups).alias(LEVEL_ID, *keys))
    return memberships.groupBy(LEVEL_ID, *keys).agg(
        count(column).alias("distinct_count")
    )


def pad_totals(
    summary: DataFrame, dimensions: Sequence[str], label: str = TOTAL
) -> DataFrame:
    """Move ``dimensions`` to the front as string columns, adding any missing ones with the value ``label``."""
    columns = summary.columns
    keys = [
        (col(name).cast("string") if name in columns else lit(label)).alias(name)
        for name in dimensions
    ]
    return summary.select(*keys, *(name for name in columns if name not in dimensions))
