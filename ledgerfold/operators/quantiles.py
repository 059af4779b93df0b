"""Exact quantiles, computed without loading a large group's values into a single task.

Uses the nearest-rank method: quantile q of n values is the value at rank ceil(q * n) in ascending order. It is
always one of the input values and keeps their type. Nulls are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    log2,
    row_number,
    signum,
    struct,
    when,
)

from ledgerfold.operators.joins import join_lookup, join_on
from ledgerfold.operators.ordered import RunningSum, with_window_columns
from ledgerfold.operators.skew import estimate_salt_buckets
from ledgerfold.operators.subtotals import LEVEL_ID, GroupingSets, expand_grouping_sets
from ledgerfold.sources.scratch import materialize

_BUCKETS_PER_DOUBLING = 4


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, Fraction],
    grouping_sets: GroupingSets | None = None,
) -> DataFrame:
    """Return one row per group, with a quantile column per named fraction. Suited to large groups.

    The first pass builds a histogram of logarithmic buckets, at most a few hundred per group, to locate the bucket
    containing each quantile. The second pass sorts the distinct values of those buckets only.
    With ``grouping_sets`` over some of the keys, the bucket counts are rolled up to each level instead of the rows.
    """
    bucket = signum(column) * floor(
        log2(F.abs(col(column).cast("double")) + 1) * _BUCKETS_PER_DOUBLING
    )
    bucketed = df.filter(isnotnull(column)).select(
        *keys, column, bucket.cast("int").alias("_bucket")
    )

    counts = materialize(bucketed.groupBy(*keys, "_bucket").count()).withColumn(
        "_cell", struct(*keys, "_bucket")
    )
    bucket_keys = [*keys, "_bucket"]
    if grouping_sets:
        counts = expand_grouping_sets(counts, grouping_sets)
        keys = [LEVEL_ID, *keys]

    window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "_bucket").agg(F.sum("count").alias("count"))
    histogram = histogram.withColumns(
        {
            "_size": F.sum("count").over(window),
            "_through": F.sum("count").over(window.orderBy("_bucket")),
        }
    )
    preceding_count = expr("_through - count")
    target_ranks = [
        struct(
            lit(name).alias("_name"),
            (_place(fraction) - preceding_count).alias("_place"),
        )
        for name, fraction in fractions.items()
    ]
    targets = histogram.select(*keys, "_bucket", "count", inline(array(*target_ranks)))
    target_buckets = join_on(
        targets.filter("_place BETWEEN 1 AND count"),
        counts.drop("count"),
        [*keys, "_bucket"],
    )
    target_buckets = materialize(
        target_buckets.select(
            "_cell.*", struct(*keys, "_name", "_place").alias("_target")
        )
    )

    matched = join_lookup(bucketed, target_buckets, bucket_keys, "inner").select(
        "_target.*", column
    )
    candidates = materialize(matched.groupBy(*keys, "_name", "_place", column).count())
    ranked = with_window_columns(
        candidates, [*keys, "_name"], [column], _through=RunningSum("count")
    )
    quantile_aggs = [
        F.min(when(col("_name") == name, col(column))).alias(name) for name in fractions
    ]
    return ranked.filter("_through >= _place").groupBy(*keys).agg(*quantile_aggs)


def with_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Add group quantiles to each row, dropping null values. Suited to many groups, a few of which may be skewed.

    Non-skewed groups need one shuffle and one window. The rows of skewed groups aren't shuffled at all.
    """
    non_null_df = df.filter(isnotnull(column))
    salt_buckets = estimate_salt_buckets(non_null_df, keys)
    if salt_buckets is None:
        return _with_window_quantiles(non_null_df, keys, column, fractions)
    skewed_df = non_null_df.filter(salt_buckets > 1)
    # There are fewer hot keys than shuffle partitions, which bounds the broadcast.
    skewed_df = join_on(
        skewed_df, broadcast(exact_quantiles(skewed_df, keys, column, fractions)), keys
    )
    return _with_window_quantiles(
        non_null_df.filter(salt_buckets == 1), keys, column, fractions
    ).unionByName(skewed_df)


def _with_window_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(column)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {"_rank": row_number().over(window), "_size": count("*").over(unbounded_window)}
    )
    return ranked.withColumns(
        {
            name: F.max(when(col("_rank") == _place(fraction), col(column))).over(
                unbounded_window
            )
            for name, fraction in fractions.items()
        }
    ).drop("_rank", "_size")


def _place(fraction: Fraction) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(
            f"a quantile's fraction must be above 0 and at most 1, not {fraction}"
        )
    return expr(f"(_size * {fraction.numerator} - 1) DIV {fraction.denominator} + 1")
