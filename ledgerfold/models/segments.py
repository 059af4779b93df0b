"""Behavioural clustering of counterparties, as an alternative to their assigned tiers."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    xxhash64,
)

from ledgerfold.catalog import job
from ledgerfold.plans.figures import ARAP, PARTY
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_table

FEATURES = ("ln(invoice_count)", "mean_rating", "arap_share")
# k-means only finds a local optimum, so many runs execute in parallel and share each scan of the points.
_NUM_RESTARTS = 96
_PASSES_AFTER_SEEDING = 8
# Convergence tolerances (relative cost reduction per iteration) for the parallel runs and the final refinement.
_SETTLED, _POLISHED = 0.02, 0.001

Centroids = list[list[float]]


class _IterationResult(NamedTuple):
    """One run's iteration result: cost, input centroids, non-empty cluster means and a cost-weighted sample point."""

    cost: float
    centres: Centroids
    means: Centroids
    far_point: list[float]


def activity_profiles(invoices: DataFrame) -> DataFrame:
    """Return the invoice count, mean rating and ARAP share of each non-null counterparty that has a rating."""
    profiles = invoices.groupBy(PARTY).agg(
        count("*").alias("invoice_count"),
        avg("rating").alias("mean_rating"),
        (count_if(col("status") == ARAP) / count("*")).alias("arap_share"),
    )
    return profiles.dropna()


def assign_segments(
    df: DataFrame, features: Sequence[str], segments: int, seed: int = 0
) -> DataFrame:
    """Add a 1-based ``segment`` column by running k-means on the standardised SQL expressions in ``features``.

    Segments are numbered in ascending centroid order. ``df`` is evaluated several times.
    """
    coords = _standardise(df, features)
    points = materialize(df.groupBy(array(*coords).alias("point")).count())
    # With no more distinct points than segments, skip fitting and use each point as a centroid.
    head = points.select("point").take(segments + 1)
    centroids = (
        [row.point for row in head]
        if len(head) <= segments
        else _fit_centroids(points, segments, seed)
    )
    distances = array(
        *(_squared_distance(coords, centroid) for centroid in sorted(centroids))
    ).cast("array<double>")
    return df.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int")
    )


@job
def segment_counterparties(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster rated counterparties into segments by invoice count, mean rating and share of ARAP invoices."""
    profiles = materialize(activity_profiles(read_table(spark, data_dir, "invoices")))
    return assign_segments(profiles, FEATURES, segments)


def _standardise(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = df.selectExpr(
        *(
            f"struct(avg({x}) AS mean, IF(min({x}) < max({x}), stddev_pop({x}), NULL) AS deviation)"
            for x in features
        )
    ).first()
    return [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(points: DataFrame, segments: int, seed: int) -> Centroids:
    """Return the lowest-cost centroids found that leave no cluster empty.

    Each run adds one centroid per iteration by k-means++ seeding, which also reseeds empty clusters, and then applies
    Lloyd's algorithm. On convergence, it restarts from the best centroids so far, replacing one with a sampled point.
    """
    origin = [0.0] * len(points.first().point)
    runs = [
        [result.far_point]
        for result in _run_kmeans_iteration(
            points, [[origin]] * _NUM_RESTARTS, [seed, -1]
        )
    ]
    costs = [math.inf] * _NUM_RESTARTS
    best = _IterationResult(math.inf, [], [], origin)
    for iteration in range(segments + _PASSES_AFTER_SEEDING):
        results = _run_kmeans_iteration(points, runs, [seed, iteration])
        best = min(
            [best, *(result for result in results if len(result.means) == segments)]
        )
        for run_idx, result in enumerate(results):
            previous_cost, costs[run_idx] = costs[run_idx], math.inf
            if len(result.means) < segments:
                runs[run_idx] = [
                    *(result.centres if iteration < segments - 1 else result.means),
                    result.far_point,
                ]
            elif result.cost < previous_cost * (1 - _SETTLED):
                runs[run_idx], costs[run_idx] = result.means, result.cost
            else:
                swap_idx = (run_idx + iteration) % segments
                runs[run_idx] = [
                    *best.means[:swap_idx],
                    result.far_point,
                    *best.means[swap_idx + 1 :],
                ]
    while True:
        (result,) = _run_kmeans_iteration(points, [best.means], [seed])
        if len(result.means) < segments:
            return best.centres
        if result.cost >= best.cost * (1 - _POLISHED):
            return result.centres
        best = result


def _run_kmeans_iteration(
    points: DataFrame, runs: Sequence[Centroids], seeds: Sequence[int]
) -> list[_IterationResult]:
    """Assign each point to its nearest centroid for all runs in one scan, collecting only per-cluster aggregates."""
    coords = [f"point[{dim}]" for dim in range(len(runs[0][0]))]
    distances = [
        " + ".join(
            f"pow({coord} - get(centres, {centroid_idx})[{dim}], 2)"
            for dim, coord in enumerate(coords)
        )
        for centroid_idx in range(max(map(len, runs)))
    ]
    all_centroids = from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
    with_distances = points.select(
        "*", posexplode(all_centroids).alias("search", "centres")
    ).selectExpr(
        "*",
        f"array({', '.join(distances)}) AS distances",
        "count * array_min(distances) AS cost",
    )
    # Weighted sampling: each point has the highest priority with probability proportional to its cost.
    priority = col("cost") / -log(
        (pmod(xxhash64("point", "search", lit(seeds)), lit(2**40)) + 0.5) / 2**40
    )
    cluster_stats = with_distances.groupBy(
        "search", expr("array_position(distances, array_min(distances))")
    ).agg(
        F.sum("cost").alias("cost"),
        array(*(expr(f"sum(count * {coord}) / sum(count)") for coord in coords)).alias(
            "mean"
        ),
        F.max(priority).alias("bid"),
        array(*(max_by(expr(coord), priority) for coord in coords)).alias("bidder"),
    )
    stats_by_run = [[] for _ in runs]
    for cluster in sorted(cluster_stats.collect()):
        stats_by_run[cluster.search].append(cluster)
    return [
        _IterationResult(
            sum(c.cost for c in stats),
            centroids,
            [c.mean for c in stats],
            max(stats, key=lambda c: c.bid).bidder,
        )
        for centroids, stats in zip(runs, stats_by_run)
    ]


def _squared_distance(coords: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum(
        F.pow(coord - centroid_coord, 2)
        for coord, centroid_coord in zip(coords, centroid)
    )
