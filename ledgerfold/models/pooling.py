"""Partial pooling: shrink each counterparty's mean towards its tier's mean, more so when it has few invoices.

This is a random-effects model. The shrinkage strength is estimated from the data as the ratio of within-counterparty
variance to between-counterparty variance within a tier. Fitting requires only sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import Measure
from ledgerfold.plans.figures import TIER
from ledgerfold.sources.scratch import materialize

_MIN_VARIANCE = 1e-6


def moments(name: str, expr: str) -> list[Measure]:
    """Return the count, sum and sum-of-squares measures of a SQL expression, used to fit ``PooledMean``."""
    double_expr = f"CAST({expr} AS DOUBLE)"
    return [
        Measure(f"{name}_count", F.count, double_expr, merge=F.sum),
        Measure(f"{name}_sum", F.sum, double_expr),
        Measure(f"{name}_squares", F.sum, f"{double_expr} * {double_expr}"),
    ]


@dataclass(frozen=True)
class PooledMean:
    """A fitted partial-pooling model of one variable.

    Attributes:
        name: The column prefix of the variable's ``moments``.
        tier_means: The mean of counterparty means for each tier.
        overall: The mean of all observations, or None if there are none.
        noise: The within-counterparty variance.
        pull: The shrinkage strength, as the pseudo-count given to the tier mean.
    """

    name: str
    tier_means: DataFrame
    overall: float | None
    noise: float
    pull: float

    @classmethod
    def fit(cls, party_stats: DataFrame, name: str) -> PooledMean:
        """Fit the model on one row per counterparty, containing its tier and the variable's moments."""
        observed = party_stats.selectExpr(
            TIER,
            f"{name}_count AS n",
            f"{name}_sum AS total",
            f"{name}_squares AS squares",
        ).filter("n > 0")
        tier_stats = observed.groupBy(TIER).agg(
            F.expr("avg(total / n) AS mean"),
            F.expr("count(*) AS parties"),
            F.expr("sum(n) AS n"),
            F.expr("sum(total) AS total"),
            F.expr("sum(squares - total * total / n) AS within"),
            F.expr("var_pop(total / n) * count(*) AS between"),
            F.expr("sum(1 / n) AS imprecision"),
        )
        tier_stats = materialize(tier_stats)
        stats = tier_stats.selectExpr(
            "sum(total) / sum(n) AS overall",
            "coalesce(try_divide(sum(within), sum(n - parties)), 0) AS noise",
            "coalesce(sum(between) / sum(parties), 0) AS spread",
            "coalesce(sum(imprecision) / sum(parties), 0) AS imprecision",
        ).first()
        within_variance = max(stats.noise, _MIN_VARIANCE)
        # Subtract the sampling variance, which inflates the observed variance of counterparty means.
        between_variance = max(
            stats.spread - within_variance * stats.imprecision,
            stats.spread / 10,
            _MIN_VARIANCE,
        )
        tier_means = tier_stats.selectExpr(TIER, f"mean AS {name}_tier_mean")
        return cls(
            name,
            tier_means,
            stats.overall,
            within_variance,
            within_variance / between_variance,
        )

    def with_tier_mean(self, df: DataFrame) -> DataFrame:
        """Join on tier to add the tier mean column required by ``expected``."""
        return join_lookup(df, self.tier_means, [TIER])

    def expected(self, leave_out: Column | None = None) -> Column:
        """Return a counterparty's pooled mean, optionally excluding the observation ``leave_out``."""
        count, total = (
            coalesce(f"{self.name}_{moment}", lit(0)) for moment in ("count", "sum")
        )
        if leave_out is not None:
            count, total = count - 1, total - leave_out
        prior = coalesce(f"{self.name}_tier_mean", lit(self.overall))
        return (total + prior * self.pull) / (count + self.pull)
