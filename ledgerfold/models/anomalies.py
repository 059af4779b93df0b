"""Invoice anomaly scoring with a reason for each score, used to prioritise manual review.

The score is the invoice's surprisal under a model of the ledger, in nats. It is the sum of five components:

- ``pairing``: the rarity of this counterparty trading with this entity;
- ``tier``: the rarity of this tier for the entity;
- ``status``: the rarity of this status for the entity;
- ``rating``: the deviation from the counterparty's expected rating, or the rarity of a missing rating;
- ``value``: the same for the magnitude of the amount, plus the rarity of its sign.

Counterparty statistics are leave-one-out, so an outlier cannot mask itself by shifting its own baseline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, lit, when

from ledgerfold.catalog import job
from ledgerfold.models.pooling import PooledMean, moments
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import Measure, reaggregate, summarize
from ledgerfold.operators.subtotals import LEVEL_ID, GroupingSets, compute_subtotals
from ledgerfold.plans.figures import ENTITY, PAIR, PARTY, TIER
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import INVOICE_COLUMNS, read_tables

_LOG_SIZE = "ln(abs(CAST(value AS DOUBLE)))"
_ROW_COUNT = Measure("rows", F.sum, "1")
_MOMENTS = [*moments("rating", "rating"), *moments("size", _LOG_SIZE)]
_RATING_KINDS = {"unrated": "rating IS NULL", "rated": "rating IS NOT NULL"}
_VALUE_KINDS = {
    "no_value": "value IS NULL",
    "zero": "value = 0",
    "credit": "value < 0",
    "debit": "value > 0",
}
_KIND_COUNTS = [
    Measure(name, count_if, cond, merge=F.sum)
    for name, cond in (_RATING_KINDS | _VALUE_KINDS).items()
]
_ENTITY_LEVELS = GroupingSets(
    (ENTITY, TIER, "status"), [(ENTITY,), (ENTITY, TIER), (ENTITY, "status")]
)


def score_invoices(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each invoice with its tier, five component scores, ``anomaly_score`` and the largest component's name."""
    stats = summarize(
        invoices, [*PAIR, "status"], [_ROW_COUNT, *_MOMENTS, *_KIND_COUNTS]
    )
    stats = materialize(with_tier(stats, tiers))
    totals = (
        reaggregate(stats, [], [_ROW_COUNT, *_KIND_COUNTS]).fillna(0).first().asDict()
    )
    party_stats = materialize(
        reaggregate(stats, [PARTY, TIER], [_ROW_COUNT, *_MOMENTS]).withColumnRenamed(
            "rows", "party_rows"
        )
    )
    rating_model = PooledMean.fit(party_stats, "rating")
    size_model = PooledMean.fit(party_stats, "size")
    entity_counts = materialize(compute_subtotals(stats, _ENTITY_LEVELS, [_ROW_COUNT]))

    pairs = _score_pairs(stats, party_stats, entity_counts, totals["rows"])
    pairs = materialize(size_model.with_tier_mean(rating_model.with_tier_mean(pairs)))
    enriched = _with_group_count(
        join_lookup(invoices, pairs, PAIR), entity_counts, ENTITY, "status"
    )
    enriched = enriched.withColumn("log_size", expr(_LOG_SIZE))
    components = {
        "pairing": F.col("pairing_score"),
        "tier": F.col("tier_score"),
        "status": expr("ln(legal_entity_rows / status_rows)"),
        "rating": _categorical_surprisal(_RATING_KINDS, totals)
        + _gaussian_surprisal(rating_model, F.col("rating")),
        "value": _categorical_surprisal(_VALUE_KINDS, totals)
        + _gaussian_surprisal(size_model, F.col("log_size")),
    }
    scored = enriched.select(
        *INVOICE_COLUMNS,
        TIER,
        *(col.alias(f"{name}_score") for name, col in components.items()),
    )
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in components
    )
    sum_expr = " + ".join(f"{name}_score" for name in components)
    return scored.selectExpr(
        "*",
        f"{sum_expr} AS anomaly_score",
        f"greatest({score_structs}).name AS main_reason",
    )


@job
def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each invoice is for its entity, counterparty and tier, and report the main reason."""
    return score_invoices(*read_tables(spark, data_dir, "invoices", "tiers"))


def _score_pairs(
    stats: DataFrame, party_stats: DataFrame, entity_counts: DataFrame, total_rows: int
) -> DataFrame:
    """Return the pairing and tier scores for each entity-counterparty pair, with the counterparty's moments."""
    pairs = join_lookup(reaggregate(stats, PAIR, [_ROW_COUNT]), party_stats, [PARTY])
    pairs = _with_group_count(
        _with_group_count(pairs, entity_counts, ENTITY), entity_counts, ENTITY, TIER
    )
    # Smooth the leave-one-out pair count with a pseudo-count equal to the entity's share of all invoices.
    return pairs.selectExpr(
        "*",
        f"ln(party_rows / (rows - 1 + legal_entity_rows / {total_rows})) AS pairing_score",
        "ln(legal_entity_rows / tier_rows) AS tier_score",
    )


def _with_group_count(df: DataFrame, entity_counts: DataFrame, *keys: str) -> DataFrame:
    """Add ``<last key>_rows``: the number of invoices that share the row's ``keys``."""
    counts = entity_counts.filter(F.col(LEVEL_ID) == _ENTITY_LEVELS.id_of(keys))
    return join_lookup(df, counts.selectExpr(*keys, f"rows AS {keys[-1]}_rows"), keys)


def _categorical_surprisal(
    categories: dict[str, str], totals: dict[str, int]
) -> Column:
    """Return the surprisal of a row's category, based on its frequency across the ledger."""
    observed = {name: cond for name, cond in categories.items() if totals[name]}
    surprisals = [
        when(expr(cond), math.log(totals["rows"] / totals[name]))
        for name, cond in observed.items()
    ]
    return coalesce(*surprisals, lit(0.0))


def _gaussian_surprisal(model: PooledMean, observed: Column) -> Column:
    """Return an observation's Gaussian surprisal, using a larger variance for counterparties with less data."""
    effective_count = F.col(f"{model.name}_count") - 1 + model.pull
    variance = model.noise * (1 + 1 / effective_count)
    residual = observed - model.expected(leave_out=observed)
    return when(observed.isNotNull(), residual * residual / (2 * variance)).otherwise(
        0.0
    )
