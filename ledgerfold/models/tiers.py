"""Counterparty tier prediction from invoice features."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, expr, floor, lit

from ledgerfold.catalog import job
from ledgerfold.functions.numbers import clamp
from ledgerfold.models.holdout import IS_TRAINING, split_name
from ledgerfold.operators.joins import join_lookup
from ledgerfold.plans.figures import PARTY, TIER
from ledgerfold.plans.tier_lookup import with_tier
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_tables

# Invoice count at which a counterparty's means get a credibility weight of 0.5.
_HALF_TRUST = 10
_RIDGE_PENALTY = 1e-3


def tier_profiles(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return one row per non-null counterparty, with its features, ``known_tier`` and ``split_name``."""
    profiles = (
        invoices.dropna(subset=PARTY)
        .groupBy(PARTY)
        .agg(
            expr("min(invoice_id) AS first_invoice"),
            expr("avg(rating) AS mean_rating"),
            expr("floor(avg(rating)) AS rating_band"),
            expr("avg(ln(abs(CAST(value AS DOUBLE)))) AS mean_log_value"),
            expr(f"count(*) / (count(*) + {_HALF_TRUST}) AS trust"),
        )
    )
    labelled = with_tier(profiles, tiers).withColumnRenamed(TIER, "known_tier")
    return labelled.withColumn("split_name", split_name("known_tier", "first_invoice"))


def predict_tiers(profiles: DataFrame) -> DataFrame:
    """Add ``predicted_tier``, fitted on the training rows only, or null if there are none.

    Fits two models and selects the one with the lower mean absolute training error. A regression on mean
    rating and invoice size is usually more accurate. The median tier per rating band does better when the
    relationship is non-linear.
    """
    profiles = materialize(profiles)
    training = profiles.filter(IS_TRAINING)
    median_tier = "percentile_approx(known_tier, 0.5)"
    stats = training.selectExpr(
        "min(known_tier) AS lowest",
        "max(known_tier) AS highest",
        f"{median_tier} AS tier",
        "avg(mean_rating) AS mean_rating",
        "avg(mean_log_value) AS mean_log_value",
    ).first()
    if stats.lowest == stats.highest:
        return profiles.withColumn("predicted_tier", lit(stats.tier).cast("bigint"))

    band_medians = (
        training.groupBy("rating_band")
        .agg(expr(f"{median_tier} AS band_tier"))
        .dropna()
    )
    enriched = join_lookup(profiles, materialize(band_medians), ["rating_band"])
    predictions = [
        coalesce("band_tier", lit(stats.tier)),
        _fit_regression(training, stats),
    ]
    mae_exprs = [
        avg(F.abs(prediction.cast("double") - col("known_tier")))
        for prediction in predictions
    ]
    errors = enriched.filter(IS_TRAINING).agg(*mae_exprs).first()
    return enriched.withColumn("predicted_tier", predictions[errors.index(min(errors))])


@job
def predict_missing_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counterparty's predicted tier, known tier and train/test split assignment."""
    profiles = tier_profiles(*read_tables(spark, data_dir, "invoices", "tiers"))
    return predict_tiers(profiles).select(
        PARTY, "known_tier", "split_name", "predicted_tier"
    )


def _fit_regression(training: DataFrame, stats: Row) -> Column:
    """Fit a ridge regression and return the predicted tier as a native column expression, avoiding a UDF."""
    centred = [
        coalesce(col(name) - lit(stats[name]), lit(0.0))
        for name in ("mean_rating", "mean_log_value")
    ]
    features = [*centred, *(feature * col("trust") for feature in centred)]
    examples = training.withColumn("features", array_to_vector(array(*features)))
    model = LinearRegression(
        labelCol="known_tier", solver="normal", regParam=_RIDGE_PENALTY
    ).fit(examples)
    weights = model.coefficients.toArray().tolist()
    prediction = model.intercept + sum(
        feature * weight for feature, weight in zip(features, weights)
    )
    return clamp(floor(prediction + 0.5), stats.lowest, stats.highest)
