"""Imputation of missing invoice ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from ledgerfold.catalog import job
from ledgerfold.functions.numbers import clamp
from ledgerfold.models.holdout import IS_TRAINING, split_name
from ledgerfold.models.pooling import PooledMean, moments
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.measures import Measure, reaggregate, summarize
from ledgerfold.plans.figures import PARTY
from ledgerfold.plans.tier_lookup import get_min_tiers
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_tables

_RATING_RANGE = [
    Measure("lowest", F.min, "rating"),
    Measure("highest", F.max, "rating"),
]


def estimate_ratings(df: DataFrame, training: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add ``predicted_rating``: the counterparty's mean training rating, shrunk towards its tier's mean.

    Counterparties without training rows fall back to the tier mean, then to the overall mean.
    """
    rating_stats = summarize(
        training, [PARTY], [*moments("rating", "rating"), *_RATING_RANGE]
    )
    party_stats = materialize(
        rating_stats.join(get_min_tiers(tiers.dropna(subset=PARTY)), PARTY, "full")
    )
    model = PooledMean.fit(party_stats, "rating")
    min_rating, max_rating = reaggregate(party_stats, [], _RATING_RANGE).first()

    estimates = materialize(
        model.with_tier_mean(party_stats).select(
            PARTY, model.expected().alias("predicted_rating")
        )
    )
    estimate = coalesce("predicted_rating", lit(model.overall))
    return join_lookup(df, estimates, [PARTY]).withColumn(
        "predicted_rating", clamp(estimate, min_rating, max_rating)
    )


@job
def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated invoices, and for a 20% holdout of rated invoices for evaluation."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    split_df = invoices.withColumn("split_name", split_name("rating", "invoice_id"))
    return estimate_ratings(
        split_df.filter(f"NOT {IS_TRAINING}"), split_df.filter(IS_TRAINING), tiers
    )
