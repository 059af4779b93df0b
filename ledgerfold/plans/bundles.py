"""Jobs for invoice bundles: one row per counterparty, with an array of tiers and an array of invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_size,
    coalesce,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    raise_error,
    when,
)

from ledgerfold.catalog import job
from ledgerfold.functions.arrays import first_element
from ledgerfold.operators.measures import finalize_measures
from ledgerfold.plans.figures import (
    ACCR,
    ARAP,
    MEASURES_WITH_COUNT,
    INVOICE_COUNT,
    MAX_RATING,
    PARTY,
    SUM_ACCR,
    SUM_ARAP,
    TIER,
)
from ledgerfold.sources.tables import INVOICE_COLUMNS, read_table


def extract_bundled_invoices(bundles: DataFrame) -> DataFrame:
    """Flatten bundles into an invoice table, dropping null array elements."""
    exploded = bundles.select(PARTY, explode("invoice_list").alias("invoice")).filter(
        "invoice IS NOT NULL"
    )
    return exploded.select(PARTY, "invoice.*").select(*INVOICE_COLUMNS)


def unbundle(bundles: DataFrame, strict: bool = False) -> DataFrame:
    """Explode ``invoice_list``, keeping null elements and adding ``element_no`` and the bundle's first tier.

    If ``strict``, the job fails when a bundle has invoices but a null or empty ``tier_list``.
    """
    if strict:
        is_missing_tier = expr(
            "array_size(invoice_list) > 0 AND coalesce(array_size(tier_list), 0) = 0"
        )
        error = raise_error(
            format_string("bundle %d has invoices but no tier", "bundle_id")
        )
        bundles = bundles.filter(when(is_missing_tier, error).otherwise(True))
    return (
        bundles.withColumn(TIER, first_element("tier_list"))
        .select(
            "bundle_id",
            PARTY,
            TIER,
            posexplode("invoice_list").alias("index", "invoice"),
        )
        .selectExpr("*", "index + 1 AS element_no", "invoice.*")
        .select("bundle_id", "element_no", *INVOICE_COLUMNS, TIER)
    )


def summarize_bundles(bundles: DataFrame) -> DataFrame:
    """Compute the count and measures of each bundle's non-null invoices, using array functions to avoid a shuffle."""
    stats = bundles.select(
        "bundle_id",
        PARTY,
        _first_tier(),
        array_size(array_compact("invoice_list"))
        .cast("bigint")
        .alias(INVOICE_COUNT.name),
        array_max("invoice_list.rating").alias(MAX_RATING.name),
        _sum_value_for_status(ARAP).alias(SUM_ARAP.name),
        _sum_value_for_status(ACCR).alias(SUM_ACCR.name),
    )
    return finalize_measures(stats, MEASURES_WITH_COUNT)


@job
def explode_bundles(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per bundled invoice, with its position and the bundle's counterparty and preferred tier."""
    return unbundle(read_table(spark, data_dir, "invoice_bundles"), strict)


@job
def explode_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tier in each bundle, with its counterparty and preference rank."""
    bundles = read_table(spark, data_dir, "invoice_bundles")
    exploded = bundles.select(
        "bundle_id", PARTY, posexplode("tier_list").alias("index", TIER)
    )
    return exploded.selectExpr("bundle_id", PARTY, "index + 1 AS preference", TIER)


@job
def first_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's preferred tier, or 0 if it has none."""
    return read_table(spark, data_dir, "invoice_bundles").select(
        "bundle_id", PARTY, _first_tier()
    )


@job
def bundle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's preferred tier, invoice count, maximum rating and ARAP and ACCR sums."""
    return summarize_bundles(read_table(spark, data_dir, "invoice_bundles"))


def _first_tier() -> Column:
    return first_element("tier_list", default=0).alias("first_tier")


def _sum_value_for_status(status: str) -> Column:
    def add_value(total: Column, invoice: Column) -> Column:
        return total + coalesce(
            when(invoice["status"] == status, invoice["value"]), lit(0)
        )

    return aggregate("invoice_list", lit(0).cast("bigint"), add_value)
