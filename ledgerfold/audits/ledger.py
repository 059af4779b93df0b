"""Data quality checks for the ledger: duplicate ids, column profiles and outliers."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit

from ledgerfold.catalog import job
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.profile import profile_table
from ledgerfold.operators.quantiles import with_quantiles
from ledgerfold.plans.figures import HAS_REPORTED_STATUS, PARTY
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import INVOICE_COLUMNS, INVOICE_FIELDS, read_table

QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def find_duplicate_ids(invoices: DataFrame) -> DataFrame:
    """Return ``row_count``, ``versions`` (1 for exact duplicates) and ``differing_columns`` for each duplicate id."""
    # Shuffle only the ids to find duplicates, then shuffle full rows for just those ids.
    duplicate_ids = materialize(
        invoices.groupBy("invoice_id").count().filter("count > 1").drop("count")
    )
    versions = (
        join_lookup(invoices, duplicate_ids, ["invoice_id"], "semi")
        .groupBy(*INVOICE_COLUMNS)
        .count()
    )
    # Wrap each column in a struct so that min and max treat null as a distinct value.
    diff_exprs = [
        expr(f"IF(min(struct({name})) = max(struct({name})), NULL, '{name}')")
        for name in INVOICE_FIELDS
    ]
    return versions.groupBy("invoice_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        concat_ws(",", *diff_exprs).alias("differing_columns"),
    )


def find_outliers(invoices: DataFrame, iqr_factor: int = 3) -> DataFrame:
    """Find ARAP and ACCR invoices over ``iqr_factor`` IQRs outside the quartiles for their counterparty and status."""
    reported = invoices.filter(HAS_REPORTED_STATUS).drop("rating")
    # Use decimal arithmetic because the bounds can overflow a 64-bit integer.
    margin = (col("q3") * lit(Decimal(1)) - col("q1")) * iqr_factor
    within_bounds = col("value").between(col("q1") - margin, col("q3") + margin)
    return with_quantiles(reported, [PARTY, "status"], "value", QUARTILES).filter(
        ~within_bounds
    )


@job
def duplicate_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice ids, with their number of distinct versions and the columns that differ."""
    return find_duplicate_ids(read_table(spark, data_dir, "invoices"))


@job
def invoice_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each invoice column: nulls, empty strings, distinct values, range and most frequent value."""
    return profile_table(
        spark, lambda session: read_table(session, data_dir, "invoices")
    )


@job
def outlier_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ARAP and ACCR invoices whose value is an outlier for their counterparty and status."""
    return find_outliers(read_table(spark, data_dir, "invoices"))
