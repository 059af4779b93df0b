"""Audit the tier list's coverage of the ledger and suggest matches for unlisted counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from ledgerfold.catalog import job
from ledgerfold.functions.text import fold
from ledgerfold.operators.joins import join_on
from ledgerfold.operators.measures import Measure, measure_names, summarize
from ledgerfold.operators.near_match import within_one_edit
from ledgerfold.plans.figures import PARTY, SUMS, TIER
from ledgerfold.plans.tier_lookup import get_min_tiers
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import read_tables

INVOICE_ROWS = Measure("invoice_rows", F.sum, "1")


def tier_coverage(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return a coverage ``finding`` for each counterparty in either table, with supporting counts and sums."""
    invoice_totals = summarize(invoices, [PARTY], [INVOICE_ROWS, *SUMS])
    counts = tiers.groupBy(PARTY).agg(
        count("*").alias("tier_rows"), count_distinct(TIER).alias("distinct_tiers")
    )
    finding = """CASE WHEN tier_rows = 0 THEN 'missing'
                      WHEN distinct_tiers = 0 THEN 'blank'
                      WHEN distinct_tiers > 1 THEN 'conflicting'
                      WHEN tier_rows > 1 THEN 'repeated'
                      WHEN invoice_rows = 0 THEN 'unused'
                      ELSE 'ok' END AS finding"""
    joined = join_on(invoice_totals, counts, [PARTY], "full").fillna(0)
    return joined.selectExpr(
        PARTY,
        finding,
        "invoice_rows",
        "tier_rows",
        "distinct_tiers",
        *measure_names(SUMS),
    )


def find_fuzzy_matches(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Match each unlisted counterparty to every listed ``candidate`` within edit distance 1 after normalization."""
    unmatched = summarize(invoices, [PARTY], [INVOICE_ROWS]).join(
        tiers.select(PARTY).distinct(), PARTY, "anti"
    )
    unmatched = (
        materialize(unmatched)
        .withColumn("left_word", fold(PARTY))
        .filter("left_word != ''")
    )
    candidates = get_min_tiers(tiers).toDF("candidate", "candidate_tier")
    candidates = candidates.withColumn("right_word", fold("candidate")).filter(
        "right_word != ''"
    )
    return (
        within_one_edit(unmatched.select("left_word"), candidates.select("right_word"))
        .join(unmatched, "left_word")
        .join(candidates, "right_word")
        .select(PARTY, "candidate", "edits", "candidate_tier", "invoice_rows")
    )


@job
def tier_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each counterparty has exactly one tier, and report any issue with the affected value."""
    return tier_coverage(*read_tables(spark, data_dir, "invoices", "tiers"))


@job
def suggest_tier_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest listed names that differ from an unlisted counterparty only by case, padding or one character."""
    return find_fuzzy_matches(*read_tables(spark, data_dir, "invoices", "tiers"))
