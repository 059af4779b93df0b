"""Three tier lookup strategies for invoices or invoice aggregates.

==================  ======================  ====================
Function            No matching tier row    Multiple tier rows
==================  ======================  ====================
with_all_tiers      null tier               one row per match
with_tier           null tier               minimum tier
with_listed_tier    dropped, or an error    minimum tier
==================  ======================  ====================

Each accepts a join function. The default suits aggregates, which are not skewed by counterparty. For invoice-level
data, pass ``join_lookup``, which spreads skewed join keys across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, isnull, lit, raise_error, when

from ledgerfold.catalog import job
from ledgerfold.operators.joins import join_lookup, join_on
from ledgerfold.plans.figures import PARTY, TIER
from ledgerfold.sources.scratch import materialize, new_scratch_path
from ledgerfold.sources.stored import write_batch
from ledgerfold.sources.tables import read_tables

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]

IS_LISTED = "_listed"


def get_min_tiers(tiers: DataFrame) -> DataFrame:
    """Return the minimum tier per counterparty, which is null only if all its tiers are null."""
    return tiers.groupBy(PARTY).agg(F.min(TIER).alias(TIER))


def with_all_tiers(df: DataFrame, tiers: DataFrame, join: Join = join_on) -> DataFrame:
    """Left join to ``tiers`` on counterparty, returning one row per match. Unmatched rows get a null tier."""
    return join(df, tiers.select(PARTY, TIER).dropna(subset=PARTY), [PARTY], "left")


def with_tier(df: DataFrame, tiers: DataFrame, join: Join = join_on) -> DataFrame:
    """Add the counterparty's minimum tier, or null if unmatched, without dropping or duplicating rows."""
    return with_all_tiers(df, get_min_tiers(tiers), join)


def with_tier_and_listed_flag(
    df: DataFrame, tiers: DataFrame, join: Join = join_on
) -> DataFrame:
    """Add the minimum tier and ``IS_LISTED``, which is true for a match (even with a null tier) and otherwise null."""
    return join(
        df, get_min_tiers(tiers).withColumn(IS_LISTED, lit(True)), [PARTY], "left"
    )


def with_listed_tier(
    df: DataFrame, tiers: DataFrame, strict: bool = False, join: Join = join_on
) -> DataFrame:
    """Return matched rows with their minimum tier. If ``strict``, any unmatched row fails the job."""
    if not strict:
        return join(df, get_min_tiers(tiers), [PARTY], "inner")
    # Validate in a filter so that column pruning can't remove the check when the caller doesn't use the tier.
    is_listed = when(isnull(IS_LISTED), missing_tier_error()).otherwise(True)
    return with_tier_and_listed_flag(df, tiers, join).filter(is_listed).drop(IS_LISTED)


def missing_tier_error() -> Column:
    """Return an expression that, when evaluated, raises an error naming the row's counterparty."""
    return raise_error(format_string("counterparty '%s' has no tier row", PARTY))


def split_listed(
    summary_df: DataFrame, detail_df: DataFrame, tiers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matched summary rows with their tiers, and the detail rows of unmatched counterparties.

    Only the summary is joined to ``tiers``. That identifies the unmatched counterparties, so ``detail_df`` is
    rescanned only if there are any, and is then joined to that much smaller set of keys.
    """
    joined = materialize(with_tier_and_listed_flag(summary_df, tiers))
    matched = joined.filter(IS_LISTED).drop(IS_LISTED)
    unmatched = joined.filter(isnull(IS_LISTED))
    if unmatched.isEmpty():
        return matched, detail_df.limit(0)
    return matched, join_lookup(
        detail_df, materialize(unmatched.select(PARTY).distinct()), [PARTY], "semi"
    )


def quarantine(
    invoices: DataFrame, output_dir: str, batch_id: int | None = None
) -> None:
    """Write invoices to ``<output_dir>/quarantine`` as a new batch, readable with ``read_last_run``."""
    write_batch(invoices, f"{output_dir}/quarantine", batch_id)


def quarantine_unlisted(
    invoices: DataFrame, tiers: DataFrame, output_dir: str, batch_id: int | None = None
) -> None:
    """Quarantine the invoices that ``with_listed_tier`` drops."""
    _, unmatched = split_listed(invoices.select(PARTY).distinct(), invoices, tiers)
    quarantine(unmatched, output_dir, batch_id)


@job
def join_lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice to all of its counterparty's tiers. Unmatched invoices get a null tier."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    return with_all_tiers(invoices, tiers, join_lookup)


@job
def join_lookup_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Assign exactly one tier per invoice. Unmatched invoices are quarantined, or fail the job if ``strict``."""
    invoices, tiers = read_tables(spark, data_dir, "invoices", "tiers")
    if strict:
        return with_listed_tier(invoices, tiers, strict, join_lookup)
    outcome = expr(f"IF({IS_LISTED}, 'listed', 'unlisted')")
    joined = (
        with_tier_and_listed_flag(invoices, tiers, join_lookup)
        .withColumn("outcome", outcome)
        .drop(IS_LISTED)
    )
    staged = write_batch(joined, new_scratch_path(spark), partition_by=["outcome"])
    quarantine(
        staged.filter("outcome = 'unlisted'").drop("outcome", TIER),
        output_dir or new_scratch_path(spark),
    )
    return staged.filter("outcome = 'listed'").drop("outcome")
