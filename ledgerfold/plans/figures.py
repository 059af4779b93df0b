"""Keys, measures and grouping sets shared by the invoice reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.measures import (
    Measure,
    finalize_measures,
    measure_names,
    summarize,
)
from ledgerfold.operators.subtotals import GroupingSets

ENTITY = "legal_entity"
PARTY = "counter_party"
TIER = "tier"
PAIR = (ENTITY, PARTY)
REPORT_KEYS = (ENTITY, PARTY, TIER)

# Statuses whose values are reported: accounts receivable/payable (ARAP) and accrued (ACCR).
ARAP = "ARAP"
ACCR = "ACCR"
HAS_REPORTED_STATUS = f"status IN ('{ARAP}', '{ACCR}')"


def _sum_value_where(name: str, condition: str) -> Measure:
    """Build a conditional sum of ``value``: null if no invoice matches, and 0 if all matching values are null."""
    return Measure(name, F.sum, f"IF({condition}, coalesce(value, 0), NULL)")


INVOICE_COUNT = Measure("invoice_count", F.sum, "1")
MAX_RATING = Measure("max_rating_by_counterparty", F.max, "rating")
SUM_ARAP = _sum_value_where("sum_value_arap", f"status = '{ARAP}'")
SUM_ACCR = _sum_value_where("sum_value_accr", f"status = '{ACCR}'")
EXPOSURE = _sum_value_where("exposure", HAS_REPORTED_STATUS)

SUMS = (SUM_ARAP, SUM_ACCR)
MEASURES = (MAX_RATING, *SUMS)
SUMS_WITH_COUNT = (INVOICE_COUNT, *SUMS)
MEASURES_WITH_COUNT = (INVOICE_COUNT, *MEASURES)

REPORT_COLUMNS = (*REPORT_KEYS, *measure_names(MEASURES))
PAIR_SCHEMA = "legal_entity STRING, counter_party STRING"
MEASURE_SCHEMA = ", ".join(f"{name} BIGINT" for name in measure_names(MEASURES))

# Main report: detail, four subtotal levels and the grand total.
CUBE_LEVELS = GroupingSets(
    REPORT_KEYS, [REPORT_KEYS, PAIR, (ENTITY, TIER), (ENTITY,), (TIER,), ()]
)
# Ordered report: detail, then five subtotal levels in output order.
ORDERED_LEVELS = GroupingSets(
    REPORT_KEYS, [REPORT_KEYS, (ENTITY,), (PARTY,), (TIER,), PAIR, (ENTITY, TIER)]
)
# Spec report: detail, entity-counterparty subtotals and a total for each individual key.
SPEC_LEVELS = GroupingSets(
    REPORT_KEYS, [REPORT_KEYS, PAIR, (ENTITY,), (PARTY,), (TIER,)]
)
# The main report's levels that don't group by counterparty and therefore have low cardinality.
OVERVIEW_LEVELS = GroupingSets(REPORT_KEYS, [(ENTITY, TIER), (ENTITY,), (TIER,), ()])


def summarize_pairs(
    invoices: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Aggregate the measures by entity and counterparty.

    Reports pre-aggregate with this so that the tier lookup and subtotals process one row per pair, not per invoice.
    """
    return summarize(invoices, PAIR, measures)


def invoice_stats(invoices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the maximum rating and the ARAP and ACCR sums per key, filling null measures with 0."""
    return finalize_measures(summarize(invoices, keys, MEASURES), MEASURES)
