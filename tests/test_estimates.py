"""Tests for approximate aggregations against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ledgerfold.analysis.estimates import (
    approx_distinct_subtotals,
    approx_value_quantiles,
    find_heavy_hitters,
    sampled_report_preview,
)
from tests.support import fixture_ledger_path, run_sql

TIERED_INVOICES_SQL = """
    SELECT * FROM invoices
    LEFT JOIN (SELECT counter_party, min(tier) AS tier FROM tiers GROUP BY ALL) USING (counter_party)
"""


@pytest.fixture(params=["given", "awkward_ledger", "empty_ledger"])
def ledger(request) -> str:
    return (
        fixture_ledger_path("sf0.01")
        if request.param == "given"
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def invoices(ledger) -> list[dict]:
    return run_sql(TIERED_INVOICES_SQL, ledger).to_pylist()


def group_by_subtotal(invoices) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in invoices:
        entity = row["legal_entity"]
        tier = None if row["tier"] is None else str(row["tier"])
        for key in [
            (2, entity, tier),
            (3, entity, "Total"),
            (6, "Total", tier),
            (7, "Total", "Total"),
        ]:
            groups[key].append(row)
    return groups


def test_distinct_counts_are_within_five_percent(spark, ledger, invoices):
    groups = group_by_subtotal(invoices)
    rows = approx_distinct_subtotals(spark, ledger).collect()
    assert len(rows) == len(groups) and {row[:3] for row in rows} == set(groups)
    for row in rows:
        for column, estimate in zip(
            ("invoice_id", "counter_party"), row[3:], strict=True
        ):
            exact = len({invoice[column] for invoice in groups[row[:3]]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_quantile_rank_error_is_within_one_percent(spark, ledger, invoices):
    groups = group_by_subtotal(
        row
        for row in invoices
        if row["status"] in ("ARAP", "ACCR") and row["value"] is not None
    )
    rows = approx_value_quantiles(spark, ledger).collect()
    assert len(rows) == len(groups) and {row[:3] for row in rows} == set(groups)
    for row in rows:
        values = sorted(invoice["value"] for invoice in groups[row[:3]])
        assert row.value_count == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lower = bisect_left(values, estimate)
            upper = bisect_right(values, estimate)
            assert (
                lower < upper
                and lower <= (quantile + 0.01) * len(values)
                and upper >= (quantile - 0.01) * len(values)
            )


def test_preview_covers_every_tier_within_five_standard_errors(spark, ledger, invoices):
    rows = sampled_report_preview(spark, ledger).collect()
    tiers = {None, *run_sql("SELECT tier FROM tiers", ledger)["tier"].to_pylist()}
    assert len(rows) == len(tiers) and {row.tier for row in rows} == tiers
    for row in rows:
        tier_invoices = [invoice for invoice in invoices if invoice["tier"] == row.tier]
        assert abs(row.sampled_rows - len(tier_invoices) / 10) <= 1.5 * math.sqrt(
            len(tier_invoices)
        )
        for status, estimate in [("ARAP", row.est_arap), ("ACCR", row.est_accr)]:
            values = [
                invoice["value"] or 0
                for invoice in tier_invoices
                if invoice["status"] == status
            ]
            assert abs(estimate - sum(values)) <= 15 * math.hypot(*values)


@pytest.mark.parametrize("partitions", [1, 50])
def test_finds_heavy_hitters_at_threshold_in_long_tail(spark, partitions):
    counterparty_expr = """CASE WHEN id % 200 = 0 THEN 'spread out' WHEN id < 1006 THEN 'early'
                   WHEN id > 198995 THEN 'one row short' ELSE CAST(id AS STRING) END AS counter_party"""
    invoices_df = spark.range(0, 200_000, 1, partitions).selectExpr(counterparty_expr)
    assert dict(find_heavy_hitters(invoices_df).collect()) == {
        "spread out": 1000,
        "early": 1000,
    }
