"""Tests for report output on the sample data and for the rules that differ between reports."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median

from ledgerfold.audits.reconciliation import observe_tap, report_stage_metrics
from ledgerfold.changes.lifecycle import status_transitions
from ledgerfold.operators.measures import Measure
from ledgerfold.operators.subtotals import GroupingSets
from ledgerfold.plans.bundles import explode_bundles
from ledgerfold.plans.report_variants import (
    key_by_report_row,
    report_chosen_levels,
    report_full_cube,
)
from ledgerfold.plans.reports import (
    build_cube_report,
    build_ordered_report,
    report_cube,
    report_detail,
    report_spec,
    sort_report,
)
from ledgerfold.plans.tier_lookup import join_lookup_strict
from ledgerfold.sources.stored import read_last_run
from tests import sample
from tests.support import (
    add_rows,
    read_csv_rows,
    create_df,
    normalize_rows,
    collect_sorted_rows,
)

UNLISTED_INVOICE = (19, "L1", "C9", 1, "ARAP", 7)


@pytest.fixture
def ledger(spark, tmp_path):
    return add_rows(tmp_path / "ledger", invoices=sample.INVOICES, tiers=sample.TIERS)


def collect_ordered_report(spark, invoices=sample.INVOICES, tiers=sample.TIERS):
    report = build_ordered_report(
        create_df(spark, invoices, "invoices"), create_df(spark, tiers, "tiers")
    )
    rows = sorted(map(tuple, report.collect()))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def cube(spark, invoices=sample.INVOICES, tiers=sample.TIERS):
    return collect_sorted_rows(
        build_cube_report(
            create_df(spark, invoices, "invoices"), create_df(spark, tiers, "tiers")
        )
    )


def test_detail_report(spark, ledger):
    assert collect_sorted_rows(report_detail(spark, ledger)) == normalize_rows(
        sample.DETAIL
    )


def test_ordered_report(spark):
    assert collect_ordered_report(spark) == sample.ORDERED


def test_cube_report(spark):
    assert cube(spark) == normalize_rows(sample.CUBE)


def test_report_spec_returns_and_writes_expected_rows(spark, ledger, tmp_path):
    expected = sample.level_rows(0, 1, 3, 5, 6)
    assert collect_sorted_rows(
        report_spec(spark, ledger, str(tmp_path))
    ) == normalize_rows(expected)
    written_rows = [
        row for path in tmp_path.glob("report-*.csv") for row in read_csv_rows(path)[1:]
    ]
    assert sorted(written_rows) == sorted(
        [str(cell) for cell in row[1:]] for row in expected
    )


def test_sort_report_returns_rows_in_order(spark, ledger):
    rows = sort_report(spark, ledger).collect()
    keys = [
        (row.level_id, row.legal_entity or "Total", row.counter_party or "Total")
        for row in rows
    ]
    assert keys == [row[:3] for row in sample.ORDERED]


def test_other_status_affects_rating_but_not_sums(spark):
    assert (0, "L1", "C1", "1", 9, 40, 0) in cube(
        spark, [*sample.INVOICES, (19, "L1", "C1", 9, "OPEN", 500)]
    )


def test_tier_total_aggregates_counterparties(spark):
    assert (6, "Total", "Total", "1", 3, 60, 40) in cube(
        spark, tiers=[*sample.TIERS, ("C2", 1)]
    )


def test_unmatched_counterparty_is_kept_by_ordered_report_and_dropped_by_cube(spark):
    rows = collect_ordered_report(spark, [*sample.INVOICES, UNLISTED_INVOICE])
    assert [row for row in rows if row[3] is None] == [
        (0, "L1", "C9", None, 1, 7, None)
    ]
    assert (3, "L1", "Total", "Total", 6, 92, 100) in rows
    assert cube(spark, [*sample.INVOICES, UNLISTED_INVOICE]) == normalize_rows(
        sample.CUBE
    )


def test_duplicate_lookup_key_fans_out_in_ordered_report_but_not_cube(spark):
    tiers = [*sample.TIERS, ("C1", 2)]
    assert (3, "L1", "Total", "Total", 6, 125, 100) in collect_ordered_report(
        spark, tiers=tiers
    )
    assert cube(spark, tiers=tiers) == normalize_rows(sample.CUBE)


def test_null_entity_is_dropped_by_ordered_report_and_kept_by_cube(spark):
    invoices = [*sample.INVOICES, (19, None, "C1", 1, "ARAP", 7)]
    assert collect_ordered_report(spark, invoices) == sample.ORDERED
    rows = cube(spark, invoices)
    assert (3, None, "Total", "Total", 1, 7, 0) in rows
    assert (7, "Total", "Total", "Total", 6, 1257, 512) in rows


def test_entity_named_total_is_distinct_from_grand_total(spark):
    renamed = [
        (row[0], "Total" if row[1] == "L1" else row[1], *row[2:])
        for row in sample.INVOICES
    ]
    assert [
        (row[0], row[5]) for row in cube(spark, renamed) if row[1:4] == ("Total",) * 3
    ] == [(3, 85), (7, 1250)]


def test_tiers_are_sorted_numerically(spark):
    rows = collect_ordered_report(spark, tiers=[("C1", 10), *sample.TIERS[1:]])
    assert [row[3] for row in rows if row[0] == 6] == ["2", "3", "4", "5", "6", "10"]


@pytest.mark.parametrize(
    ("kind", "expected"), [("double", 312.5), ("decimal(18,2)", Decimal("312.50"))]
)
def test_sums_preserve_value_type(spark, kind, expected):
    scaled_df = create_df(spark, sample.INVOICES, "invoices").withColumn(
        "value", (col("value") / 4).cast(kind)
    )
    total = (
        build_cube_report(scaled_df, create_df(spark, sample.TIERS, "tiers"))
        .filter("level_id = 7")
        .first()
        .sum_value_arap
    )
    assert (total, type(total)) == (expected, type(expected))


def test_sum_raises_on_bigint_overflow(spark):
    with pytest.raises(Exception, match="overflow"):
        cube(
            spark,
            [(invoice_id, "L1", "C1", 1, "ARAP", 2**62) for invoice_id in range(3)],
        )


@pytest.mark.parametrize("job", [report_cube, report_spec, join_lookup_strict])
def test_unmatched_invoice_raises_or_is_quarantined(spark, tmp_path, job):
    ledger = add_rows(
        tmp_path / "ledger",
        invoices=[*sample.INVOICES, UNLISTED_INVOICE],
        tiers=sample.TIERS,
    )
    output_dir = tmp_path / "output"
    with pytest.raises(SparkRuntimeException, match="'C9' has no tier row"):
        job(spark, ledger, str(output_dir), strict=True).count()
    assert not output_dir.exists()

    job(spark, ledger, str(output_dir))
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        (*UNLISTED_INVOICE, 0)
    ]
    job(spark, ledger, str(output_dir))
    assert collect_sorted_rows(read_last_run(spark, f"{output_dir}/quarantine")) == [
        UNLISTED_INVOICE
    ]


def test_strict_lookup_accepts_matched_row_with_null_tier(spark, tmp_path):
    ledger = add_rows(tmp_path, invoices=[UNLISTED_INVOICE], tiers=[("C9", None)])
    assert collect_sorted_rows(join_lookup_strict(spark, ledger, strict=True)) == [
        (*UNLISTED_INVOICE, None)
    ]


def test_strict_explode_requires_tier_only_for_non_empty_bundles(spark, tmp_path):
    invoices = [(1, "L1", 1, "ARAP", 5)]
    ledger = add_rows(
        tmp_path,
        invoice_bundles=[
            (1, "C1", [None], invoices),
            (2, "C2", [], []),
            (3, "C3", None, None),
        ],
    )
    assert explode_bundles(spark, ledger, strict=True).count() == 1
    add_rows(tmp_path, invoice_bundles=[(4, "C4", [], invoices)])
    with pytest.raises(SparkRuntimeException, match="bundle 4"):
        explode_bundles(spark, ledger, strict=True).count()


def test_custom_grouping_sets_measures_and_label(spark, ledger):
    grouping_sets = GroupingSets(
        ["status", "legal_entity"], [["status"], [], ["status"]], label="Any"
    )
    measures = [
        Measure("least", F.min, "value"),
        Measure("rated", count, "rating", merge=F.sum),
    ]
    report = report_chosen_levels(spark, ledger, grouping_sets, measures)
    assert collect_sorted_rows(report) == [
        (1, "ACCR", "Any", 30, 9),
        (1, "ARAP", "Any", 5, 9),
        (3, "Any", "Any", 5, 18),
    ]


def test_counts_and_averages_match_native_rollup_at_every_level(spark, ledger):
    grouping_sets = GroupingSets(
        ["status", "legal_entity"], [["status", "legal_entity"], ["status"], []]
    )
    measures = [Measure("n", count, "value"), Measure("mean", avg, "value")]
    expected = (
        create_df(spark, sample.INVOICES, "invoices")
        .rollup(*grouping_sets.dimensions)
        .agg(count("value"), avg("value"))
    )
    report = report_chosen_levels(spark, ledger, grouping_sets, measures)
    assert collect_sorted_rows(report.drop("level_id")) == collect_sorted_rows(
        expected.fillna("Total")
    )
    with pytest.raises(ValueError, match="middle can't be rolled up"):
        report_chosen_levels(
            spark, ledger, grouping_sets, [Measure("middle", median, "value")]
        )


def test_status_transitions_use_opening_ledger_as_initial_version(spark, tmp_path):
    statuses = [
        (1, "ACCR"),
        (2, "ACCR"),
        (2, "ACCR"),
        (3, "ACCR"),
        (3, None),
        (4, "ARAP"),
    ]
    invoices = [(i, "L1", "C1", 1, status, 1) for i, status in statuses]
    timestamp = datetime(2025, 1, 1)
    updates = [
        (i, "update", i, "L1", "C1", 1, "ARAP", 10 * i, timestamp, timestamp)
        for i in range(1, 6)
    ]
    transitions = status_transitions(
        spark, add_rows(tmp_path, invoices=invoices, invoice_changes=updates)
    )
    assert collect_sorted_rows(transitions) == [
        ("L1", "ACCR", "ARAP", False, 2, 30),
        ("L1", None, "ARAP", True, 1, 30),
    ]


def test_grouping_sets_reject_unknown_dimension():
    with pytest.raises(ValueError, match="rating"):
        GroupingSets(["status"], [["rating"]])


def test_full_cube_output_is_partitioned_by_level(spark, ledger, tmp_path):
    report_full_cube(spark, ledger, str(tmp_path))
    grand_total = spark.read.parquet(f"{tmp_path}/cube/batch=0/level_id=7")
    assert collect_sorted_rows(grand_total) == [
        ("Total", "Total", "Total", 18, 6, 1250, 512)
    ]


def test_subtotal_key_identifies_source_invoices(spark):
    keyed_df = key_by_report_row(
        create_df(spark, sample.INVOICES, "invoices"),
        create_df(spark, sample.TIERS, "tiers"),
    )
    source_invoices = keyed_df.filter("key.level_id = 6 AND key.tier = '2'").select(
        "record.invoice_id"
    )
    assert collect_sorted_rows(source_invoices) == [(2,), (8,)]


def test_stage_metrics_do_not_change_report(spark, ledger, tmp_path):
    metrics = collect_sorted_rows(report_stage_metrics(spark, ledger, str(tmp_path)))
    assert metrics == [
        ("detail", 8, 1250, 512),
        ("matched", 18, 1250, 512),
        ("read", 18, 1250, 512),
        ("report", 34, 7500, 3072),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report/batch=0")
    ) == normalize_rows(sample.CUBE)


def test_observe_tap_records_row_count_and_sums(spark, ledger):
    observation = Observation()
    assert len(observe_tap(spark, ledger, observation).collect()) == 3
    assert observation.get == {
        "row_count": 18,
        "sum_value_arap": 1250,
        "sum_value_accr": 512,
    }
