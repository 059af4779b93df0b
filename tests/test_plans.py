"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from ledgerfold.analysis.concentration import rank_top_pairs
from ledgerfold.audits.ledger import invoice_column_profile
from ledgerfold.plans import bundles, exports, extracts, reports, tier_lookup
from ledgerfold.sources.tables import read_table
from tests.support import (
    add_rows,
    assert_matches_sql,
    fixture_ledger_path,
    get_executed_plan,
    settings,
    work_done,
)

LEDGER_DIR = fixture_ledger_path("sf0.001")


def test_cube_scans_once_and_aggregates_before_join_and_expand(spark):
    plan = get_executed_plan(reports.report_cube(spark, LEDGER_DIR, strict=True))
    assert plan.count("FileScan") == 2 and plan.count("Expand") == 1
    assert "invoice_id" not in plan
    assert plan.index("Expand") < plan.index("Join") < plan.index("partial_max(rating")


@pytest.mark.parametrize(
    ("job", "reads", "shuffles"),
    [
        (reports.report_cube, 1, 0),
        (reports.report_spec, 1, 0),
        (exports.stats_to_csv_lines, 1, 0),
        # The second scan reads back the job's own output.
        (tier_lookup.join_lookup_strict, 2, 1),
    ],
)
def test_jobs_avoid_extra_scans_and_shuffles_when_all_invoices_match(
    spark, tmp_path, job, reads, shuffles
):
    invoices = [(i, "L1", f"C{i % 10}", 1, "ARAP", 1) for i in range(20_000)]
    ledger = add_rows(
        tmp_path, invoices=invoices, tiers=[(f"C{i}", 1) for i in range(10)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        job(spark, ledger).collect()
    assert (
        metrics.read / len(invoices),
        metrics.shuffled / len(invoices),
    ) == pytest.approx((reads, shuffles), abs=0.02)


def test_profiling_task_size_stays_bounded_as_ledger_grows(spark, tmp_path):
    max_task_sizes = []
    parallelism = spark.sparkContext.defaultParallelism
    for num_rows in (4000 * parallelism, 16_000 * parallelism):
        invoices = [(i, "L1", None, i % 5, "", i * 7) for i in range(num_rows)]
        ledger = add_rows(tmp_path / str(num_rows), invoices=invoices)
        with settings(
            spark, {"spark.ledgerfold.profile.bytesPerTask": "32768"}
        ), work_done(spark) as metrics:
            original_conf = spark.conf.getAll
            assert_matches_sql(
                invoice_column_profile(spark, ledger), invoice_column_profile, ledger
            )
            assert spark.conf.getAll == original_conf
        max_task_sizes.append(max(metrics.received))
    assert max_task_sizes[1] < 1.5 * max_task_sizes[0]


def test_tier_table_above_threshold_is_not_broadcast(spark):
    assert "BroadcastHashJoin" in get_executed_plan(
        tier_lookup.join_lookup_left(spark, LEDGER_DIR)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_executed_plan(
            tier_lookup.join_lookup_left(spark, LEDGER_DIR)
        )


def test_global_row_numbering_avoids_single_partition(spark):
    assert "SinglePartition" not in get_executed_plan(
        reports.report_subtotals(spark, LEDGER_DIR)
    )


def test_top_counterparties_are_limited_before_shuffle(spark):
    pairs = read_table(spark, LEDGER_DIR, "invoices").withColumnRenamed(
        "value", "sum_value_arap"
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        get_executed_plan(rank_top_pairs(pairs, 10)),
        re.DOTALL,
    )


def test_status_filter_is_pushed_down(spark):
    assert "EqualTo(status,ARAP)" in get_executed_plan(
        extracts.filter_status(spark, LEDGER_DIR)
    )


@pytest.mark.parametrize(
    "job",
    [
        extracts.mask_rows,
        extracts.union_invoice_sources,
        bundles.bundle_stats,
        bundles.explode_bundles,
        exports.encode_csv_lines,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, job):
    assert "Exchange" not in get_executed_plan(job(spark, LEDGER_DIR))
