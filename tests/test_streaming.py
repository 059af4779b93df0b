"""Tests for streaming jobs across micro-batches, failures and restarts. Malformed records are synthetic."""

from __future__ import annotations

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from ledgerfold.deliveries.invoice_files import InvoiceLoader
from ledgerfold.sources.tables import (
    FILES_PER_BATCH_SETTING,
    INVOICE_COLUMNS,
    read_table,
)
from ledgerfold.streaming.change_feed import (
    IngestedChanges,
    stream_current_totals,
    stream_daily_totals,
    stream_land_changes,
)
from ledgerfold.streaming.csv_folder import FolderTotals
from ledgerfold.streaming.invoice_feed import stream_report_cube, stream_retier_totals
from tests import sample
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_rows,
    normalize_rows,
    collect_sorted_rows,
    settings,
    stop_at_commit,
)

STREAMED_TABLES = ("invoices", "invoice_changes", "tier_changes")
HEADER = ",".join(INVOICE_COLUMNS)


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        yield


def expect_stream_failure():
    return pytest.raises(StreamingQueryException, match="Stopped")


def test_empty_tier_table_quarantines_every_invoice(spark, tmp_path):
    for invoice in sample.INVOICES[:2]:
        ledger_dir = add_rows(tmp_path / "ledger", invoices=[invoice], tiers=[])
    assert stream_report_cube(spark, ledger_dir, str(tmp_path / "out")).collect() == []
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2


def test_running_stream_ingests_new_files_during_concurrent_reads(spark, tmp_path):
    changes = sorted(set(generate_edge_case_tables()["invoice_changes"]))
    output_dir = str(tmp_path / "out")
    ledger_dir = add_rows(tmp_path / "ledger", invoice_changes=changes[:10], tiers=[])
    reader = IngestedChanges(spark, output_dir, read_table(spark, ledger_dir, "tiers"))

    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 300
        while reader.read().count() != expected_count:
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_land_changes, spark, ledger_dir, output_dir, every="1 second"
        )
        try:
            wait_for_row_count(10)
            add_rows(tmp_path / "arriving", invoice_changes=changes[5:15])
            staged_file = next((tmp_path / "arriving").glob("*/*.parquet"))
            staged_file.rename(
                tmp_path / "ledger" / "invoice_changes.parquet" / "arrived.parquet"
            )
            wait_for_row_count(15)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().count() == 15


def test_folder_stream_processes_each_file_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f'{HEADER}\n1,L1,C1,-1,ARAP,1.5\n"2,L1\n\n3,"L\n2",C1,x,ACCR,2\n'
    )
    (input_dir / "b.csv").write_text(
        "value,status,legal_entity\n4,ARAP,L1\n4,ARAP,L1\n"
    )
    with stop_at_commit(
        "entities/updates", batch_id=1, after=True
    ), expect_stream_failure():
        FolderTotals(spark, output_dir).follow(str(input_dir))
    (input_dir / "b_resent.csv").write_text((input_dir / "b.csv").read_text())
    totals = FolderTotals(spark, output_dir)
    totals.follow(str(input_dir))

    assert collect_sorted_rows(totals.read()) == normalize_rows(
        [("L1", 3, 5, -1, 17.5, 0.0), ("L\n2", 1, 1, 0, 0.0, 2.0)]
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").drop("batch")
    file_uri = f"file:{input_dir}/a.csv"
    assert collect_sorted_rows(quarantined_df) == [
        ("a.csv", 3, '"2,L1', "quoting", file_uri),
        ("a.csv", 4, "", "empty", file_uri),
    ]


def test_invoice_loader_deduplicates_files_by_name(spark, tmp_path):
    input_dir = tmp_path / "in[1]"
    input_dir.mkdir()
    loader = InvoiceLoader(spark, str(tmp_path / "table[1]"))
    lines = [
        HEADER,
        "1,L1,C1,,,4e1",
        '2,L"1,C1,1,ARAP,1',
        "3,L1",
        "x,L1,C1,1,ARAP,1",
        "5,L1,C1,1.5,ARAP,1",
    ]
    (input_dir / "a.csv").write_text("\n".join(lines))
    (input_dir / "b.csv").write_text("invoice_id,value\n6,1\n")
    with stop_at_commit("records", batch_id=1, after=True), expect_stream_failure():
        loader.load(str(input_dir))
    (input_dir / "a.csv").touch()
    (input_dir / "old.csv").write_text(f"{HEADER}\n7, L1,C1,+7,ARAP,\n")
    os.utime(input_dir / "old.csv", (0, 0))
    loader.load(str(input_dir))

    assert collect_sorted_rows(loader.invoices()) == [
        ("a.csv", 2, 1, "L1", "C1", None, None, 40.0),
        ("old.csv", 2, 7, " L1", "C1", 7, "ARAP", None),
    ]
    quarantined_rows = loader.quarantine().collect()
    assert Counter(row.reject_reason for row in quarantined_rows) == Counter(
        ["header", "quoting", "width", "key", "number"]
    )
    assert "3,L1" in {row.raw_line for row in quarantined_rows}
