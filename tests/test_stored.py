"""Tests for persisted tables and their incremental jobs across batches, replays and failures."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerfold.changes.invoice_table import InvoiceTable, upsert_invoices
from ledgerfold.changes.stored_report import (
    MaterializedReport,
    catch_up,
    refresh_report,
)
from ledgerfold.changes.tier_history import TierHistory, tier_history
from ledgerfold.deliveries.tier_files import TierTable
from ledgerfold.operators.pruning import build_pushdown_filter
from ledgerfold.operators.skew import HOT_ROWS_SETTING
from ledgerfold.sources.csv_records import parse_archived_records
from ledgerfold.sources.scratch import materialize, scratch_scope, get_shared_folder
from ledgerfold.sources.stored import BatchTable, KeyedTable
from ledgerfold.sources.tables import INVOICE_COLUMNS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    create_df,
    normalize_rows,
    collect_sorted_rows,
    settings,
    stop_at_commit,
    work_done,
)

KEY_VALUE_SCHEMA = "name STRING, amount BIGINT"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def changes(spark, *rows):
    """Build an invoice changes DataFrame from (change id, op, invoice id, entity, rating, day) tuples."""
    full_rows = [
        (
            change_id,
            op,
            invoice_id,
            entity,
            "C1",
            rating,
            "ARAP",
            10,
            change_day and day(change_day),
            day(28),
        )
        for change_id, op, invoice_id, entity, rating, change_day in rows
    ]
    return create_df(spark, full_rows, "invoice_changes")


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(SparkRuntimeException):
        table.append(
            spark.range(1).selectExpr(
                "'a' AS name", "IF(id = 0, raise_error('stop'), id) AS amount"
            ),
            0,
        )
    assert list(tmp_path.iterdir()) == []

    table.append(create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    table.append(create_df(spark, [("replayed", 1)], KEY_VALUE_SCHEMA), 0)
    assert table.append(create_df(spark, [("b", 2)], KEY_VALUE_SCHEMA)) == 1
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read_latest()) == [("b", 2)]
    with pytest.raises(TypeError, match="amount:double"):
        table.append(create_df(spark, [("c", 0.5)], "name STRING, amount DOUBLE"))


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_upserts_replace_and_remove_keys(spark, tmp_path, snapshot_every):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["name"],
        live="amount > 0",
        snapshot_every=snapshot_every,
    )
    table.initialise(
        create_df(spark, [("a", 1), ("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA)
    )
    for batch_id, rows in [
        (0, [(None, 2), ("b", 0)]),
        (1, [("c", 3), ("c", 4)]),
        (3, [("b", 5), ("c", 0)]),
    ]:
        table.upsert(create_df(spark, rows, KEY_VALUE_SCHEMA), batch_id)
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("a", 1),
        ("b", 5),
        (None, 2),
    ]
    assert collect_sorted_rows(table.read(as_of=1)) == [
        ("a", 1),
        ("a", 1),
        ("c", 3),
        ("c", 4),
        (None, 2),
    ]
    with pytest.raises(ValueError, match="must rise"):
        table.upsert(create_df(spark, [], KEY_VALUE_SCHEMA), 2)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_late_and_replayed_changes_do_not_overwrite_newer_state(spark, tmp_path):
    table = InvoiceTable(spark, str(tmp_path))
    table.initialise(
        create_df(
            spark,
            [(invoice_id, "L1", "C1", 1, "ARAP", 1) for invoice_id in (1, 1, 2, 3, 3)],
            "invoices",
        )
    )
    first_batch_df = changes(
        spark, (1, "update", 1, "L2", 5, 10), (2, "delete", 2, None, None, 10)
    )
    table.merge(first_batch_df, 0)
    expected = [
        (1, "L2", "C1", 5, "ARAP", 10, 1),
        *[(3, "L1", "C1", 1, "ARAP", 1, None)] * 2,
    ]
    assert collect_sorted_rows(table.read()) == expected

    late_changes = [
        (3, "update", 1, "L3", 9, 9),
        (4, "insert", 2, "L3", 9, 9),
        (5, "touch", 3, "L3", 9, 11),
        (6, "delete", 3, None, None, None),
    ]
    table.merge(changes(spark, *late_changes), 1)
    table.merge(changes(spark, *late_changes), 1)
    table.merge(first_batch_df.union(changes(spark, *late_changes)), 2)
    assert collect_sorted_rows(table.read()) == expected
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "change_id", "reject_reason"
    )
    assert collect_sorted_rows(quarantined_df) == [(5, "unknown op"), (6, "undated")]


def test_merge_limits_scans_of_input_batch(spark, tmp_path):
    table = InvoiceTable(spark, str(tmp_path))
    table.initialise(
        create_df(
            spark,
            [(invoice_id, "L1", "C1", 1, "ARAP", 1) for invoice_id in range(300)],
            "invoices",
        )
    )
    # One scan quarantines invalid rows and one finds the latest changes. Later batches need a third to list the ids.
    for batch_id, expected_scans in enumerate([2, 3]):
        change_ids = range(batch_id * 15_000, (batch_id + 1) * 15_000)
        batch_df = materialize(
            changes(spark, *((n, "update", n % 300, "L2", 1, 1) for n in change_ids))
        )
        with settings(spark, NO_BROADCAST), work_done(spark) as metrics:
            table.merge(batch_df, batch_id)
        assert metrics.read < (expected_scans + 0.5) * len(change_ids)
        assert {row.last_change_id for row in table.read().collect()} == set(
            change_ids[-300:]
        )


@pytest.mark.parametrize("empty_batches", [0, 1])
def test_edge_case_changes_merge_identically_in_first_and_later_batches(
    spark, as_if_huge, tmp_path, empty_batches
):
    table = InvoiceTable(spark, str(tmp_path))
    table.initialise(
        create_df(
            spark,
            [(key, "L1", "C1", 1, "ARAP", 1) for key in (None, 1, 1, 2, 2)],
            "invoices",
        )
    )
    for batch_id in range(empty_batches):
        table.merge(changes(spark), batch_id)
    edge_cases = [
        (1, "update", None, "", 2, 1),
        (2, "insert", 1, None, None, 1),
        (3, "delete", 2, None, None, None),
    ]
    table.merge(
        changes(spark, *edge_cases, *edge_cases, (4, "delete", 9, None, None, 1)), 5
    )
    upserted_rows = [
        (None, "", "C1", 2, "ARAP", 10, 1),
        (1, None, "C1", None, "ARAP", 10, 2),
    ]
    assert collect_sorted_rows(table.read()) == normalize_rows(
        [*upserted_rows, *[(2, "L1", "C1", 1, "ARAP", 1, None)] * 2]
    )


def test_report_refresh_lowers_max_rating_and_drops_empty_groups(spark, tmp_path):
    invoice_rows = [
        (1, "L1", "C1", 9, "ARAP", 1),
        (2, "L2", "C1", 20, "ARAP", 2),
        (3, "L3", "C1", None, "PAID", 3),
    ]
    invoices_df = create_df(spark, invoice_rows, "invoices")
    tiers_df = create_df(spark, [("C1", 1)], "tiers")
    table = InvoiceTable(spark, str(tmp_path))
    report = MaterializedReport(spark, str(tmp_path), tiers_df)
    table.initialise(invoices_df)
    report.initialise(invoices_df)
    assert collect_sorted_rows(report.read())[-1] == (
        7,
        "Total",
        "Total",
        "Total",
        20,
        3,
        0,
    )

    table.merge(changes(spark, (1, "update", 1, "L1", -1, 1)), 0)
    table.merge(changes(spark, (2, "delete", 2, None, None, 1)), 1)
    with pytest.raises(ValueError, match="another tier list"):
        catch_up(
            MaterializedReport(
                spark, str(tmp_path), create_df(spark, [("C1", 2)], "tiers")
            ),
            table,
        )
    catch_up(MaterializedReport(spark, str(tmp_path), tiers_df.union(tiers_df)), table)
    rows = collect_sorted_rows(report.read())
    assert rows[-1] == (7, "Total", "Total", "Total", -1, 10, 0)
    assert {row[1] for row in rows} == {"L1", "L3", "Total"}
    assert {row[3] for row in rows} == {"1", "Total"}


def test_small_batch_avoids_full_table_scan(spark, tmp_path):
    column_exprs = (
        "'L1'",
        "concat('C', id % 20000)",
        "IF(id = 1, 99L, id % 3)",
        "'ARAP'",
        "1L",
    )
    invoices_df = (
        spark.range(400_000).selectExpr("id", *column_exprs).toDF(*INVOICE_COLUMNS)
    )
    tiers_df = spark.range(20_000).selectExpr(
        "concat('C', id) AS counter_party", "id % 5 AS tier"
    )
    table = InvoiceTable(spark, str(tmp_path))
    report = MaterializedReport(spark, str(tmp_path), tiers_df)
    table.initialise(invoices_df)
    report.initialise(invoices_df)
    with work_done(spark) as metrics:
        table.merge(
            changes(
                spark,
                (1, "update", 1, "L1", 1, 1),
                (2, "delete", 399_000, None, None, 1),
            ),
            0,
        )
        catch_up(report, table)
    assert metrics.read < 40_000 and metrics.shuffled < 1000
    assert collect_sorted_rows(report.read().filter("level_id = 7")) == [
        (7, "Total", "Total", "Total", 2, 400_008, 0)
    ]


def test_unchanged_invoices_are_not_shuffled_when_changes_are_too_large_to_broadcast(
    spark, tmp_path
):
    table = InvoiceTable(spark, str(tmp_path))
    table.initialise(
        create_df(
            spark,
            [(n // 2, "L1", "C1", 1, "ARAP", 1) for n in range(100_000)],
            "invoices",
        )
    )
    with settings(spark, NO_BROADCAST), work_done(spark) as metrics:
        table.merge(
            changes(
                spark, *((n, "update", n, "L2", 1, 1) for n in range(0, 50_000, 100))
            ),
            0,
        )
        table.merge(
            changes(
                spark,
                *((n + 1, "delete", n, None, None, 2) for n in range(0, 50_000, 250)),
            ),
            1,
        )
        removed_counts, current_counts = (
            collect_sorted_rows(df.groupBy("legal_entity").count())
            for df in (table.effect_of(1)[1], table.read())
        )
    assert removed_counts == [("L1", 200), ("L2", 100)] and current_counts == [
        ("L1", 98_800),
        ("L2", 400),
    ]
    assert metrics.shuffled < 30_000


def test_batch_with_unclustered_keys_scans_stored_invoices_once(spark, tmp_path):
    column_exprs = "'L1'", "concat('C', id % 10)", "1L", "'ARAP'", "1L"
    invoices_df = (
        spark.range(400_000)
        .selectExpr("xxhash64(id)", *column_exprs)
        .toDF(*INVOICE_COLUMNS)
    )
    tiers_df = create_df(spark, [(f"C{n}", 1) for n in range(10)], "tiers")
    invoice_ids = [row.invoice_id for row in invoices_df.take(500)]
    table = InvoiceTable(spark, str(tmp_path))
    report = MaterializedReport(spark, str(tmp_path), tiers_df)
    table.initialise(invoices_df)
    report.initialise(invoices_df)
    with settings(spark, {**NO_BROADCAST, HOT_ROWS_SETTING: "10000"}), work_done(
        spark
    ) as metrics:
        table.merge(
            changes(
                spark,
                *((n, "update", key, "L2", 2, 1) for n, key in enumerate(invoice_ids)),
            ),
            0,
        )
        catch_up(report, table)
    assert metrics.read < 1.1 * 400_000
    assert collect_sorted_rows(report.read().filter("level_id = 7")) == [
        (7, "Total", "Total", "Total", 2, 404_500, 0)
    ]


@pytest.mark.parametrize(("unique", "snapshot_every"), [(False, 2), (True, 20)])
def test_lookup_excludes_superseded_rows(
    spark, as_if_huge, tmp_path, unique, snapshot_every
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["name"],
        "amount > 0",
        snapshot_every,
        unique,
    )
    table.initialise(
        create_df(
            spark,
            [(name, 1) for name in ("", "", "a", "b", "c", None)],
            KEY_VALUE_SCHEMA,
        )
    )
    for batch_id, rows in enumerate(
        [[(None, 2), ("a", 2)], [("c", 2)], [(None, 3), (None, 3), ("b", 0)]]
    ):
        table.upsert(create_df(spark, rows, KEY_VALUE_SCHEMA), batch_id)
    keys_df = create_df(
        spark, [(name,) for name in ("", "a", "a", "b", "unknown", None)], "name STRING"
    )
    assert collect_sorted_rows(table.lookup(keys_df)) == [
        ("", 1),
        ("", 1),
        ("a", 2),
        (None, 3),
        (None, 3),
    ]
    assert collect_sorted_rows(table.lookup(keys_df, 0, where="amount = 1")) == [
        ("", 1),
        ("", 1),
        ("b", 1),
    ]
    assert collect_sorted_rows(table.lookup(keys_df.limit(0))) == []


@pytest.mark.parametrize("kind", ["BIGINT", "INT"])
def test_lookup_matches_null_duplicate_and_narrower_type_keys_without_broadcast(
    spark, as_if_huge, tmp_path, kind
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["amount"])
    table.initialise(
        create_df(
            spark, [("old", key) for key in (None, None, 1, 1, 2, 3)], KEY_VALUE_SCHEMA
        )
    )
    table.upsert(create_df(spark, [("new", None), ("new", 2)], KEY_VALUE_SCHEMA), 0)
    expected = [("new", None), ("old", 1), ("old", 1), ("new", 2)]
    assert collect_sorted_rows(
        table.lookup(create_df(spark, [(None,), (1,), (1,), (2,)], f"amount {kind}"))
    ) == normalize_rows(expected)
    assert collect_sorted_rows(table.read()) == normalize_rows([*expected, ("old", 3)])


def test_large_lookup_with_outlier_keys_reads_only_matching_pages(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.initialise(spark.range(400_000))
    keys = [(key,) for key in (7, 200_000, *range(399_000, 400_000))]
    with work_done(spark) as metrics:
        assert collect_sorted_rows(
            table.lookup(create_df(spark, keys, "id BIGINT"))
        ) == normalize_rows(keys)
    assert metrics.read < 20_000


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("BIGINT", [-(2**63), *range(-100, 100), 2**62, 2**63 - 1]),
        ("STRING", ["", *map(str, range(200))]),
    ],
)
def test_pushdown_filter_matches_every_key(spark, kind, keys):
    keys_df = create_df(spark, [(key,) for key in (None, *keys)], f"id {kind}")
    assert keys_df.filter(build_pushdown_filter(keys_df, "id")).count() == len(keys) + 1


def test_report_initialisation_avoids_redundant_aggregation(spark, tmp_path):
    invoice_rows = [
        (n, f"L{n % 20}", f"C{n // 20}", 1, "ARAP", 1) for n in range(20_000)
    ]
    report = MaterializedReport(
        spark,
        str(tmp_path),
        create_df(spark, [(f"C{n}", 1) for n in range(1000)], "tiers"),
    )
    with work_done(spark) as metrics:
        report.initialise(create_df(spark, invoice_rows, "invoices"))
    # Each (entity, counterparty) pair shuffles five rows: one to aggregate it, one to repartition
    # the aggregate for writing, one to roll it up, and two to repartition its report rows.
    assert metrics.shuffled < 5.5 * len(invoice_rows)
    assert collect_sorted_rows(report.read().filter("level_id = 7")) == [
        (7, "Total", "Total", "Total", 1, 20_000, 0)
    ]


def test_duplicate_tier_change_is_stored_once(spark, tmp_path):
    history = TierHistory(spark, str(tmp_path), create_df(spark, [], "tiers"))
    for _ in range(2):
        history.merge(
            create_df(spark, [(1, "C1", 1, day(20), day(20))] * 2, "tier_changes")
        )
    assert spark.read.parquet(f"{tmp_path}/changes").count() == 1


def test_late_arriving_change_corrects_validity_periods(spark, tmp_path):
    history = TierHistory(spark, str(tmp_path), create_df(spark, [("C1", 1)], "tiers"))
    history.initialise()
    history.merge(create_df(spark, [(1, "C1", 1, day(20), day(20))], "tier_changes"))
    assert collect_sorted_rows(history.read()) == [("C1", 1, 1, None, None)]
    history.merge(create_df(spark, [(2, "C1", None, day(10), day(25))], "tier_changes"))
    assert collect_sorted_rows(history.read()) == [
        ("C1", 1, 1, None, day(10)),
        ("C1", 2, None, day(10), day(20)),
        ("C1", 3, 1, day(20), None),
    ]
    history.merge(create_df(spark, [(3, "C1", 1, day(10), day(26))], "tier_changes"))
    assert collect_sorted_rows(history.read()) == [("C1", 1, 1, None, None)]


@pytest.mark.parametrize(
    ("job", "table"),
    [(refresh_report, "report/updates"), (tier_history, "periods/updates")],
)
def test_interrupted_job_can_be_rerun(spark, awkward_ledger, tmp_path, job, table):
    with stop_at_commit(table, batch_id=1), pytest.raises(Stopped):
        job(spark, awkward_ledger, str(tmp_path), batches=3)
    assert_matches_sql(
        job(spark, awkward_ledger, str(tmp_path), batches=1), job, awkward_ledger
    )


def test_rerun_with_different_batch_count_quarantines_each_invalid_change_once(
    spark, awkward_ledger, tmp_path
):
    with stop_at_commit("invoices/updates", batch_id=1), pytest.raises(Stopped):
        upsert_invoices(spark, awkward_ledger, str(tmp_path), batches=4)
    upsert_invoices(spark, awkward_ledger, str(tmp_path), batches=1)
    invalid_ids = {
        row[:1]
        for row in generate_edge_case_tables()["invoice_changes"]
        if row[1] == "UPDATE" or row[8] is None
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("change_id")
    ) == normalize_rows(invalid_ids)


def test_tier_file_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def build_tier_records(file_name, *lines):
        archive_rows = [
            (file_name, line_number, line)
            for line_number, line in enumerate(["counter_party,tier", *lines], 1)
        ]
        return parse_archived_records(
            create_df(spark, archive_rows, "tier_csv"), ["counter_party", "tier"]
        )

    table = TierTable(spark, str(tmp_path))
    table.initialise(create_df(spark, [("C1", 1), ("C2", 2)], "tiers"))
    newer_df = build_tier_records("b.csv", "C1,5", "C3,x")
    older_df = build_tier_records("a.csv", "C1,4", "C4,4")
    assert collect_sorted_rows(table.merge(newer_df)) == [
        ("C1", 1, 5, "updated"),
        ("C2", 2, 2, "unchanged"),
    ]
    table.merge(older_df)
    assert {row.outcome for row in table.merge(newer_df).collect()} == {"unchanged"}
    assert collect_sorted_rows(table.read()) == [("C1", 5), ("C2", 2), ("C4", 4)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/batch=0")
    ) == [("b.csv", 3, "C3,x", "number")]
