"""Tests for the entity/counterparty pair diffs produced by a change log, under each join strategy."""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerfold.changes.effects import diff_pairs, report_change_diff
from ledgerfold.operators.key_filter import WORDS_SETTING
from ledgerfold.operators.skew import HOT_ROWS_SETTING
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import SCHEMAS
from tests.support import (
    LARGE_SCALE_SETTINGS,
    add_rows,
    assert_matches_sql,
    create_df,
    normalize_rows,
    collect_sorted_rows,
    settings,
    work_done,
)

DAY = datetime(2025, 1, 1)


def test_unchanged_invoices_are_read_once_and_not_shuffled(spark, tmp_path):
    # One changed id is a hot key that accounts for 20% of the ledger rows.
    invoices = [
        (n if n % 5 else 0, "L1", f"C{n % 11}", n % 7, "ARAP", n) for n in range(50_000)
    ]
    changes = [
        (n, "update", n, "L2", "C1", 1, "ACCR", 1, DAY, DAY)
        for n in range(0, 50_000, 199)
    ]
    data_dir = add_rows(tmp_path, invoices=invoices, invoice_changes=changes)
    with settings(spark, {**LARGE_SCALE_SETTINGS, HOT_ROWS_SETTING: "1000"}), work_done(
        spark
    ) as metrics:
        assert_matches_sql(
            report_change_diff(spark, data_dir), report_change_diff, data_dir
        )
    assert metrics.shuffled < 0.1 * len(invoices) and metrics.read < 1.1 * len(invoices)


@pytest.mark.parametrize(
    ("overrides", "id_type"),
    [
        ({}, "BIGINT"),
        (LARGE_SCALE_SETTINGS, "BIGINT"),
        (LARGE_SCALE_SETTINGS, "INT"),
        ({**LARGE_SCALE_SETTINGS, WORDS_SETTING: "1"}, "BIGINT"),
    ],
    ids=["broadcast", "key filter", "narrower ids", "crowded filter"],
)
def test_diff_handles_null_and_duplicate_ids_and_keys(spark, overrides, id_type):
    invoices = [
        (None, "L1", "C1", 9, "ARAP", 1),
        *[(1, "L1", "C1", -2, "ARAP", 10)] * 2,
        (2, None, "", None, "ACCR", None),
        (2, "", None, 3, None, 5),
        (3, "L2", "C2", 1, "ARAP", 7),
    ]
    changes = [
        *[(1, "update", None, None, None, None, "ACCR", 4, DAY, DAY)] * 2,
        (2, "update", 2, "", None, 3, "PAID", 6, DAY, DAY),
        (3, "delete", 1, None, None, None, None, None, None, DAY),
        *(
            (n, "delete", n, None, None, None, None, None, DAY, DAY)
            for n in range(10, 20)
        ),
    ]
    invoices_df = create_df(
        spark, invoices, SCHEMAS["invoices"].replace("BIGINT", id_type, 1)
    )
    changes_df = materialize(create_df(spark, changes, "invoice_changes"))
    expected = [
        ("L1", "C1", "changed", 9, -2, 21, 20, 0, 0),
        (None, "", "removed", 0, None, 0, None, 0, None),
        (None, None, "added", None, 0, None, 0, None, 4),
    ]
    with settings(spark, overrides):
        assert collect_sorted_rows(
            diff_pairs(invoices_df, changes_df)
        ) == normalize_rows(expected)
        assert collect_sorted_rows(
            diff_pairs(invoices_df, changes_df.filter("invoice_id < 18"))
        ) == [expected[1]]
        assert collect_sorted_rows(diff_pairs(invoices_df, changes_df.limit(0))) == []
