"""Tests for jobs that read or write CSV files. The malformed records are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerfold.cli import main
from ledgerfold.deliveries.records import conform_columns
from ledgerfold.plans.csv_reports import publish_cube_report, publish_ordered_report
from ledgerfold.plans.exports import export_entity_reports, stats_to_csv_lines
from ledgerfold.plans.figures import REPORT_COLUMNS
from ledgerfold.sources.stored import read_last_run
from ledgerfold.sources.tables import INVOICE_COLUMNS
from tests import sample
from tests.support import add_rows, read_csv_rows, collect_sorted_rows

HEADER = list(REPORT_COLUMNS)
INVOICE_HEADER = ",".join(INVOICE_COLUMNS)


@pytest.fixture
def inputs(tmp_path):
    """Write the sample data as CSV and return the invoice directory and tier file paths."""

    def write_csv(path, header, rows):
        path.write_text("\n".join([header, *(",".join(map(str, row)) for row in rows)]))

    (tmp_path / "invoices").mkdir()
    write_csv(tmp_path / "invoices" / "a.csv", INVOICE_HEADER, sample.INVOICES)
    write_csv(tmp_path / "tiers.csv", "counter_party,tier", sample.TIERS)
    return str(tmp_path / "invoices"), str(tmp_path / "tiers.csv")


def as_cells(row):
    _, *keys, rating, arap, accr = row
    return [
        *keys,
        str(rating),
        *("" if value is None else f"{value}.0" for value in (arap, accr)),
    ]


def read_shard_rows(directory, stem):
    shards = [read_csv_rows(path) for path in directory.glob(f"{stem}-*-of-*.csv")]
    assert shards and all(rows[0] == HEADER for rows in shards)
    return sorted(row for rows in shards for row in rows[1:])


def test_cli_writes_ordered_report(spark, inputs, tmp_path):
    main(
        [
            "subtotals",
            "--invoices",
            inputs[0],
            "--tiers",
            inputs[1],
            "--output",
            str(tmp_path / "out.csv"),
        ]
    )
    assert read_csv_rows(tmp_path / "out.csv") == [
        HEADER,
        *map(as_cells, sample.ORDERED),
    ]


def test_cli_writes_cube_report(spark, inputs, tmp_path):
    main(
        [
            "cube",
            "--invoices",
            inputs[0],
            "--tiers",
            inputs[1],
            "--output",
            str(tmp_path / "out"),
            "--strict",
        ]
    )
    assert read_shard_rows(tmp_path, "out") == sorted(map(as_cells, sample.CUBE))


def test_cli_runs_and_lists_jobs(spark, tmp_path, capsys):
    ledger = add_rows(tmp_path / "ledger", invoices=sample.INVOICES, tiers=sample.TIERS)
    main(
        [
            "run",
            "report_cube",
            "--data",
            ledger,
            "--output",
            str(tmp_path / "out"),
            "--strict",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/result").count() == len(sample.CUBE)
    with pytest.raises(SystemExit, match="--every"):
        main(["run", "report_cube", "--data", ledger, "--every", "1 minute"])
    main(["jobs"])
    assert "report_cube" in capsys.readouterr().out


def test_ordered_report_accepts_short_records_and_quarantines_malformed_records(
    spark, inputs, tmp_path
):
    header = "counter_party,legal_entity,status,value"
    lines = [
        header,
        '"C1,L9,ARAP,1',
        "C1,L9,ARAP",
        "C1,L9,ARAP,1,x",
        'C1,"L\n9",ACCR,2.5',
    ]
    (tmp_path / "invoices" / "b.csv").write_text("\n".join(lines))
    publish_ordered_report(spark, *inputs, str(tmp_path / "out.csv"))
    rows = read_csv_rows(tmp_path / "out.csv")
    assert ["L9", "C1", "1", "", "0.0", ""] in rows and [
        "L\n9",
        "C1",
        "1",
        "",
        "",
        "2.5",
    ] in rows
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out.csv.quarantine/batch=0")
    ) == [
        ("invoices", "b.csv", 2, lines[1], "quoting", f"file:{inputs[0]}/b.csv"),
        ("invoices", "b.csv", 4, lines[3], "width", f"file:{inputs[0]}/b.csv"),
    ]


def test_empty_input_writes_header_only(spark, inputs, tmp_path):
    (tmp_path / "invoices" / "a.csv").write_text(INVOICE_HEADER)
    publish_ordered_report(spark, *inputs, str(tmp_path / "out.csv"))
    assert read_csv_rows(tmp_path / "out.csv") == [HEADER]


def test_cube_raises_or_quarantines_on_unmatched_counterparty(spark, inputs, tmp_path):
    (tmp_path / "invoices" / "b.csv").write_text(f"{INVOICE_HEADER}\n19,L1,C9,1,ARAP,7")
    with pytest.raises(SparkRuntimeException, match="'C9' has no tier row"):
        publish_cube_report(spark, *inputs, str(tmp_path / "out"), strict=True)
    assert not list(tmp_path.glob("out*"))

    publish_cube_report(spark, *inputs, str(tmp_path / "out"))
    assert read_shard_rows(tmp_path, "out") == sorted(map(as_cells, sample.CUBE))
    quarantined = spark.read.parquet(f"{tmp_path}/out.quarantine/batch=0")
    assert collect_sorted_rows(quarantined) == [
        (
            "invoices",
            "b.csv",
            2,
            "19,L1,C9,1,ARAP,7",
            "no tier",
            f"file:{inputs[0]}/b.csv",
        )
    ]


def test_quarantine_keeps_identical_rejects_from_files_with_same_name(
    spark, inputs, tmp_path
):
    for day in ("mon", "tue"):
        (tmp_path / "days" / day).mkdir(parents=True)
        (tmp_path / "days" / day / "i.csv").write_text(
            f"{INVOICE_HEADER}\n1,L1,C9,1,ARAP,7\n2,L1\n"
        )
    publish_cube_report(spark, f"{tmp_path}/days/*/i.csv", inputs[1], f"{tmp_path}/out")
    rejects = read_last_run(spark, f"{tmp_path}/out.quarantine").collect()
    actual = sorted(
        (row.file_path.split("/")[-2], row.reject_reason) for row in rejects
    )
    assert actual == [
        ("mon", "no tier"),
        ("mon", "width"),
        ("tue", "no tier"),
        ("tue", "width"),
    ]


def test_integers_are_summed_exactly_and_written_in_configured_dialect(
    spark, inputs, tmp_path
):
    publish_cube_report(spark, *inputs, f"{tmp_path}/cube", value_type="bigint")
    assert "L1,Total,1,3,40,0".split(",") in read_shard_rows(tmp_path, "cube")

    lines = [INVOICE_HEADER, "19,L9,C1,1,ARAP,9007199254740993", "20,L9,C1,1,ARAP,2.5"]
    (tmp_path / "invoices" / "b.csv").write_text("\n".join(lines))
    path_args = [
        "--invoices",
        inputs[0],
        "--tiers",
        inputs[1],
        "--output",
        f"{tmp_path}/out.csv",
    ]
    main(["subtotals", *path_args, "--whole-numbers", "--output-separator", ";"])
    assert (
        "L9;Total;Total;1;9007199254740993;0"
        in (tmp_path / "out.csv").read_text().splitlines()
    )
    rejects = read_last_run(spark, f"{tmp_path}/out.csv.quarantine").select(
        "raw_line", "reject_reason"
    )
    assert collect_sorted_rows(rejects) == [(lines[2], "number")]


def test_cube_joins_tiers_before_normalizing_keys(spark, inputs, tmp_path):
    lines = [INVOICE_HEADER, "1,01,007,1,ARAP,1", "2,1,7,1,ARAP,2", "3,1,07,1,ARAP,4"]
    (tmp_path / "invoices" / "a.csv").write_text("\n".join(lines))
    (tmp_path / "tiers.csv").write_text("counter_party,tier\n007,1\n7,2")
    report = publish_cube_report(spark, *inputs, str(tmp_path / "out"))
    assert [
        row[:4] + row[5:6] for row in collect_sorted_rows(report.filter("level_id < 2"))
    ] == [
        (0, "1", "7", "1", 1.0),
        (0, "1", "7", "2", 2.0),
        (1, "1", "7", "Total", 3.0),
    ]


def test_exports_one_ordered_file_per_entity(spark, tmp_path):
    ledger = add_rows(
        tmp_path / "ledger", invoices=sample.INVOICES, tiers=[*sample.TIERS, ("C6", 1)]
    )
    export_entity_reports(spark, ledger, str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("*.csv"))
    assert [path.name[:3] for path in files] == ["L1-", "L2-", "L3-"]
    assert files[2].read_text().splitlines() == [
        ",".join(HEADER),
        "L3,C6,1,6,145,60",
        "L3,Total,1,6,145,60",
        "L3,C3,3,4,0,145",
        "L3,Total,3,4,0,145",
        "L3,Total,Total,6,145,205",
    ]


def test_written_stats_match_returned_lines(spark, tmp_path):
    ledger = add_rows(tmp_path / "ledger", invoices=sample.INVOICES, tiers=sample.TIERS)
    lines = stats_to_csv_lines(spark, ledger, str(tmp_path))
    assert read_shard_rows(tmp_path, "stats") == sorted(
        row.csv_line.split(",") for row in lines.collect()
    )


def test_conform_columns_fills_missing_and_optionally_rejects_extras(spark, tmp_path):
    ledger = add_rows(
        tmp_path, invoice_csv=[("a.csv", 1, "b,memo,a"), ("a.csv", 2, "1,2,")]
    )
    assert collect_sorted_rows(
        conform_columns(spark, ledger, ["a", "b", "c"], fill="n,a")
    ) == [("a.csv", 2, ',1,"n,a"', 1, 1)]
    assert (
        conform_columns(spark, ledger, ["a", "b", "memo"], reject_extras=True).count()
        == 1
    )
    with pytest.raises(
        SparkRuntimeException, match="a.csv has columns that aren't listed: memo"
    ):
        conform_columns(spark, ledger, ["a", "b"], reject_extras=True).count()
