"""Tests for reading and writing CSV files. All malformed input is synthetic."""

from __future__ import annotations

import gzip
import random
import re
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from ledgerfold.functions.csv_text import Dialect
from ledgerfold.sources.csv_lines import MIN_SPLITS_SETTING
from ledgerfold.sources.csv_output import (
    write_csv_file,
    write_csv_per_key,
    write_csv_shards,
)
from ledgerfold.sources.csv_records import read_records
from ledgerfold.sources.csv_types import read_csv
from ledgerfold.sources.files import Folder
from ledgerfold.sources.stored import write_batch
from ledgerfold.sources.text_output import presort_lines
from tests.support import (
    Stopped,
    read_csv_rows,
    create_df,
    normalize_rows,
    collect_sorted_rows,
    settings,
    work_done,
)

CELL_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
RECORD_PATTERN = re.compile(f"{CELL_PATTERN}(,{CELL_PATTERN})*")


def split_records_sequentially(text: str) -> list[str]:
    """Split text into records, taking the fewest lines that form a valid record or falling back to a single line."""
    lines = text.removesuffix("\n").split("\n")
    records, start = [], 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]).removesuffix("\r")
            for end in range(start + 1, len(lines) + 1)
        )
        record = next(
            filter(RECORD_PATTERN.fullmatch, candidates),
            lines[start].removesuffix("\r"),
        )
        records.append(record)
        start += record.count("\n") + 1
    return records


def list_visible_files(folder) -> list[str]:
    return sorted(
        path.name for path in folder.iterdir() if not path.name.endswith(".crc")
    )


@pytest.mark.parametrize(
    ("split_bytes", "chunk_lines"),
    [("17", 8192), ("90", 8192), ("90", 3), ("128m", 1), ("128m", 8192)],
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, split_bytes, chunk_lines
):
    monkeypatch.setattr("ledgerfold.sources.csv_lines.CHUNK_LINES", chunk_lines)
    rng = random.Random(split_bytes)
    fragments = ["a,b", "a,b", "plain " * 6, ""]
    fragments += [
        '"',
        '"a',
        'a"',
        'a,"',
        '",b',
        '","',
        '""',
        '"a","b"',
        'a"x',
        'b"\r',
        "c\r",
    ]
    expected = []
    for name in ("one.csv", "two +%ö.csv"):
        text = "\n".join(
            rng.choices(fragments, k=80 if split_bytes == "17" else 400)
        ) + rng.choice(["", "\n"])
        (tmp_path / name).write_bytes(text.encode())
        expected += [
            (name, line_no, record)
            for line_no, record in enumerate(split_records_sequentially(text), 1)
        ][1:]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records_df = read_records(spark, str(tmp_path)).select(
            "file_name", "line_no", "raw_line"
        )
        assert collect_sorted_rows(records_df) == normalize_rows(expected)


def test_record_can_span_multiple_splits(spark, tmp_path):
    note = "line\r\n" * 60
    (tmp_path / "a.csv").write_bytes(f'id,"the\nnote"\n1,"{note}"\n2,x\n'.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5"}):
        assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
            (1, note),
            (2, "x"),
        ]


def test_read_preserves_session_config_and_keeps_splits_after_config_change(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("".join(f"{number}\n" for number in range(1, 21)))
    original_conf = spark.conf.getAll
    records_df = read_records(spark, str(tmp_path))
    assert (
        spark.conf.getAll == original_conf
        and MIN_SPLITS_SETTING not in original_conf
        and records_df.sparkSession is spark
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9"}):
        assert sorted((row.line_no, row.raw_line) for row in records_df.collect()) == [
            (n, str(n)) for n in range(2, 21)
        ]


def test_read_fails_on_stale_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("xxx\n" * 10)
    records_df = read_records(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("x\n" * 20)
    with pytest.raises(SparkRuntimeException, match="changed while it was being read"):
        records_df.collect()


def test_columns_are_resolved_per_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfx,y\r\n1,2\r\n3\r\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"y,x,z,x\n4,5,6,7\n"))
    (tmp_path / "c.csv").write_bytes(b"X,y\n8,\n")
    (tmp_path / "empty.csv").touch()
    fields_df = read_records(spark, str(tmp_path), ["x", "y"]).select("fields.*")
    assert collect_sorted_rows(fields_df) == normalize_rows(
        [("1", "2"), ("3", None), ("7", "4"), (None, "")]
    )


def test_types_are_inferred_from_every_record(spark, tmp_path):
    body = "1;1;1;\n" * 500 + ' +2 ;2.5;"n;a";\n\n'
    (tmp_path / "a.csv").write_text("whole;net.amount;label;unused\n" + body)
    df = read_csv(spark, str(tmp_path), dialect=Dialect(";"))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("net.amount", "double"),
        ("label", "string"),
        ("unused", "string"),
    ]
    assert collect_sorted_rows(df.distinct()) == [
        (1, 1.0, "1", None),
        (2, 2.5, "n;a", None),
    ]


def test_header_only_file_preserves_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,1\n")
    df = read_csv(spark, str(tmp_path))
    assert (df.dtypes, df.collect()) == ([("x", "string"), ("1", "string")], [])


def test_typed_read_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n2,3\n")
    with pytest.raises(SparkRuntimeException, match="bad width in a.csv, record 3"):
        read_csv(spark, str(tmp_path), {"x": "bigint"}).collect()


def test_single_file_is_sorted_and_overwritten_on_rerun(spark, tmp_path):
    path = tmp_path / "new folder" / "out.csv"
    df = spark.range(0, 300, 1, 7).selectExpr(
        "-id AS place", "id", "IF(id = 299, NULL, '#a,b') AS note"
    )
    write_csv_file(df, str(path), ["id", "note"], order=["place"])
    assert path.read_text().splitlines() == [
        "id,note",
        "299,",
        *(f'{number},"#a,b"' for number in range(298, -1, -1)),
    ]

    write_csv_file(
        df.limit(0),
        str(path),
        ["id", "note"],
        order=["place"],
        dialect=Dialect(terminator="\r\n"),
    )
    assert path.read_bytes() == b"id,note\r\n"
    assert spark.read.text(str(path)).count() == 1
    assert list_visible_files(path.parent) == ["out.csv"]


def test_write_fails_when_target_is_a_directory(spark, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        write_csv_file(spark.range(1), str(tmp_path / "out"), ["id"], order=["id"])


def test_rerun_overwrites_shards_from_interrupted_run(spark, tmp_path):
    prefix = str(tmp_path / "part")
    (tmp_path / "notes.txt").write_text("keep")
    (tmp_path / "part-00001-of-00003.csv").write_text("id\nleft by a stopped run\n")
    write_csv_shards(spark.range(2), prefix, ["id"])
    shard_names = [f"part-0000{shard}-of-00003.csv" for shard in range(3)]
    assert list_visible_files(tmp_path) == ["_part.status", "notes.txt", *shard_names]
    shards = [read_csv_rows(path) for path in tmp_path.glob("part-*.csv")]
    assert all(rows[0] == ["id"] for rows in shards)
    assert sorted(row for rows in shards for row in rows[1:]) == [["0"], ["1"]]


def test_rerun_with_different_shard_count_leaves_no_stale_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerfold.sources.csv_output.ROWS_PER_SHARD", 10)
    for start, end, num_shards, expected_shards in [
        (0, 9, None, 4),
        (100, 215, None, 12),
        (300, 330, 2, 2),
    ]:
        write_csv_shards(
            spark.range(start, end), str(tmp_path / "part"), ["id"], num_shards
        )
        assert (
            len(list(tmp_path.glob(f"part-*-of-{expected_shards:05d}.csv")))
            == expected_shards
        )
        written_ids = [
            int(row[0])
            for path in tmp_path.glob("part-*.csv")
            for row in read_csv_rows(path)[1:]
        ]
        assert sorted(written_ids) == list(range(start, end))


def test_partially_published_report_is_marked_and_rejected(spark, tmp_path):
    original_move_in = Folder.move_in
    prefix = str(tmp_path / "part")

    def failing_move_in(folder, source, name, **options):
        if name.startswith("part-00002"):
            raise Stopped
        original_move_in(folder, source, name, **options)

    write_csv_shards(spark.range(50), prefix, ["id"])
    with mock.patch.object(Folder, "move_in", failing_move_in), pytest.raises(Stopped):
        write_csv_shards(spark.range(100), prefix, ["id"])
    for path in (str(tmp_path), f"{prefix}-*.csv"):
        with pytest.raises(OSError, match="half published"):
            read_csv(spark, path)
    write_csv_shards(spark.range(100), prefix, ["id"])
    assert (tmp_path / "_part.status").read_text() == "complete\n" and read_csv(
        spark, str(tmp_path)
    ).count() == 100


@pytest.mark.parametrize("name", ["out[2025]", "a{b}", "x*y"])
def test_files_and_tables_round_trip_with_glob_characters_in_path(
    spark, tmp_path, name
):
    for folder, df in [
        (f"{tmp_path}/xzy", spark.range(7, 9)),
        (f"{tmp_path}/{name}", spark.range(3)),
    ]:
        write_csv_file(df, f"{folder}/one/out.csv", ["id"], order=["id"])
        write_csv_shards(df, f"{folder}/shards/part", ["id"])
        stored_df = write_batch(df, f"{folder}/table")
    for result_df in (
        stored_df,
        *(read_csv(spark, f"{folder}/{path}") for path in ("one/out.csv", "shards")),
    ):
        assert collect_sorted_rows(result_df) == [(0,), (1,), (2,)]


def test_read_fails_on_input_file_that_spark_would_skip(spark, tmp_path):
    for name, text in {
        "a.csv": "x\n1\n",
        "_b.csv": "x\n2\n",
        "_SUCCESS": "{}",
        ".c.csv.Xy12": "x\n",
    }.items():
        (tmp_path / name).write_text(text)
    for path in (tmp_path, tmp_path / "*.csv", tmp_path / "_b.csv"):
        with pytest.raises(OSError, match="_b.csv"):
            read_records(spark, str(path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "a.csv"))) == [(1,)]
    (tmp_path / "_b.csv").rename(tmp_path / "b.csv")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [(1,), (2,)]


def test_case_sensitive_and_dotted_column_names_round_trip(spark, tmp_path):
    (tmp_path / "a.csv").write_text("rating,amt.eur\n1,0.0001\nn/a,-0.000025\n")
    (tmp_path / "b.csv").write_text("amt.eur,Rating\n2.5,7\n")
    assert dict(read_csv(spark, f"{tmp_path}/*.csv").dtypes)["rating"] == "string"
    column_types = {"amt.eur": "double", "rating": "bigint", "Rating": "bigint"}
    for declared_types in (None, column_types):
        df = read_csv(spark, f"{tmp_path}/*.csv", declared_types, missing=["n/a"])
        assert df.dtypes == list(column_types.items())
        write_csv_file(df, f"{tmp_path}/out.txt", df.columns, order=["amt.eur"])
        assert (
            tmp_path / "out.txt"
        ).read_text() == "amt.eur,rating,Rating\n-0.000025,,\n0.0001,1,\n2.5,,7\n"


def test_multiline_record_does_not_shuffle_other_files(spark, tmp_path):
    (tmp_path / "large.csv").write_text("x\n" + "1\n" * 5000)
    (tmp_path / "small.csv").write_text('x\n"a\nb"\n')
    with work_done(spark) as metrics:
        assert len(read_records(spark, str(tmp_path)).collect()) == 5001
    assert metrics.shuffled < 100


def test_large_file_is_written_from_presorted_blocks(
    spark, as_if_huge, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerfold.sources.text_output.BLOCK_LINES", 128)
    df = spark.range(0, 3000, 1, 4).selectExpr("id * 7 % 3000 AS place")
    assert (
        presort_lines(
            df.selectExpr("0 AS file", "place", "string(place) AS line"), "\n"
        ).count()
        < 30
    )
    write_csv_file(df, f"{tmp_path}/out.csv", ["place"], order=["place"])
    assert (tmp_path / "out.csv").read_text().split() == [
        "place",
        *map(str, range(3000)),
    ]


def test_single_file_write_is_distributed_across_tasks(spark, as_if_huge, tmp_path):
    df = spark.range(0, 3000, 1, 4).selectExpr("id * 7 % 3000 AS place")
    with work_done(spark) as metrics:
        write_csv_file(
            df,
            f"{tmp_path}/out.csv",
            ["place"],
            order=["place"],
            dialect=Dialect(terminator="\r\n"),
        )
    assert (tmp_path / "out.csv").read_bytes() == "".join(
        f"{line}\r\n" for line in ["place", *range(3000)]
    ).encode()
    assert (
        metrics.shuffled == sum(metrics.written) == 3001 and max(metrics.written) < 1000
    )
    assert list_visible_files(tmp_path) == ["out.csv"]


def test_failed_write_publishes_nothing(spark, tmp_path):
    failing_df = spark.range(0, 10, 1, 2).filter(
        when(col("id") == 9, raise_error("stop")).otherwise(True)
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        write_csv_shards(failing_df, str(tmp_path / "part"), ["id"])
    assert list_visible_files(tmp_path) == []


def test_per_key_write_leaves_no_stale_rows(spark, tmp_path):
    def write_and_read_back(keys):
        df = create_df(
            spark,
            [(key, position) for key in keys for position in (2, 1)],
            "name STRING, place INT",
        )
        write_csv_per_key(df, str(tmp_path), "name", ["name", "place"], order=["place"])
        return sorted(read_csv_rows(path) for path in tmp_path.glob("*.csv"))

    def build_expected_rows(key):
        return [["name", "place"], [key or "", "1"], [key or "", "2"]]

    keys = [None, "", "a/../b", "x" * 400, "two\nlines"]
    assert write_and_read_back(keys) == sorted(map(build_expected_rows, keys))
    assert write_and_read_back(keys[1:]) == sorted(
        [[["name", "place"]], *map(build_expected_rows, keys[1:])]
    )
