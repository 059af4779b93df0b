"""Tests for the column expression helpers."""

from __future__ import annotations

import csv
import io
import itertools
import re

import pytest
from pyspark.sql.functions import col, lit

from ledgerfold.functions.arrays import first_element
from ledgerfold.functions.csv_text import STANDARD, Dialect, encode_line, split_cells
from ledgerfold.functions.numbers import (
    normalise_integer,
    parse_integer,
    parse_number,
    plain_decimal,
)
from ledgerfold.functions.text import FILE_STEM_PATTERN, file_stem, fold
from tests.support import create_df


def apply(spark, column_fn, values, data_type="STRING"):
    df = create_df(spark, enumerate(values), f"place INT, item {data_type}").select(
        "place", column_fn(col("item"))
    )
    return [result for _, result in sorted(df.collect())]


def assert_maps(spark, column_fn, cases, data_type="STRING"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_integer_parsing_and_normalization(spark):
    valid_cases = {
        "12": 12,
        " 12 ": 12,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "10.5",
        "10.0",
        "1e3",
        "0x1F",
        "1_000",
        "",
        " ",
        "\t1",
        "1\n",
        "١",
        "1L",
        "- 1",
        str(2**63),
        None,
    ]
    assert_maps(spark, parse_integer, valid_cases | dict.fromkeys(invalid_inputs))
    assert_maps(
        spark,
        normalise_integer,
        {"007": "7", " +7": "7", "7.0": "7.0", "": "", None: None},
    )


def test_number_parsing(spark):
    valid_cases = {
        "3.0": 3.0,
        " .5 ": 0.5,
        "5.": 5.0,
        "4e1": 40.0,
        "-1E-2": -0.01,
        "9" * 20: 1e20,
        "1e-999": 0.0,
    }
    invalid_inputs = ["1e999", "NaN", "inf", "1d", "5,000", ".", "e1", "1e", "", None]
    assert_maps(spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_plain_decimal_formats_large_amounts(spark):
    cases = {
        40.0: "40.0",
        1e7: "10000000.0",
        -123456789012.25: "-123456789012.25",
        1e30: "1.0E30",
        None: None,
    }
    assert_maps(spark, plain_decimal, cases, "DOUBLE")


def test_fold_only_trims_spaces_and_uppercases_ascii(spark):
    assert_maps(spark, fold, {"  ab c ": "AB C", "\tö ß\n": "\tö ß\n"})


def test_file_stems_are_safe_and_distinct(spark):
    stems = apply(
        spark,
        file_stem,
        [None, "", " ", "a", "A", "../a", "_a", "控股", "x" * 500, "x" * 501],
    )
    assert len({stem.lower() for stem in stems}) == len(stems)
    assert all(
        re.fullmatch(FILE_STEM_PATTERN, stem) and len(stem) < 100 and stem[0] != "_"
        for stem in stems
    )


def test_first_element(spark):
    arrays = [None, [], [None, 1], [3, 1]]
    assert apply(
        spark, lambda array: first_element(array, 0), arrays, "ARRAY<INT>"
    ) == [0, 0, None, 3]


def test_split_cells_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\n', repeat=length)
    ]
    cell_pattern = r'("([^"]|"")*"|[^",\n]*)'

    def parse_line(line):
        if re.fullmatch(f"{cell_pattern}(,{cell_pattern})*", line):
            return next(csv.reader(io.StringIO(line)), [""])
        return None

    assert apply(spark, split_cells, lines) == [parse_line(line) for line in lines]


def test_split_cells_handles_long_and_wide_records(spark):
    long_cell = 'a"\n' * 50_000
    wide_record = ["b"] * 50_000
    lines = [
        '"' + long_cell.replace('"', '""') + '"',
        ",".join(f'"{cell}"' for cell in wide_record),
    ]
    assert apply(spark, split_cells, lines) == [[long_cell], wide_record]


def test_encode_line_uses_minimal_quoting(spark):
    cells = [
        lit(cell).cast("string")
        for cell in ["#a", "a,b", 'q"r', " p ", "\\", "\r", "", None]
    ]
    assert (
        spark.range(1).select(encode_line(cells)).first()[0]
        == '#a,"a,b","q""r", p ,\\,"\r",,'
    )


@pytest.mark.parametrize(
    "dialect",
    [
        STANDARD,
        Dialect(";", quote_all=True),
        Dialect("\t", "'"),
        Dialect("|", "^"),
        Dialect(escape="\\"),
    ],
)
def test_encode_and_split_round_trip(spark, dialect):
    cell_values = ["", "a", '"', '\\"\\', "\\", "'^", ",;|\t", "\r\n", "é😀"]
    records = [list(cells) for cells in itertools.product(cell_values, repeat=2)]

    def round_trip(cells):
        return split_cells(encode_line([cells[0], cells[1]], dialect), dialect)

    assert apply(spark, round_trip, records, "ARRAY<STRING>") == records


@pytest.mark.parametrize(
    "options",
    [{"separator": "||"}, {"separator": '"'}, {"escape": '"'}, {"terminator": ""}],
)
def test_dialect_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Dialect(**options)
