"""Parse CSV records against their own file's header, so that files with different schemas can be read together.

Records come from files, or from an archive table of ``file_name``, ``line_no`` and ``raw_line``. In both cases
line 1 is the header, and each subsequent record produces a row with those three columns plus:

- ``header``: the header's cells, or null if it is missing or has invalid quoting;
- ``cells``: the record's cells, or null if it has invalid quoting;
- ``fields``: a struct of the requested columns as strings. A field is null if it is missing from the header or the
  record is too short. For duplicate column names, the last occurrence is used;
- ``file_path``, for records read from files, since files in different directories may share a name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    reverse,
    size,
    struct,
)

from ledgerfold.functions.csv_text import STANDARD, Dialect, split_cells
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.skew import fits_broadcast
from ledgerfold.sources.csv_lines import (
    SPLIT_KEYS,
    assemble_records,
    describe_splits,
    line_no,
    scan_lines,
)
from ledgerfold.sources.scratch import materialize

RECORD_KEY = ("file_name", "line_no")
MATCHES_HEADER_WIDTH = "array_size(cells) = array_size(header)"


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    dialect: Dialect = STANDARD,
    first_line: int = 2,
) -> DataFrame:
    """Read records from CSV files with headers. ``path`` may be a file, a directory or a glob pattern.

    Pass ``first_line=1`` to also return each header as a record.
    """
    return parse_records(scan_lines(spark, path, dialect), columns, dialect, first_line)


def parse_records(
    lines: DataFrame,
    columns: Sequence[str] = (),
    dialect: Dialect = STANDARD,
    first_line: int = 2,
) -> DataFrame:
    """Parse records from the output of ``scan_lines``, or from an equivalent micro-batch."""
    records = assemble_records(lines, dialect)
    splits = materialize(_with_header(describe_splits(records), columns, dialect))
    numbered = records.join(splits, SPLIT_KEYS, "left").withColumn("line_no", line_no())
    return _with_cells(numbered.filter(col("line_no") >= first_line), columns, dialect)


def parse_archived_records(
    archive: DataFrame, columns: Sequence[str] = (), dialect: Dialect = STANDARD
) -> DataFrame:
    """Parse records from an archive table."""
    headers = _with_header(_header_lines(archive), columns, dialect)
    # The optimizer estimates a filtered table at its unfiltered size, and would otherwise shuffle every record.
    if not fits_broadcast(headers):
        headers = materialize(headers)
    return _with_cells(
        join_lookup(archive.filter("line_no > 1"), headers, ["file_name"]),
        columns,
        dialect,
    )


def parse_archived_headers(
    archive: DataFrame, dialect: Dialect = STANDARD
) -> DataFrame:
    """Return ``file_name`` and ``header`` for each archived file that has a line 1."""
    return _with_header(_header_lines(archive), (), dialect).select(
        "file_name", "header"
    )


def parse_archived_cells(archive: DataFrame, dialect: Dialect = STANDARD) -> DataFrame:
    """Explode well-formed records into ``cell_no`` (1-based) and ``cell``, regardless of their header."""
    cells = posexplode(split_cells(col("raw_line"), dialect)).alias("index", "cell")
    exploded = archive.filter("line_no > 1").select(*RECORD_KEY, cells)
    return exploded.selectExpr(*RECORD_KEY, "index + 1 AS cell_no", "cell")


def path_column(records: DataFrame) -> list[str]:
    """Return ``["file_path"]`` if that column is present, or an empty list otherwise."""
    return [name for name in records.columns if name == "file_path"]


def header_index(name: str) -> Column:
    """Return the 0-based index of the last occurrence of ``name`` in ``header``, or null if it is absent."""
    return size("header") - nullif(
        array_position(reverse("header"), name), lit(0)
    ).cast("int")


def layout_reject_reason(allow_short: bool = False) -> Column:
    """Return why a record fails layout validation (``header``, ``quoting`` or ``width``), or null if it is valid."""
    mismatch_op = ">" if allow_short else "!="
    return expr(f"""CASE WHEN header IS NULL THEN 'header'
                 WHEN cells IS NULL THEN 'quoting'
                 WHEN size(cells) {mismatch_op} size(header) THEN 'width' END""")


def _header_lines(archive: DataFrame) -> DataFrame:
    return archive.filter("line_no = 1").selectExpr(
        "file_name", "raw_line AS header_line"
    )


def _with_header(df: DataFrame, columns: Sequence[str], dialect: Dialect) -> DataFrame:
    parsed = df.withColumn("header", split_cells(col("header_line"), dialect)).drop(
        "header_line"
    )
    return parsed.withColumn(
        "indexes", array(*map(header_index, columns)).cast("array<int>")
    )


def _with_cells(
    records: DataFrame, columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    # Exploding a single-element array prevents each downstream filter from re-evaluating the split.
    parsed = records.withColumn(
        "cells", explode(array(split_cells(col("raw_line"), dialect)))
    )
    fields = [
        expr(f"get(cells, indexes[{index}])").alias(name)
        for index, name in enumerate(columns)
    ]
    parsed_cols = ["header", "cells", struct(*fields).alias("fields")]
    return parsed.select(*RECORD_KEY, "raw_line", *parsed_cols, *path_column(records))
