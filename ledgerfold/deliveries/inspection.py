"""Profiling and auditing of delivered files before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from ledgerfold.catalog import job
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.ordered import RowNumber, with_window_columns
from ledgerfold.operators.rows import union_with_source
from ledgerfold.sources.csv_records import (
    MATCHES_HEADER_WIDTH,
    RECORD_KEY,
    parse_archived_headers,
    parse_archived_records,
)
from ledgerfold.sources.csv_types import narrowest_type
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import INVOICE_COLUMNS, read_table

# Each line is classified by the first matching condition.
LINE_KINDS = {
    "empty_lines": "raw_line = ''",
    "malformed_lines": "cells IS NULL",
    "short_lines": "size(cells) < array_size(header)",
    "long_lines": "size(cells) > coalesce(array_size(header), 0)",
    "good_lines": "true",
}


def infer_column_types(archive: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-empty cells for each column of each file."""
    records = parse_archived_records(archive).filter(MATCHES_HEADER_WIDTH)
    column_stats = (
        records.select("file_name", posexplode("cells").alias("index", "cell"))
        .filter("cell != ''")
        .groupBy("file_name", "index")
        .agg(narrowest_type(col("cell")).alias("kind"), count("*").alias("filled"))
    )
    columns = parse_archived_headers(archive).select(
        "file_name", posexplode("header").alias("index", "column_name")
    )
    return columns.join(column_stats, ["file_name", "index"], "left").selectExpr(
        "file_name",
        "index + 1 AS column_no",
        "column_name",
        "coalesce(kind, 'string') AS inferred_type",
        "coalesce(filled, 0) AS filled_cells",
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Return each file's ``copy_of``: the smallest name among the files with the same lines in the same order.

    It is null for that original file. Files are compared by a 128-bit fingerprint that combines each line's
    hash with its position, so file contents are never collected or shuffled.
    """
    hashed = archive.selectExpr(
        *RECORD_KEY, "xxhash64(1, raw_line) AS high", "xxhash64(2, raw_line) AS low"
    )
    numbered = with_window_columns(
        hashed, ["file_name"], ["line_no"], place=RowNumber()
    )
    fingerprint = expr(
        "array(count(*), bit_xor(xxhash64(place, high)), bit_xor(xxhash64(place, low)))"
    )
    files = materialize(
        numbered.groupBy("file_name").agg(fingerprint.alias("fingerprint"))
    )
    originals = files.groupBy("fingerprint").agg(F.min("file_name").alias("original"))
    matched = join_lookup(files, originals, ["fingerprint"])
    return matched.selectExpr("file_name", "nullif(original, file_name) AS copy_of")


def audit_files(archive: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report each file's missing ``expected_columns``, line counts by category, and ``copy_of``."""
    line_kind = coalesce(
        *(when(expr(condition), name) for name, condition in LINE_KINDS.items())
    )
    line_counts = (
        parse_archived_records(archive)
        .withColumn("kind", line_kind)
        .groupBy("file_name")
        .agg(*(count_if(col("kind") == name).alias(name) for name in LINE_KINDS))
    )
    missing_columns = array_except(
        lit(list(expected_columns)), coalesce("header", array())
    )
    return (
        find_duplicate_files(archive)
        .join(parse_archived_headers(archive), "file_name", "left")
        .join(line_counts, "file_name", "left")
        .select(
            "file_name",
            array_join(missing_columns, ",").alias("missing_columns"),
            *LINE_KINDS,
            "copy_of",
        )
        .fillna(0)
    )


@job
def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every delivered file from all records that match the header width."""
    archives = ("invoice_csv", "tier_csv")
    return union_with_source(
        {
            name: infer_column_types(read_table(spark, data_dir, name))
            for name in archives
        }
    )


@job
def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the invoice files for missing columns, invalid lines by category, and duplicate files."""
    return audit_files(read_table(spark, data_dir, "invoice_csv"), INVOICE_COLUMNS)
