"""Record-level and cell-level views of the archived CSV deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    size,
    when,
)

from ledgerfold.catalog import job
from ledgerfold.functions.csv_text import encode_line
from ledgerfold.functions.numbers import parse_integer
from ledgerfold.sources.csv_records import (
    MATCHES_HEADER_WIDTH,
    RECORD_KEY,
    parse_archived_cells,
    parse_archived_records,
)
from ledgerfold.sources.tables import INVOICE_COLUMNS, read_table

CONFORMED_COLUMNS = (
    "invoice_id",
    "legal_entity",
    "counter_party",
    "tier",
    "rating",
    "status",
    "value",
)


def parse_text_records(records: DataFrame) -> DataFrame:
    """Return the ``fields`` of each parseable, non-empty CSV record and its count of cells beyond the header."""
    parseable = records.filter(
        "raw_line != '' AND header IS NOT NULL AND cells IS NOT NULL"
    )
    return parseable.selectExpr(
        *RECORD_KEY,
        "fields.*",
        "greatest(size(cells) - size(header), 0) AS surplus_cells",
    )


def parse_integer_cells(archive: DataFrame) -> DataFrame:
    """Return ``int_value`` (null unless an integer) and normalised ``cell_text`` per cell of the non-empty records."""
    cells = parse_archived_cells(archive.filter("raw_line != ''")).withColumn(
        "int_value", parse_integer(col("cell"))
    )
    cell_text = "coalesce(CAST(int_value AS STRING), cell) AS cell_text"
    return cells.selectExpr(*RECORD_KEY, "cell_no", "int_value", cell_text)


def conformed_lines(
    archive: DataFrame,
    columns: Sequence[str],
    fill: str = "",
    reject_extras: bool = False,
) -> DataFrame:
    """Encode each record that matches its header width as a ``csv_line`` of ``columns``.

    Missing columns are filled with ``fill``. Extra columns are dropped, or fail the job if
    ``reject_extras`` is set.
    """
    is_valid = expr(MATCHES_HEADER_WIDTH)
    extras = F.filter("header", lambda name: ~name.isin(*columns))
    if reject_extras:
        message = format_string(
            "%s has columns that aren't listed: %s",
            "file_name",
            array_join(extras, ", "),
        )
        is_valid = when(is_valid & (size(extras) > 0), raise_error(message)).otherwise(
            is_valid
        )
    records = parse_archived_records(archive, columns).filter(is_valid)
    return records.select(
        *RECORD_KEY,
        encode_line(
            [coalesce(col("fields")[name], lit(fill)) for name in columns]
        ).alias("csv_line"),
        size(array_except(lit(list(columns)), "header")).alias("filled_columns"),
        size(extras).alias("dropped_columns"),
    )


@job
def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every parseable invoice record as named string columns, with its number of surplus cells."""
    return parse_text_records(
        parse_archived_records(
            read_table(spark, data_dir, "invoice_csv"), INVOICE_COLUMNS
        )
    )


@job
def parse_ints_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and normalise the integer cells of the invoice files, leaving other cells unchanged."""
    return parse_integer_cells(read_table(spark, data_dir, "invoice_csv"))


@job
def conform_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CONFORMED_COLUMNS,
    fill: str = "",
    reject_extras: bool = False,
) -> DataFrame:
    """Conform invoice records of any layout to one column list, counting the filled and dropped columns."""
    return conformed_lines(
        read_table(spark, data_dir, "invoice_csv"), columns, fill, reject_extras
    )
