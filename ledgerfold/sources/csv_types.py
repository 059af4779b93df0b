"""Apply a schema to CSV records, either declared or inferred from a full scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)

from ledgerfold.functions.csv_text import STANDARD, Dialect
from ledgerfold.functions.numbers import parse_integer, parse_number
from ledgerfold.functions.text import empty_as_null
from ledgerfold.operators.measures import Measure, summarize
from ledgerfold.sources.csv_records import (
    RECORD_KEY,
    header_index,
    layout_reject_reason,
    path_column,
    read_records,
)
from ledgerfold.sources.scratch import materialize

QUARANTINE_COLUMNS = (*RECORD_KEY, "raw_line", "reject_reason")

# Ordered from narrowest to widest type. Each parser returns null for an empty or unparseable cell.
PARSERS = {"bigint": parse_integer, "double": parse_number, "string": empty_as_null}


def parse_typed_fields(types: Mapping[str, str]) -> list[Column]:
    """Parse the ``fields`` struct into typed columns, given a mapping of column name to type."""
    return [
        PARSERS[dtype](col("fields")[name]).alias(name) for name, dtype in types.items()
    ]


def parse_typed_records(
    records: DataFrame, types: Mapping[str, str], reject_reason: Column
) -> DataFrame:
    """Return each record's source location, raw text, typed fields and ``reject_reason`` (null if valid)."""
    source_cols = [*RECORD_KEY, *path_column(records)]
    return records.select(
        *source_cols,
        "raw_line",
        reject_reason.alias("reject_reason"),
        *parse_typed_fields(types),
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return records.filter("reject_reason IS NULL")


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the rejected records in the quarantine schema: source location, raw text and reject reason."""
    return records.filter("reject_reason IS NOT NULL").select(
        *QUARANTINE_COLUMNS, *path_column(records)
    )


def summarize_accepted(
    records: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> tuple[DataFrame, DataFrame]:
    """Return the aggregated accepted records and the rejected records, scanning the files once.

    Each rejected record forms its own group in the aggregation, so individual accepted records are never materialized.
    """
    reject_key = when(
        isnotnull("reject_reason"), struct(*QUARANTINE_COLUMNS, *path_column(records))
    )
    groups = materialize(
        summarize(
            records.withColumn("_reject", reject_key), [*keys, "_reject"], measures
        )
    )
    return groups.filter("_reject IS NULL").drop("_reject"), groups.filter(
        "_reject IS NOT NULL"
    ).select("_reject.*")


def narrowest_type(cell: Column) -> Column:
    """Aggregate cells to the narrowest type that fits all non-empty values, or null if there are none."""
    type_rank = coalesce(
        *(
            when(parse(cell).isNotNull(), rank)
            for rank, parse in enumerate(PARSERS.values())
        )
    )
    return get(lit(list(PARSERS)), F.max(type_rank))


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    dialect: Dialect = STANDARD,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files into one typed DataFrame, resolving columns by name from each file's header.

    If ``types`` is omitted, an extra pass infers the schema: the columns of all headers, each with its narrowest type.
    Empty lines are skipped and short records are padded with nulls. A record with invalid quoting or too many cells
    fails the job; use ``read_records`` to quarantine such records instead.

    Column names are case-sensitive, so ``rating`` and ``Rating`` are distinct. Cells are read as null if they are
    empty or equal one of the ``missing`` markers, such as ``n/a``.
    """
    reject_reason = layout_reject_reason(allow_short=True)
    error = raise_error(
        format_string("bad %s in %s, record %d", reject_reason, "file_name", "line_no")
    )
    is_valid = (
        when(col("raw_line") == "", False)
        .when(reject_reason.isNull(), True)
        .otherwise(error)
    )
    records = read_records(
        spark, path, list(types or ()), dialect, first_line=1
    ).filter(is_valid)

    def missing_as_null(cell: Column) -> Column:
        return when(~cell.isin(*missing), cell) if missing else cell

    if types is None:
        types = _infer_types(records, missing_as_null)
        cells = [get("cells", header_index(name)) for name in types]
    else:
        # Spark resolves field names case-insensitively, so access fields by position.
        aliases = [f"cell_{index}" for index in range(len(types))]
        renamed = col("fields").cast(
            "struct<{}>".format(", ".join(f"{alias}: string" for alias in aliases))
        )
        cells = [renamed[alias] for alias in aliases]
    columns = [
        PARSERS[dtype](missing_as_null(cell)).alias(name)
        for (name, dtype), cell in zip(types.items(), cells)
    ]
    return records.filter("line_no > 1").select(*columns)


def _infer_types(
    records: DataFrame, normalize: Callable[[Column], Column]
) -> dict[str, str]:
    cells = records.selectExpr(
        "IF(line_no > 1, cells, NULL) AS cells", "posexplode(header) AS (place, name)"
    )
    column_types = cells.groupBy("name").agg(
        F.min("place").alias("place"),
        narrowest_type(normalize(get("cells", "place"))).alias("kind"),
    )
    ordered_columns = sorted(
        column_types.collect(), key=lambda column: (column.place, column.name)
    )
    return {column.name: column.kind or "string" for column in ordered_columns}
