"""Operators for cogrouping multiple DataFrames by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, coalesce, expr, lit

from ledgerfold.functions.arrays import collect_sorted
from ledgerfold.operators.joins import join_outer
from ledgerfold.operators.ordered import RowNumber, with_window_columns
from ledgerfold.operators.rows import union_by_name

PAGE_NO = "page_no"
PAGE_SIZE = 1000


def collect_pages(
    df: DataFrame, keys: Sequence[str], value_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Collect each key's values in ascending order into arrays of at most ``page_size``, numbered by ``page_no``.

    Pagination bounds the row size regardless of how many values a key has.
    """
    numbered = with_window_columns(
        df.select(*keys, value_col),
        keys,
        [asc_nulls_last(value_col)],
        _place=RowNumber(),
    )
    page_no = expr(f"(_place - 1) DIV {page_size} + 1").alias(PAGE_NO)
    return numbered.groupBy(*keys, page_no).agg(
        collect_sorted(value_col).alias(value_col)
    )


def cogroup(
    inputs: Mapping[str, DataFrame], keys: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each input's values and full outer join the results on the keys and page number.

    Each input must contain the keys and one value column, and produces an array column named after the input.
    The array is empty, never null, on pages where that input has no values.
    """
    pages = [
        collect_pages(_rename_value_column(df, keys, name), keys, name, page_size)
        for name, df in inputs.items()
    ]
    return join_outer(pages, [*keys, PAGE_NO]).withColumns(
        {name: coalesce(name, array()) for name in inputs}
    )


def cogroup_by_key(
    inputs: Mapping[str, DataFrame], keys: Sequence[str], default: object = None
) -> DataFrame:
    """Return one row per key found in any input, using a single shuffle regardless of the number of inputs.

    Each input must have one row per key and one value column, and produces a column named after the input.
    Missing values are filled with ``default``.
    """
    unioned = union_by_name(
        _rename_value_column(df, keys, name) for name, df in inputs.items()
    )
    return unioned.groupBy(*keys).agg(
        *(coalesce(F.max(name), lit(default)).alias(name) for name in inputs)
    )


def _rename_value_column(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    if len(value_cols) != 1:
        raise ValueError(
            f"input {name!r} must have exactly one column besides the keys, not {value_cols}"
        )
    return df.withColumnRenamed(value_cols[0], name)
