"""Narrow transformations that reshape rows and columns without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit, struct, when

from ledgerfold.operators.measures import Measure


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns by a mapping from old names to new."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def mask(df: DataFrame, keep_condition: Column) -> DataFrame:
    """Set every column to null in rows where ``keep_condition`` isn't true, preserving the row count."""
    return df.select(
        *(when(keep_condition, col(name)).alias(name) for name in df.columns)
    )


def pack_key(
    df: DataFrame, keys: Sequence[str], payload: Sequence[str] | None = None
) -> DataFrame:
    """Pack ``keys`` into a ``key`` struct and ``payload`` (by default all other columns) into a ``record`` struct."""
    if payload is None:
        payload = [name for name in df.columns if name not in keys]
    return df.select(struct(*keys).alias("key"), struct(*payload).alias("record"))


def spread_key(df: DataFrame) -> DataFrame:
    """Flatten the ``key`` struct, and ``record`` if present, into top-level columns."""
    return df.select(
        *(f"{name}.*" if name in ("key", "record") else name for name in df.columns)
    )


def conform_columns(
    df: DataFrame, columns: Sequence[str], fill: str = "", reject_extras: bool = False
) -> DataFrame:
    """Conform ``df`` to a column list. Missing columns are set to ``fill``; extra ones are dropped or rejected."""
    input_columns = df.columns
    extra_columns = [name for name in input_columns if name not in columns]
    if extra_columns and reject_extras:
        raise ValueError(f"columns that aren't listed: {extra_columns}")
    return df.select(
        *(name if name in input_columns else lit(fill).alias(name) for name in columns)
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union tables with ``union_by_name``, prepending a column with each row's source table name."""
    return union_by_name(
        table.select(lit(name).alias(source_col), "*") for name, table in tables.items()
    )


def observe_metrics(
    df: DataFrame, observation: Observation | str, measures: Sequence[Measure] = ()
) -> DataFrame:
    """Observe the row count and ``measures`` without changing the rows or adding a pass.

    Metrics are reported to an ``Observation`` after the first action, or to query listeners under a given name.
    Use them for monitoring only: rows are counted again if Spark recomputes their stage after losing an executor.
    """
    return df.observe(
        observation, count("*").alias("row_count"), *(m.of_rows() for m in measures)
    )
