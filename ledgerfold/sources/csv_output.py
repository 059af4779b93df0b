"""Publish DataFrames as CSV files with predictable names and a header row in each.

A failed job publishes nothing. A rerun overwrites files with the same names and leaves unrelated files untouched.
Files from a previous run that receive no new rows are truncated to their header, so no stale data remains.
Column names are literal and case-sensitive, so ``rating``, ``Rating`` and ``amount.eur`` are three ordinary names.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, struct

from ledgerfold.functions.csv_text import STANDARD, Dialect, encode_line
from ledgerfold.functions.numbers import plain_decimal
from ledgerfold.functions.text import FILE_STEM_PATTERN, file_stem
from ledgerfold.operators.rows import union_by_name
from ledgerfold.session import get_shuffle_partitions
from ledgerfold.sources.files import Folder
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.text_output import presort_lines, publish_files, publish_sorted

_MIN_SHARDS = 4
# This many report rows produce a file of a few hundred megabytes.
ROWS_PER_SHARD = 4_000_000


def csv_line(
    df: DataFrame, columns: Sequence[str], dialect: Dialect = STANDARD
) -> Column:
    """Encode the given columns of each row as one CSV record, without a line terminator."""
    types = dict(df.dtypes)
    cols = {name: col("`{}`".format(name.replace("`", "``"))) for name in columns}
    cells = [
        (
            plain_decimal(cols[name])
            if types[name] == "double"
            else cols[name].cast("string")
        )
        for name in columns
    ]
    return encode_line(cells, dialect)


def with_csv_line(
    df: DataFrame, columns: Sequence[str], dialect: Dialect = STANDARD
) -> DataFrame:
    """Add a ``csv_line`` column containing the given columns encoded as one CSV record."""
    return df.withColumn("csv_line", csv_line(df, columns, dialect))


def write_csv_file(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order: Sequence[str],
    dialect: Dialect = STANDARD,
) -> None:
    """Write a single file, sorted by the ``order`` columns with nulls first.

    Rows are computed, encoded, sorted and written in parallel, but the part files are concatenated serially.
    Prefer ``write_csv_shards`` for results of many gigabytes. ``df`` is evaluated more than once.
    """
    folder, name = _resolve_output_path(df, path)
    rows = _encode_rows(df, columns, order, dialect).withColumn("file", lit(0))
    publish_sorted(
        _with_headers(rows, _generate_file_ids(df, 1), columns, dialect),
        folder,
        name,
        dialect.terminator,
    )


def write_csv_shards(
    df: DataFrame,
    prefix: str,
    columns: Sequence[str],
    num_shards: int | None = None,
    dialect: Dialect = STANDARD,
) -> None:
    """Write shards named like ``<prefix>-00000-of-000NN.csv``, with their status in ``_<prefix basename>.status``.

    By default, ``df`` is counted first to determine the number of shards. A previous run's shard count is reused if it
    is large enough.
    """
    if num_shards is not None and num_shards < 1:
        raise ValueError("at least one shard is needed")
    folder, stem = _resolve_output_path(df, prefix)
    shard_pattern = re.compile(re.escape(stem) + r"-\d{5,}-of-(\d{5,})\.csv")
    existing_shards = {
        name: int(match[1])
        for name in folder.names()
        if (match := shard_pattern.fullmatch(name))
    }
    count = num_shards or max(
        df.count() // ROWS_PER_SHARD + 1,
        max(existing_shards.values(), default=_MIN_SHARDS),
    )
    names = [f"{stem}-{index:05d}-of-{count:05d}.csv" for index in range(count)]
    names += sorted(existing_shards.keys() - names)

    # Unlike round-robin partitioning, hashing assigns a row to the same shard when its task is retried.
    shard_id = pmod(F.hash("line", spark_partition_id()), lit(count))
    rows = _encode_rows(df, columns, (), dialect).withColumn("file", shard_id)
    lines = _with_headers(
        rows, _generate_file_ids(df, len(names)), columns, dialect
    ).repartitionById(len(names), "file")
    publish_files(
        lines,
        folder,
        dialect.terminator,
        lambda index: names[int(index)],
        len(names),
        status_of=stem,
    )


def write_csv_per_key(
    df: DataFrame,
    path: str,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
    dialect: Dialect = STANDARD,
) -> None:
    """Write one sorted file per value of ``key``, named by ``file_stem``, with their status in ``_files.status``.

    ``df`` is evaluated more than once.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    rows = _encode_rows(df, columns, [key, *order], dialect).withColumn(
        "file", file_stem(col("order_0"))
    )
    files = (
        rows.select("order_0")
        .distinct()
        .select(file_stem(col("order_0")).alias("file"))
    )
    file_pattern = re.compile(rf"({FILE_STEM_PATTERN})\.csv")
    existing_stems = [
        match.groups()
        for name in folder.names()
        if (match := file_pattern.fullmatch(name))
    ]
    if existing_stems:
        files = files.union(
            spark.createDataFrame(existing_stems, "file STRING")
        ).distinct()
    files = materialize(files)
    lines = presort_lines(
        _with_headers(rows, files, columns, dialect), dialect.terminator
    )
    partitioned = lines.repartition(get_shuffle_partitions(spark), "file")
    publish_files(
        partitioned,
        folder,
        dialect.terminator,
        "{}.csv".format,
        files.count(),
        status_of="files",
    )


def _resolve_output_path(df: DataFrame, path: str) -> tuple[Folder, str]:
    parent, name = posixpath.split(str(path))
    if not name:
        raise ValueError(f"{path} must end in a file name")
    return Folder(df.sparkSession, parent or "."), name


def _generate_file_ids(df: DataFrame, num_files: int) -> DataFrame:
    return df.sparkSession.range(num_files, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS file"
    )


def _encode_rows(
    df: DataFrame, columns: Sequence[str], order: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Encode each row as ``line``, keeping the ``order`` columns as sort keys ``order_0``, ``order_1`` and so on."""
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    renamed = df.toDF(*aliases)
    alias_map = dict(zip(df.columns, aliases))
    sort_keys = [
        col(alias_map[name]).alias(f"order_{index}") for index, name in enumerate(order)
    ]
    return renamed.select(
        csv_line(renamed, [alias_map[name] for name in columns], dialect).alias("line"),
        *sort_keys,
    )


def _with_headers(
    rows: DataFrame, files: DataFrame, columns: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Union the encoded rows with one header per file, returning ``file``, ``place`` (the sort key) and ``line``."""
    headers = files.withColumn(
        "line", encode_line([lit(name) for name in columns], dialect)
    )
    lines = union_by_name(
        [
            headers.withColumn("is_data", lit(False)),
            rows.withColumn("is_data", lit(True)),
        ]
    )
    sort_key = struct("is_data", *rows.drop("file", "line").columns)
    return lines.select("file", sort_key.alias("place"), "line")
