"""Distributed prefix sums over a whole table, computed from per-partition totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, spark_partition_id

from ledgerfold.llm import ragged
from ledgerfold.llm.tasks import ship_package
from ledgerfold.sources.scratch import materialize


@dataclass(frozen=True)
class PrefixSums:
    """Rows with ``offset``, the exclusive prefix sum of the sizes, and ``row_no``, the zero-based row number."""

    rows: DataFrame
    total: int
    largest: int


def prefix_sums(df: DataFrame, order_by: Sequence[str], size_col: str) -> PrefixSums:
    """Compute exclusive prefix sums of the non-null integer column ``size_col``, ordered by ``order_by``.

    This takes one shuffle and avoids moving all rows to a single partition. Rows are range-partitioned and sorted, and
    each task sums its own partition. Only per-partition totals are collected, and their running sums are added back as
    base offsets. Tied rows are ordered arbitrarily and may span partitions. Only the size column leaves the JVM.
    ``df`` must not have columns named ``offset``, ``row_no`` or ``part``.
    """
    spark = df.sparkSession
    ship_package(spark)

    partitioned = (
        df.withColumn("part", spark_partition_id())
        .repartitionByRange(*order_by, "part")
        .drop("part")
    )
    running_totals = arrow_udf(
        _local_prefix_sums, "offset BIGINT, row_no BIGINT"
    ).asNondeterministic()(size_col)
    with_totals = (
        partitioned.sortWithinPartitions(*order_by)
        .withColumn("part", running_totals)
        .select("*", "part.*")
    )
    # Range bounds are resampled on every evaluation, so materialize to keep the partition assignment stable.
    local_sums = materialize(with_totals.withColumn("part", spark_partition_id()))

    total = count = max_size = 0
    base_rows = []
    for partition_id, partition_total, partition_rows, partition_max in sorted(
        local_sums.groupBy("part")
        .agg(F.sum(size_col), F.count("*"), F.max(size_col))
        .collect()
    ):
        base_rows.append({"part": partition_id, "offset": total, "row_no": count})
        total = total + partition_total
        count = count + partition_rows
        max_size = max(max_size, partition_max)
    schema = pa.schema({"part": pa.int32(), "offset": pa.int64(), "row_no": pa.int64()})
    base_offsets = spark.createDataFrame(pa.Table.from_pylist(base_rows, schema))
    global_sums = [
        (local_sums[name] + base_offsets[name]).alias(name)
        for name in ("offset", "row_no")
    ]
    return PrefixSums(
        local_sums.join(broadcast(base_offsets), "part").select(
            *df.columns, *global_sums
        ),
        total,
        max_size,
    )


def _local_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the exclusive prefix sums and zero-based row numbers within one partition."""
    total = count = 0
    for sizes in batches:
        offsets = total + ragged.lengths_to_offsets(sizes.to_numpy())
        yield pa.StructArray.from_arrays(
            [offsets[:-1], count + np.arange(len(sizes))], ["offset", "row_no"]
        )
        total, count = offsets[-1], count + len(sizes)
