"""Exact profiling of every column of a table in a single scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ledgerfold.operators.rows import union_by_name
from ledgerfold.operators.skew import estimate_size_bytes
from ledgerfold.sources.scratch import materialize

TASK_BYTES_SETTING = "spark.ledgerfold.profile.bytesPerTask"
DEFAULT_TASK_BYTES = 2**23


def profile_table(
    spark: SparkSession, read_table: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run ``profile_columns`` on the stored table returned by ``read_table``, with a bounded input size per task.

    A task keeps each distinct value in memory, at many times its size on disk. The scan and the shuffle therefore
    run in a cloned session, with one task per ``spark.ledgerfold.profile.bytesPerTask`` of input files.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    n_partitions = max(
        estimate_size_bytes(read_table(spark)) // task_bytes + 1,
        spark.sparkContext.defaultParallelism,
    )
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.files.minPartitionNum", n_partitions)
    cloned_session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    cloned_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return materialize(profile_columns(read_table(cloned_session)), spark)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its counts, min, max and mode, breaking ties by smallest value.

    Values are compared in their native type and returned as strings. An empty table still yields a row per column.
    """
    # Unpivot into one slot column per data type. Each value populates only the slot for its own type.
    dtypes = dict(df.dtypes)
    slots = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }

    def to_struct(name: str) -> Column:
        values = (
            col(name) if dtype == dtypes[name] else lit(None).cast(dtype)
            for dtype in slots
        )
        return struct(
            lit(name).alias("column_name"),
            *(v.alias(slot) for v, slot in zip(values, slots.values())),
        )

    def coalesce_as_string(slot_fn) -> Column:
        return coalesce(*(slot_fn(slot).cast("string") for slot in slots.values()))

    counts = (
        df.select(inline(array(*map(to_struct, dtypes))))
        .groupBy("column_name", *slots.values())
        .count()
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(dtypes))).alias("column_name"), lit(0).alias("count")
    )
    is_not_null = expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots.values()))
    count = col("count")
    mode = F.min(when(is_not_null, struct((-count).alias("rarity"), *slots.values())))
    return (
        union_by_name([counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_not_null, 0).otherwise(count)).alias("null_count"),
            F.sum(when(col(slots["string"]) == "", count).otherwise(0)).alias(
                "empty_count"
            ),
            count_if(is_not_null).alias("distinct_count"),
            coalesce_as_string(F.min).alias("min_value"),
            coalesce_as_string(F.max).alias("max_value"),
            coalesce_as_string(mode.getField).alias("top_value"),
            coalesce(-mode["rarity"], lit(0)).alias("top_count"),
        )
    )
