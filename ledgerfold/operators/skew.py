"""Data skew detection: finding hot keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from ledgerfold.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.ledgerfold.hotKey.minRows"
DEFAULT_HOT_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 100
# Salt buckets are hash-partitioned, so keep them small enough for several to share a task.
_SALT_BUCKETS_PER_TASK = 4
# A table smaller than this many bytes times the hot key row threshold isn't worth sampling.
_MIN_BYTES_PER_ROW = 4


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt bucket count (1 unless it is hot), or None if no key is hot.

    A key is hot if its row count exceeds both that of an average shuffle partition and the session's
    ``spark.ledgerfold.hotKey.minRows``, so there are fewer hot keys than partitions, however large ``df`` is.
    Counts are estimated from a sample of the key columns. They affect only partitioning, never query results.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    if estimate_size_bytes(df) < min_rows * _MIN_BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))

    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(expr(key_hash).alias("key_hash"))
        .count()
    )
    avg_partition_rows = sample_counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(spark)
    tasks_needed = col("count") / greatest(avg_partition_rows, lit(min_rows * fraction))
    hot_keys = (
        sample_counts.select("key_hash", tasks_needed.alias("tasks"))
        .filter("tasks > 1")
        .collect()
    )
    if not hot_keys:
        return None

    # Round bucket counts up to powers of two to keep the expression to a few set lookups.
    hashes_by_bucket_count = defaultdict(list)
    for key in hot_keys:
        hashes_by_bucket_count[
            2 ** math.ceil(math.log2(key.tasks * _SALT_BUCKETS_PER_TASK))
        ].append(f"{key.key_hash}L")
    branches = " ".join(
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n_buckets}"
        for n_buckets, hashes in hashes_by_bucket_count.items()
    )
    return expr(f"CASE {branches} ELSE 1 END")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer puts ``df`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, usually an overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
