"""Partition rows into contiguous shards of roughly equal byte size using global prefix sums."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from ledgerfold.llm.prefix_sums import prefix_sums
from ledgerfold.sources.files import Folder

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` (0-based) and ``slot`` (0-based position within the shard) to every row.

    Rows are sorted by ``order``, nulls first, and their cumulative size is split into ``n_shards`` equal ranges. Each
    row is assigned to the shard containing its midpoint, so a shard deviates from the target size by at most the
    largest row's size. Some shards may be empty if rows are few or very large. Duplicate rows each get a slot, and
    ties are broken by content hash.

    ``size`` defaults to ``record_size``; null or negative sizes count as 0. If ``group`` is given, rows are sorted by
    it first, in ascending order, and shard boundaries are adjusted to avoid splitting any group no larger than the
    largest row. Larger groups may be split, so shards stay balanced regardless of group skew.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    size = greatest((record_size() if size is None else size).cast("bigint"), lit(0))
    sort_keys = {
        f"key_{i}": col(key) if isinstance(key, str) else key
        for i, key in enumerate(order)
    }
    if group is not None:
        sort_keys = {"group": group, **sort_keys}
    packed_df = df.select(
        struct("*").alias("row"),
        size.alias("size"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    hashable_cols = [
        col("row")[name]
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    sums = prefix_sums(
        packed_df.withColumn("content", xxhash64("size", *hashable_cols)),
        [*sort_keys, "content"],
        "size",
    )

    shard_sql = f"(2 * CAST(offset AS DECIMAL(19)) + size) * {n_shards} DIV {2 * max(sums.total, 1)}"
    midpoint_shard = expr(f"CAST(least({shard_sql}, {n_shards - 1}) AS INT)")
    sharded_df = sums.rows.withColumn("shard", midpoint_shard)
    if group is not None:
        sharded_df = _colocate_split_groups(sharded_df, midpoint_shard, sums.largest)

    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("row_no").alias("first_row")
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("size", "shard", "slot")
    ]
    slot = expr("row_no - first_row AS slot")
    return sharded_df.join(broadcast(shard_starts_df), "shard").select(
        *passthrough_cols, "size", "shard", slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned into ``shard=<n>`` directories.

    Large shards are written by multiple tasks. Reading a shard's files in part-number order yields its rows in
    ascending ``slot`` order. Empty shards have no directory. The write is atomic, and raises ``FileExistsError`` if
    ``path`` already exists.
    """
    parent, name = posixpath.split(str(path).rstrip("/"))
    folder = Folder(sharded_df.sparkSession, parent or ".")
    if name in folder.names():
        raise FileExistsError(f"{path} already exists")
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with folder.staging() as staging:
        sorted_df.write.partitionBy("shard").parquet(f"{staging.path}/shards")
        folder.move_in(f"{staging.path}/shards", name)


def _colocate_split_groups(
    sharded_df: DataFrame, midpoint_shard: Column, max_size: int
) -> DataFrame:
    """Reassign each small group that crosses a shard boundary to a single shard. There is at most one per boundary."""
    group_stats_df = sharded_df.groupBy("group").agg(
        F.min("offset").alias("offset"),
        F.sum("size").alias("size"),
        expr("min(shard) < max(shard) AS is_cut"),
    )
    reassignments_df = group_stats_df.filter(
        col("is_cut") & (col("size") <= max_size)
    ).select(col("group").alias("moved"), midpoint_shard.alias("target"))
    joined_df = sharded_df.join(
        broadcast(reassignments_df),
        expr("group <=> moved AND target IS NOT NULL"),
        "left",
    )
    return joined_df.withColumn("shard", coalesce("target", "shard"))
