"""Exact top-k inner product search. Neither the queries nor the vectors need to fit in memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, transform, when

from ledgerfold.llm.corpus import deduplicate_by_id
from ledgerfold.llm.impact_index import ImpactIndex
from ledgerfold.llm.tasks import ship_package

_QUERY_BATCH_SIZE = 256


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per element, or null if the vector is null or has a null or non-finite element."""
    is_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_products(
    vectors_df: DataFrame, queries_df: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top-scoring vectors per query.

    Both inputs must have a ``vec_id`` and an integer array column ``vector``. Ties are broken by the smaller id, and a
    query never matches the vector with its own id. Rows with a null id, vector or element are dropped, and rows are
    deduplicated by id. Shorter vectors are zero-padded. A score that overflows 64 bits raises an error.

    Vectors are hash-partitioned into shards and queries into blocks, each of about ``block_rows`` rows. A task indexes
    one shard, searches it for one block and emits ``k`` rows per query, so nothing is broadcast and task size is
    independent of the input size.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be at least 1")
    spark = vectors_df.sparkSession
    ship_package(spark)
    vectors_df, queries_df = (
        deduplicate_by_id(df.select("vec_id", "vector"), "vec_id", "vector")
        for df in (vectors_df, queries_df)
    )
    n_shards, n_blocks = (
        df.count() // block_rows + 1 for df in (vectors_df, queries_df)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = []
        if len(shard) and len(block):
            n_dims = max(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (shard, block)
            )
            index = ImpactIndex(*_as_matrix(shard, n_dims))
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                matches += index.search(
                    *_as_matrix(block.slice(start, _QUERY_BATCH_SIZE), n_dims), k
                )
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 3).T),
            ["query_id", "vec_id", "score"],
        )

    grouped_vectors = _replicate_to_tiles(
        vectors_df, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    grouped_queries = _replicate_to_tiles(
        queries_df, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    shard_top_k_df = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _replicate_to_tiles(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each valid row into a bucket, and replicate it once per bucket on the other side of the cogroup."""
    valid_df = df.filter(forall("vector", lambda x: x.isNotNull()))
    return valid_df.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "CAST(vector AS ARRAY<BIGINT>) AS vector",
        f"pmod(xxhash64(vec_id), {n_buckets}) AS {bucket_col}",
        f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
    )


def _as_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((len(table), n_dims), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return table["vec_id"].to_numpy(), matrix
