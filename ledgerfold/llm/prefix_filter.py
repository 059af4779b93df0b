"""Prefix filtering to generate candidates for set similarity joins.

With shingles sorted by ascending frequency, two similar sets must share one in a short prefix of each, and its position
bounds their overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, size, xxhash64

from ledgerfold.llm import ragged
from ledgerfold.sources.scratch import materialize

_SHINGLES_PER_BATCH = 2**18
_POSTING_COLUMNS = ("node", "size", "component")
_POSTING_LIST_SCHEMA = "lot BIGINT, shingle BIGINT, holders ARRAY<STRUCT<node: BIGINT, size: BIGINT, component: BIGINT>>"
_PREFIX_SCHEMA = (
    "shingle BIGINT, node BIGINT, size BIGINT, component BIGINT, shared BIGINT"
)


def select_prefix_shingles(sets: DataFrame, n_shingles: int, percent: int) -> DataFrame:
    """Return a row for each ``shingle`` that could be the first a set shares with a similar set in another component.

    ``sets`` has the columns ``node``, ``size``, ``component`` and ``shingles``, with ``n_shingles`` shingles in total.
    The result keeps the first three columns and adds ``shared``, an upper bound on the overlap of such a pair.

    Posting lists are built in bounded batches (``lot``), so a hot shingle produces one row per batch, not one per set.
    """

    def select_prefixes(batch: pa.Table) -> pa.Table:
        by_count_desc = batch.sort_by(
            [("count", "descending"), ("shingle", "ascending")]
        )
        sorted_lists = by_count_desc["holders"].combine_chunks()
        postings = pa.Table.from_struct_array(sorted_lists.flatten())
        nodes = postings["node"].to_numpy()
        max_overlap = np.empty(len(nodes), np.int64)
        max_overlap[np.argsort(nodes, kind="stable")] = ragged.concat_ranges(
            1, np.unique(nodes, return_counts=True)[1]
        )
        rows = postings.add_column(
            0,
            "shingle",
            by_count_desc["shingle"].take(pc.list_parent_indices(sorted_lists)),
        )
        return rows.append_column("shared", [max_overlap]).filter(
            100 * max_overlap >= percent * postings["size"].to_numpy()
        )

    batched_sets = sets.withColumn(
        "lot", pmod(xxhash64("node"), lit(n_shingles // _SHINGLES_PER_BATCH + 1))
    )
    posting_lists = materialize(
        batched_sets.groupBy("lot").applyInArrow(
            _build_posting_lists, _POSTING_LIST_SCHEMA
        )
    )
    shingle_stats = posting_lists.groupBy("shingle").agg(
        F.sum(size("holders")).alias("count"),
        expr(
            "min(array_min(holders.component)) < max(array_max(holders.component)) AS joins_components"
        ),
    )
    with_counts = posting_lists.join(
        materialize(shingle_stats.filter("joins_components")), "shingle"
    )
    return with_counts.groupBy("lot").applyInArrow(select_prefixes, _PREFIX_SCHEMA)


def _build_posting_lists(lot: pa.Table) -> pa.Table:
    sets = lot["shingles"].combine_chunks()
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    unique_shingles, starts = np.unique(shingles[order], return_index=True)
    postings = (
        lot.select(_POSTING_COLUMNS)
        .take(pc.list_parent_indices(sets).take(order))
        .to_struct_array()
        .combine_chunks()
    )
    posting_lists = ragged.as_lists(postings, np.append(starts, len(order)))
    return pa.table(
        {
            "lot": pa.repeat(lot["lot"][0], len(posting_lists)),
            "shingle": unique_shingles,
            "holders": posting_lists,
        }
    )
