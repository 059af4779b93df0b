"""Tests for global prefix sums (running totals)."""

from __future__ import annotations

from itertools import accumulate

from ledgerfold.llm.prefix_sums import prefix_sums
from tests.support import settings


def test_prefix_sums_accumulate_across_batches_and_partitions(spark, as_if_huge):
    sizes = [n % 7 for n in range(200)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        sums = prefix_sums(
            spark.range(199, -1, -1).selectExpr("id", "id % 7 AS size"), ["id"], "size"
        )
    assert sorted(sums.rows.collect()) == list(
        zip(range(200), sizes, accumulate(sizes, initial=0), range(200))
    )
    assert (sums.total, sums.largest) == (sum(sizes), 6)
