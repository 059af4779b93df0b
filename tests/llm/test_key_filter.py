"""Tests for the key filter, which prunes rows with no matching join key before a shuffle."""

from __future__ import annotations

import pytest

from ledgerfold.llm.key_filter import (
    WORDS_SETTING,
    mostly_in,
    possibly_in,
    surely_not_in,
)
from tests.support import get_executed_plan, collect_sorted_rows, settings


def test_filter_size_scales_with_key_count(spark):
    keys = spark.range(4_000_000)
    unmatched = spark.range(-100_000, 0)
    assert possibly_in(unmatched, keys, ["id"]).count() < 1000


@pytest.mark.parametrize("words", [1, 17, 2**22])
def test_filter_splits_rows_without_false_negatives_at_any_size(spark, words):
    df = spark.range(-300, 300).selectExpr(
        "nullif(id, 1) AS id", "'own' AS page", "'own' AS slot", "'own' AS words"
    )
    keys = spark.range(-300, 300, 3)
    with settings(spark, {WORDS_SETTING: str(words)}):
        candidates = possibly_in(df, keys, ["id"])
        rejected = surely_not_in(df, keys, ["id"])
    assert {row.id for row in candidates.collect()} >= set(range(-300, 300, 3))
    assert collect_sorted_rows(candidates.union(rejected)) == collect_sorted_rows(df)


def test_filter_is_skipped_when_it_would_saturate(spark):
    with settings(spark, {WORDS_SETTING: "2"}):
        candidates = possibly_in(spark.range(600), spark.range(0, 600, 3), ["id"])
    assert "Exchange" not in get_executed_plan(candidates) and candidates.count() == 600


@pytest.mark.parametrize("words", [1, 8])
def test_overloaded_filter_is_followed_by_exact_join(spark, as_if_huge, words):
    df = spark.range(600).selectExpr("nullif(id, 1) AS id", "'own' AS words")
    with settings(spark, {WORDS_SETTING: str(words)}):
        matched = mostly_in(df, spark.range(0, 600, 3), ["id"])
    assert sorted(map(tuple, matched.collect())) == [
        (key, "own") for key in range(0, 600, 3)
    ]
