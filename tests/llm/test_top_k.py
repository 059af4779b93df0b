"""Tests for top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import math
import random

from pyspark.sql.functions import col, lit

from ledgerfold.llm.queries import nearest_vectors
from ledgerfold.llm.top_k import quantise, top_k_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import (
    assert_matches_sql,
    create_df,
    fixture_ledger_path,
    get_executed_plan,
)

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def test_sharded_block_search_matches_brute_force(spark, as_if_huge):
    rng = random.Random(0)
    vectors = {n: [rng.randint(-90, 90) for _ in range(6)] for n in range(-20, 300)}
    vectors |= {n: [90] * 6 for n in range(300, 450)} | {
        450: [0] * 6,
        460: [],
        470: [500],
        480: [-7] * 9,
    }
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [99] * 6),
        (490, None),
        (500, [99, None]),
    ]
    vectors_df = with_clashing_columns(
        create_df(spark, rows, VECTOR_SCHEMA)
    ).withColumn("shard", lit(1))
    result_df = top_k_inner_products(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=4, block_rows=40
    )

    expected = []
    for query_id in (n for n in vectors if n % 10 == 0):
        candidates = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[n])), n)
            for n in vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(candidates[:4], 1)
        ]
    assert sorted(map(tuple, result_df.collect())) == expected
    assert "Broadcast" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_fewer_than_k_vectors_and_empty_input(spark):
    pair_df = create_df(spark, [(0, [2]), (1, [-3])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert sorted(map(tuple, top_k_inner_products(pair_df, pair_df, 5).collect())) == [
        (0, 1, 1, -6),
        (1, 1, 0, -6),
    ]
    assert (
        top_k_inner_products(empty_df, pair_df, 5).collect()
        == top_k_inner_products(pair_df, empty_df, 5).collect()
        == []
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.999, -0.001, 0.0],),
        ([math.nan],),
        ([1.0, -math.inf],),
        ([1.0, None],),
        (None,),
    ]
    quantised_df = create_df(spark, rows, "x ARRAY<FLOAT>").select(
        quantise(col("x"), 256)
    )
    assert [row[0] for row in quantised_df.collect()] == [
        [255, -1, 0],
        None,
        None,
        None,
        None,
    ]


def test_fixture_embeddings_match_reference_sql(spark):
    data_dir = fixture_ledger_path("sf0.1")
    assert_matches_sql(nearest_vectors(spark, data_dir), nearest_vectors, data_dir)
