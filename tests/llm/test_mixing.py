"""Tests for token budget allocation and document sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from ledgerfold.llm.mixing import (
    ANY,
    Recipe,
    allocate_budgets,
    draw_mixture,
    mix_sources,
)
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df

LEAF_SCHEMA = "domain STRING, lang STRING, source STRING, supply BIGINT"
DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
ROWS = [
    *((n, generate_text(5 + n % 23, n), "en", "hot") for n in range(200)),
    *((n, generate_text(10, n), "de", "scarce") for n in range(200, 204)),
    *((n, generate_text(30, n), None, None) for n in range(204, 230)),
    (230, None, "en", "hot"),
    (231, " ", "fr", "blank"),
]


def collect_budgets(spark, leaves, recipe):
    return {
        row[:3]: row.budget
        for row in allocate_budgets(
            create_df(spark, leaves, LEAF_SCHEMA), recipe
        ).collect()
    }


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    leaves = [
        ("web", "en", "a", 10),
        ("web", "en", "b", 900),
        ("web", "de", "c", 900),
        ("books", "en", "d", 900),
    ]
    assert list(
        map(
            collect_budgets(spark, leaves, Recipe(tokens=400, max_epochs=1)).get,
            [leaf[:3] for leaf in leaves],
        )
    ) == [10, 90, 100, 200]
    leaves[1] = ("web", "en", "b", 30)
    assert list(
        map(
            collect_budgets(spark, leaves, Recipe(tokens=400, max_epochs=1)).get,
            [leaf[:3] for leaf in leaves],
        )
    ) == [10, 30, 160, 200]


@pytest.mark.parametrize("tokens", [3001, 20_000, 10**9])
def test_budgets_match_iterative_redistribution(spark, tokens):
    rng = random.Random(tokens)
    supply = {
        (domain, lang, source): rng.choice([3, 40, 2000])
        for domain in "abc"
        for lang in ("en", "de", None)
        for source in "xyz"
    }
    weights = {
        ("a",): 5,
        ("b",): 0.3,
        (ANY, "en"): 3,
        ("c", "en"): 0,
        (ANY, None): 0.1,
        (ANY, ANY, "x"): 2,
    }

    def get_weight(path):
        return weights.get(path, weights.get((*[ANY] * (len(path) - 1), path[-1]), 1))

    def get_capacity(path):
        return sum(
            int(1.5 * n)
            for leaf, n in supply.items()
            if leaf[: len(path)] == path and leaf[:2] != ("c", "en")
        )

    def allocate_subtree(path, budget):
        if len(path) == 3:
            return {path: budget}
        pending, allocations = {
            leaf[: len(path) + 1] for leaf in supply if leaf[: len(path)] == path
        }, {}
        while pending:
            rate = (budget - sum(allocations.values())) / sum(map(get_weight, pending))
            capped = {
                child
                for child in pending
                if get_capacity(child) <= rate * get_weight(child)
            }
            allocations |= {
                child: min(get_capacity(child), rate * get_weight(child))
                for child in capped or pending
            }
            pending -= allocations.keys()
        return {
            leaf: leaf_budget
            for child in allocations
            for leaf, leaf_budget in allocate_subtree(child, allocations[child]).items()
        }

    actual = collect_budgets(
        spark,
        [(*leaf, n) for leaf, n in supply.items()],
        Recipe(weights, tokens=tokens, max_epochs=1.5),
    )
    assert actual == pytest.approx(allocate_subtree((), tokens), abs=3)
    assert sum(actual.values()) == min(tokens, get_capacity(()))


def test_each_leaf_samples_shortest_prefix_that_meets_budget(spark, as_if_huge):
    docs = documents(spark, ROWS, DOCUMENT_SCHEMA)
    doc_epochs = docs.filter("doc_id < 230").select(
        "*", explode(lit([0, 1, 2])).alias("epoch")
    )
    candidates = defaultdict(list)
    sampled = defaultdict(list)
    for row in doc_epochs.orderBy(
        "epoch", xxhash64(lit(7), "epoch", "doc_id")
    ).collect():
        candidates[row.source].append((row.doc_id, row.epoch, len(row.text.split())))
    for row in (
        draw_mixture(docs, Recipe(tokens=2500, max_epochs=3, seed=7))
        .orderBy("token_offset")
        .collect()
    ):
        sampled[row.source].append(row)

    assert {source: rows[0].leaf_budget for source, rows in sampled.items()} == {
        "scarce": 120,
        "hot": 1190,
        None: 1190,
    }
    for source, rows in sampled.items():
        assert [(row.doc_id, row.epoch, row.n_tokens) for row in rows] == candidates[
            source
        ][: len(rows)]
        assert rows[-1].token_offset == sum(row.n_tokens for row in rows[:-1])
        assert (
            rows[-1].token_offset
            < rows[0].leaf_budget
            <= rows[-1].token_offset + rows[-1].n_tokens
        )
    mixed = mix_sources(docs, Recipe(tokens=2500, max_epochs=3, seed=7)).collect()
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for rows in sampled.values() for row in rows
    )


def test_mixed_rows_are_unchanged_and_repeated_per_epoch(spark):
    rows = [
        (1, generate_text(30_000, 0), "en", "a"),
        (2, "b", "en", "b"),
        (2, "b", "en", "b"),
        (None, "c", "en", "b"),
    ]
    docs = with_clashing_columns(documents(spark, rows, DOCUMENT_SCHEMA))
    mixed = mix_sources(docs, Recipe(tokens=100, domains={"books": ["a"]}))
    assert mixed.columns == docs.columns and preserves_clashing_columns(mixed.collect())
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 1, 2: 2}


def test_empty_table_and_invalid_recipes(spark):
    assert mix_sources(documents(spark, [], DOCUMENT_SCHEMA), Recipe()).collect() == []
    for invalid_kwargs in (
        {"weights": {("web",): -1}},
        {"weights": {"web": 1}},
        {"max_epochs": float("inf")},
    ):
        with pytest.raises(ValueError):
            Recipe(**invalid_kwargs)
