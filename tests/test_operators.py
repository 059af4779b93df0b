"""Compare generic operators with plain Python on skewed inputs where one key holds a third of the rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from ledgerfold.operators.cogroup import cogroup_by_key, cogroup
from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.near_match import within_one_edit
from ledgerfold.operators.ordered import (
    Lead,
    PreviousNonNull,
    RowNumber,
    RunningSum,
    with_window_columns,
)
from ledgerfold.operators.quantiles import exact_quantiles, with_quantiles
from ledgerfold.operators.rows import conform_columns, pack_key, spread_key
from ledgerfold.operators.skew import estimate_salt_buckets
from tests.support import create_df, normalize_rows, collect_sorted_rows

SCHEMA = "name STRING, place BIGINT, amount BIGINT"
FRACTIONS = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}


def generate_skewed_rows(hot_key=None) -> list[tuple]:
    rng = random.Random(5)
    amounts = [None] * 12 + [0, 7, 7, -3, 2**53 + 1, 2**53 + 2, -(2**50)]
    return [
        (
            hot_key if pos % 3 == 0 else f"k{rng.randrange(40)}",
            pos,
            rng.choice([*amounts, rng.randrange(1000)]),
        )
        for pos in rng.sample(range(300), 300)
    ]


def group_by_name(rows) -> list[list[tuple]]:
    return [
        [row for row in rows if row[0] == name] for name in {row[0] for row in rows}
    ]


@pytest.mark.parametrize("hot", [None, "busy"])
def test_only_hot_key_is_salted(spark, as_if_huge, hot):
    df = create_df(spark, generate_skewed_rows(hot), SCHEMA)
    assert collect_sorted_rows(
        df.filter(estimate_salt_buckets(df, ["name"]) > 1).select("name").distinct()
    ) == [(hot,)]
    assert estimate_salt_buckets(df, ["place"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", [None, "unlisted"])
def test_salted_lookup_join(spark, as_if_huge, how, hot):
    facts = generate_skewed_rows(hot)
    lookup = [(None, 1), (None, 2), ("k1", 3), ("k2", None), ("unused", 4)]
    expected = []
    for row in facts:
        matches = [(*row, value) for key, value in lookup if key == row[0]]
        if matches:
            expected += {"inner": matches, "left": matches, "semi": [row], "anti": []}[
                how
            ]
        else:
            expected += {
                "inner": [],
                "left": [(*row, None)],
                "semi": [],
                "anti": [row],
            }[how]
    joined = join_lookup(
        create_df(spark, facts, SCHEMA),
        create_df(spark, lookup, "name STRING, found INT"),
        ["name"],
        how,
    )
    assert collect_sorted_rows(joined) == normalize_rows(expected)


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(0, 800, 1, 8).selectExpr("id DIV 1000 AS name")
    joined = join_lookup(duplicates_df, spark.range(3).toDF("name"), ["name"], "inner")
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 800 and max(partition_sizes.values()) <= 400


@pytest.mark.parametrize("keys", [["name"], []])
def test_window_columns(spark, as_if_huge, keys):
    rows = generate_skewed_rows()
    expected = []
    for group in group_by_name(rows) if keys else [rows]:
        group.sort(key=lambda row: -row[1])
        for index, row in enumerate(group):
            preceding_amounts = [
                amount for _, _, amount in group[:index] if amount is not None
            ]
            next_position = group[index + 1][1] if index + 1 < len(group) else None
            previous_amount = preceding_amounts[-1] if preceding_amounts else None
            expected.append(
                (
                    *row,
                    index + 1,
                    sum(preceding_amounts) + (row[2] or 0),
                    previous_amount,
                    next_position,
                )
            )
    result = with_window_columns(
        create_df(spark, rows, SCHEMA),
        keys,
        [desc("place")],
        number=RowNumber(),
        total=RunningSum("amount"),
        before=PreviousNonNull("amount"),
        after=Lead("place"),
    )
    assert collect_sorted_rows(result) == normalize_rows(expected)


def test_window_splits_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(1000).selectExpr("id DIV 1000 AS name", "id AS place")
    result = with_window_columns(df, ["name"], ["place"], total=RunningSum("place"))
    partition_sizes = Counter(
        partition
        for partition, _ in result.select(spark_partition_id(), "total").collect()
    )
    assert len(partition_sizes) == 5 and max(partition_sizes.values()) <= 250


def test_quantiles(spark, as_if_huge):
    rows = [
        *generate_skewed_rows(),
        ("extreme", 300, -(2**63)),
        ("extreme", 301, 2**63 - 1),
    ]
    non_null_rows = [row for row in rows if row[2] is not None]
    expected = {}
    for group in group_by_name(non_null_rows):
        values = sorted(row[2] for row in group)
        expected[group[0][0]] = tuple(
            values[math.ceil(fraction * len(values)) - 1]
            for fraction in FRACTIONS.values()
        )
    df = create_df(spark, rows, SCHEMA)
    per_group = exact_quantiles(df, ["name"], "amount", FRACTIONS)
    assert collect_sorted_rows(per_group) == normalize_rows(
        (name, *quantiles) for name, quantiles in expected.items()
    )
    per_row = with_quantiles(df, ["name"], "amount", FRACTIONS)
    assert collect_sorted_rows(per_row) == normalize_rows(
        row + expected[row[0]] for row in non_null_rows
    )


def test_cogroup_paginates_each_input(spark, as_if_huge):
    left = create_df(
        spark, [(None, 3), (None, None), (None, 1), ("a", 5)], "name STRING, number INT"
    )
    right = create_df(spark, [(None, "x"), ("b", "y")], "name STRING, word STRING")
    assert collect_sorted_rows(
        cogroup({"numbers": left, "words": right}, ["name"], page_size=2)
    ) == normalize_rows(
        [
            (None, 1, [1, 3], ["x"]),
            (None, 2, [None], []),
            ("a", 1, [5], []),
            ("b", 1, [], ["y"]),
        ]
    )


def test_cogroup_by_key_accepts_any_number_of_inputs(spark):
    inputs = {
        f"input_{n}": create_df(
            spark, [(None, -n), (f"only {n}", n)], "name STRING, number INT"
        )
        for n in (1, 2, 3)
    }
    assert collect_sorted_rows(
        cogroup_by_key(inputs, ["name"], default=0)
    ) == normalize_rows(
        [
            (None, -1, -2, -3),
            ("only 1", 1, 0, 0),
            ("only 2", 0, 2, 0),
            ("only 3", 0, 0, 3),
        ]
    )
    with pytest.raises(ValueError, match="exactly one column"):
        cogroup_by_key({"wide": create_df(spark, [], SCHEMA)}, ["name"])


def test_conform_columns(spark):
    df = create_df(spark, [(None, 1, 2)], SCHEMA)
    assert collect_sorted_rows(
        conform_columns(df, ["memo", "place", "name"], fill="?")
    ) == [("?", 1, None)]
    with pytest.raises(ValueError, match="amount"):
        conform_columns(df, ["place", "name"], reject_extras=True)


def test_pack_key_and_spread_key_round_trip(spark):
    df = create_df(spark, generate_skewed_rows(), SCHEMA)
    assert collect_sorted_rows(
        spread_key(pack_key(df, ["name", "place"]))
    ) == collect_sorted_rows(df)


def test_words_within_one_edit(spark):
    short_words = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in itertools.product("aö😀", repeat=length)
    ]
    base = "".join(random.Random(2).choices("abc", k=129))
    positions = (0, 62, 63, 64, 65, 127, 128, 129)
    long_words = [
        base[:pos] + inserted + base[pos + num_deleted :]
        for pos in positions
        for inserted in ("", "x")
        for num_deleted in (0, 1)
    ]
    words = {*short_words, *long_words}

    def is_one_edit_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:pos] + b[pos + 1 :] == a for pos in range(len(b)))

    df = create_df(spark, [(word,) for word in words], "word STRING")
    expected = [
        (a, b, int(a != b))
        for a in words
        for b in words
        if a == b or is_one_edit_apart(a, b)
    ]
    assert collect_sorted_rows(within_one_edit(df, df)) == normalize_rows(expected)
