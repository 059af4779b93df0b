"""Tests for benchmark decontamination, using a brute-force scan as the reference."""

from __future__ import annotations

import random
import re

import pytest

from ledgerfold.llm.decontamination import drop_contaminated, measure_contamination
from ledgerfold.llm.key_filter import WORDS_SETTING
from ledgerfold.llm.positional_index import BROADCAST_BYTES, PositionalIndex
from ledgerfold.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    fixture_ledger_path,
    collect_sorted_rows,
    settings,
    work_done,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_contamination_matches_brute_force_scan(spark, as_if_huge):
    rng = random.Random(0)

    def generate_random_text(word_count: int) -> str:
        return "".join(
            rng.choice("aaabBcdÉé") + rng.choice([" ", ", ", "-", "\n"])
            for _ in range(word_count)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_random_text, range(90)),
        f"{generate_text(30_000, 0)} the very END",
    ]
    items = [
        *enumerate(map(generate_random_text, range(4, 12))),
        (3, "a a a a a a a"),
        (20, "École"),
        (21, "very end"),
        (22, None),
    ]
    items += [
        (23, "?!"),
        (24, "very end"),
        (25, "very unseen"),
        (None, "two spaces"),
        (26, "ÉCOLE école İSTANBUL"),
    ]
    windows = {
        (item_id, tuple(words[pos : pos + 5]))
        for item_id, text in items
        if (words := split(text))
        for pos in range(max(len(words) - 4, 1))
    }
    expected = []
    for doc_id, words in enumerate(map(split, texts)):
        matches = [
            (item_id, range(pos, pos + len(window)))
            for item_id, window in windows
            for pos in range(len(words))
            if words[pos] == window[0]
            and tuple(words[pos : pos + len(window)]) == window
        ]
        hit_positions = sorted({pos for _, positions in matches for pos in positions})
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted({item_id for item_id, _ in matches} - {None}),
                hit_positions,
            )
        )

    actual = measure_contamination(
        documents(spark, enumerate(texts)),
        create_df(spark, items, ITEM_SCHEMA),
        window=5,
    )
    assert expected == [
        (
            *row[:4],
            [
                pos
                for start, length in row.spans
                for pos in range(start, start + length)
            ],
        )
        for row in actual.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_persisted_index_finds_proximity_matches(
    spark, as_if_huge, tmp_path, broadcast_bytes
):
    texts = [
        "so the quick brown fox",
        "the quick old brown fox",
        "brown the quick fox",
        "the quick a b c d brown fox",
    ]
    PositionalIndex.build(
        documents(spark, enumerate([*texts, "the brown fox"])), str(tmp_path)
    )
    phrases = create_df(
        spark,
        [(7, ["the", "quick", "brown", "fox"])],
        "phrase_id BIGINT, terms ARRAY<STRING>",
    )
    matches = PositionalIndex.open(spark, str(tmp_path)).find(
        phrases, 3, broadcast_bytes
    )
    assert collect_sorted_rows(matches) == [
        (7, 0, 1, 4, 0),
        (7, 1, 0, 5, 2),
        (7, 2, 0, 4, 4),
    ]


def test_clean_documents_are_not_shuffled_when_position_filter_is_saturated(
    spark, tmp_path
):
    phrase = ["rare", "scarce", *["common"] * 8]
    texts = [" ".join(phrase * 60), *["common " * 500] * 200]
    index = PositionalIndex.build(documents(spark, enumerate(texts)), str(tmp_path))
    with settings(
        spark, {WORDS_SETTING: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), work_done(spark) as metrics:
        matches = index.find(
            create_df(spark, [(0, phrase)], "phrase_id BIGINT, terms ARRAY<STRING>")
        ).collect()
    assert sorted((row.doc_id, row.first_word) for row in matches) == [
        (0, pos) for pos in range(0, 600, 10)
    ]
    assert metrics.shuffled < 10_000


def test_drop_contaminated_preserves_clean_rows(spark):
    item_words = generate_text(14, 0).split()
    rows = [
        (1, " ".join(item_words[2:12])),
        (2, " ".join(item_words[:9])),
        (3, None),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_docs = drop_contaminated(
        docs, create_df(spark, [(0, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert clean_docs.columns == docs.columns and preserves_clashing_columns(
        clean_docs.collect()
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == [2, 3, 4]


def test_empty_tables(spark):
    assert (
        measure_contamination(
            documents(spark, []), create_df(spark, [(0, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        measure_contamination(
            documents(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
        )
    ) == [(1, 2, 0, (), ())]


def test_benchmark_overlap_matches_reference_sql(spark):
    corpus = fixture_ledger_path("sf0.01")
    assert_matches_sql(benchmark_overlap(spark, corpus), benchmark_overlap, corpus)
