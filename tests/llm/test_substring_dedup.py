"""Tests for substring deduplication against a brute-force search of all paragraphs and windows."""

from __future__ import annotations

import itertools
import random

from pyspark.sql.functions import lit

from ledgerfold.llm.queries import texts_without_repeats
from ledgerfold.llm.repeated_runs import find_repeated_runs
from ledgerfold.llm.spans import merge_spans
from ledgerfold.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    brute_force_components,
    documents,
    read_fixture_rows,
    preserves_clashing_columns,
    generate_text,
    shingles,
    with_clashing_columns,
    words,
)
from tests.support import fixture_ledger_path, work_done


def find_repeated_words(
    texts: dict[int, str | None], min_words: int
) -> set[tuple[int, int]]:
    repeated = set()
    first_doc_by_window = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        doc_words, first_word = ascii_lower(text).encode().split(), 0
        for start in range(len(doc_words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(doc_words[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                repeated.update(
                    (doc_id, pos) for pos in range(start, start + min_words)
                )
        for line in (text or "").split("\n"):
            length = len(line.encode().split())
            if length:
                paragraphs[doc_id, first_word, length] = shingles(line, 5)
            first_word += length
    matched = set()
    for (doc_id, first_word, length), canonical in brute_force_components(
        paragraphs
    ).items():
        if canonical[0] < doc_id:
            matched.update(
                (doc_id, pos) for pos in range(first_word, first_word + length)
            )
    for doc_id, text in texts.items():
        positions = [(doc_id, pos) for pos in range(len((text or "").encode().split()))]
        for is_matched, group in itertools.groupby(positions, matched.__contains__):
            if is_matched and len(span := list(group)) >= min_words:
                repeated.update(span)
    return repeated


def span_word_positions(doc_id: int, span) -> list[tuple[int, int]]:
    return [
        (doc_id, pos) for pos in range(span.first_word, span.first_word + span.n_words)
    ]


def test_spans_cover_exactly_the_repeated_words(spark, as_if_huge):
    rng = random.Random(0)
    word_pool = words(300, 1)
    paragraph = words(120, 2)

    def generate_overlapping_text(seed: int) -> str:
        start = rng.randrange(280)
        parts = [
            *words(seed % 9, seed),
            *word_pool[start : start + rng.choice([8, 19, 20, 21, 45])],
            *words(seed % 5, -seed),
        ]
        return "".join(word + rng.choice("       \n") for word in parts)

    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_overlapping_text, range(100, 220)),
        *(
            " ".join([*paragraph[:n], "changed", *paragraph[n + 1 :]])
            for n in (3, 5, 110)
        ),
        *(
            "again " * 90,
            "Again " * 25,
            f"{generate_text(30, 3)}\n{generate_text(30, 3)}",
        ),
        *(
            f"{generate_text(15_000, 4 + n)} {generate_text(20, 6)} {n}"
            for n in range(2)
        ),
    ]
    rng.shuffle(texts)
    spans = find_repeats(documents(spark, enumerate(texts)), min_words=20).collect()
    actual = [pos for span in spans for pos in span_word_positions(span.doc_id, span)]
    assert sorted(actual) == sorted(find_repeated_words(dict(enumerate(texts)), 20))


def test_removes_only_repeated_spans(spark):
    passage = generate_text(60, 0)
    cases = [
        (f"Première.\n{passage}", f"Première.\n{passage}"),
        (
            f"Début {generate_text(30, 2)} {passage}\n\nfin é ",
            f"Début {generate_text(30, 2)}\n\nfin é ",
        ),
        (f"{passage.upper()}\n", ""),
        (f"Heading\n{passage} edited\nfooter", "Heading\nfooter"),
        (f"{passage} {generate_text(40, 1)} {passage}", generate_text(40, 1)),
        (None, None),
        (" ", " "),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    docs_df = with_clashing_columns(documents(spark, [*rows, rows[0], (None, passage)]))
    cleaned = (
        remove_repeats(docs_df.withColumn("n_removed_words", lit("old")))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == [expected for _, expected in cases]
    assert [row.n_removed_words for row in cleaned] == [
        0,
        60,
        60,
        61,
        120,
        0,
        0,
    ] and preserves_clashing_columns(cleaned)


def test_finds_near_duplicate_span_across_short_lines(spark):
    lines = [generate_text(length, seed) for seed, length in enumerate([25, 25, 24, 1])]
    # Synthetic edits: replace the last word of each line so that no 50-word window matches exactly.
    edited = [f"{line.rpartition(' ')[0]} edited" for line in lines[:3]]
    texts = [
        lines,
        ["Heading", edited[0], "", edited[1], "footer"],
        [edited[1], edited[2]],
        [edited[0], "something new", edited[1]],
        [lines[3], edited[2], lines[0]],
    ]
    spans_df = find_repeats(documents(spark, enumerate(map("\n".join, texts))))
    assert sorted(map(tuple, spans_df.collect())) == [(1, 1, 50), (4, 0, 50)]


def test_span_boundary_comparison_does_not_shuffle_full_texts(spark, as_if_huge):
    texts = [
        f"{generate_text(20_000, n)} before{n} {generate_text(300, 0)} after{n}"
        for n in range(1, 11)
    ]
    docs_df = documents(spark, enumerate(texts))
    with work_done(spark) as metrics:
        spans = merge_spans(find_repeated_runs(docs_df, 200)).collect()
    assert sorted(map(tuple, spans)) == [
        (doc_id, 20_001, 300) for doc_id in range(1, 10)
    ]
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 4


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_fixture_documents_match_brute_force(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_fixture_rows("sf0.001", "documents")
    }
    repeated = find_repeated_words(texts, 50)
    cleaned = texts_without_repeats(spark, fixture_ledger_path("sf0.001")).collect()
    assert repeated and {row.doc_id: row.text.split() for row in cleaned} == {
        doc_id: [
            word
            for pos, word in enumerate(text.split())
            if (doc_id, pos) not in repeated
        ]
        for doc_id, text in texts.items()
    }
