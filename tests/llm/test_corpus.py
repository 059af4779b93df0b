"""Tests for deduplication by ID, training samples, key filters and span merging."""

from __future__ import annotations

import pytest

from ledgerfold.llm.corpus import SampleLimit, deduplicate_by_id, training_sample
from ledgerfold.llm.key_filter import WORDS_SETTING, possibly_in, without_documents
from ledgerfold.llm.spans import merge_spans
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows, settings


def test_deduplicate_by_id_drops_duplicate_and_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    rows = deduplicate_by_id(with_clashing_columns(docs)).collect()
    assert sorted(row[:2] for row in rows) == [
        (1, "b"),
        (2, None),
    ] and preserves_clashing_columns(rows)


@pytest.mark.parametrize(
    ("bound", "size"), [(SampleLimit(7, 10**6), 7), (SampleLimit(999, 55), 5)]
)
def test_training_sample_respects_row_and_size_limits(spark, bound, size):
    docs = documents(spark, [(n, "0123456789") for n in range(300)])
    labels = create_df(
        spark, [(n, n % 2 or None) for n in range(400)], "doc_id BIGINT, good INT"
    )
    sample = training_sample(docs, labels, "good", bound).collect()
    assert len(sample) == size and all(
        row.doc_id % 2 and row.label == 1 for row in sample
    )


@pytest.mark.parametrize("words", ["1", "4096"])
def test_saturated_key_filter_does_not_affect_correctness(spark, words):
    docs = documents(
        spark, [(n, "text") for n in range(2000)], "doc_id INT, text STRING"
    )
    excluded_ids = spark.range(0, 2000, 4).toDF("doc_id")
    with settings(spark, {WORDS_SETTING: words}):
        assert sorted(
            row.doc_id for row in without_documents(docs, excluded_ids).collect()
        ) == [n for n in range(2000) if n % 4]
        candidate_count = possibly_in(
            docs, excluded_ids.selectExpr("int(doc_id) AS doc_id"), ["doc_id"]
        ).count()
    assert candidate_count == 2000 if words == "1" else 500 <= candidate_count < 510


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [
        (1, 0, 10),
        (1, 2, 3),
        (1, 2, 3),
        (1, 10, 2),
        (1, 13, 1),
        (2, 5, 1),
        (2, 5, 4),
    ]
    merged = merge_spans(
        create_df(spark, spans, "doc_id BIGINT, first_word BIGINT, n_words BIGINT")
    )
    assert collect_sorted_rows(merged) == [(1, 0, 12), (1, 13, 1), (2, 5, 4)]
