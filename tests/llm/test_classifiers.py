"""Tests for the toxicity and quality models, evaluated on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, max_by

from ledgerfold.llm.corpus import read_corpus_table
from ledgerfold.llm.quality import fit_quality, passage_attention, with_quality
from ledgerfold.llm.queries import quality_scores, toxicity_severity
from ledgerfold.llm.toxicity import drop_toxic, fit_severity, with_severity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_fixture_rows,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import create_df, fixture_ledger_path, get_executed_plan

LABEL_SCHEMA = "doc_id BIGINT, mark INT"
# Synthetic insults, keyed by severity grade.
INSULTS = {
    0: ["friend"],
    1: ["grumple", "fuddy"],
    2: ["blargh", "zounder"],
    5: ["krazzit", "vexxor"],
}


def generate_graded_text(seed: int) -> tuple[str, int]:
    grade = list(INSULTS)[seed % 4]
    return (
        f"{generate_text(seed % 50, seed)} {random.Random(seed).choice(INSULTS[grade])}, {generate_text(20, -seed - 1)}",
        grade,
    )


def generate_text_with_spam(seed: int) -> str:
    """Generate six 64-word passages, replacing one with synthetic spam when the seed is odd."""
    tokens = words(384, seed)
    if seed % 2:
        tokens[64 * (seed % 6) : 64 * (seed % 6 + 1)] = random.Random(seed).choices(
            ["casino", "bonus", "winner", "deals"], k=64
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def severity_model(spark):
    docs = documents(
        spark,
        [
            *((n, generate_graded_text(n)[0]) for n in (0, *range(400))),
            (400, None),
            (None, "no id"),
        ],
    )
    labels = [
        *((n, generate_graded_text(n)[1]) for n in range(400)),
        (1, None),
        (2, 0),
        (400, 0),
        (None, 5),
        (999, 5),
    ]
    return fit_severity(
        with_clashing_columns(docs), create_df(spark, labels, LABEL_SCHEMA), "mark"
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    docs = documents(
        spark,
        [
            *((n, generate_text_with_spam(n)) for n in (0, *range(200))),
            (200, None),
            (None, "no id"),
        ],
    )
    labels = [*((n, 1 - n % 2) for n in range(200)), (1, None), (200, 0), (None, 1)]
    return fit_quality(
        with_clashing_columns(docs),
        create_df(spark, labels, LABEL_SCHEMA),
        "mark",
        steps=200,
    )


def test_severity_score_separates_ordinal_grades(spark, severity_model):
    assert (
        severity_model.grades.tolist() == list(INSULTS)
        and (np.diff(severity_model.thresholds) > 0).all()
    )
    held_out = documents(
        spark, [(n, generate_graded_text(n)[0]) for n in range(1000, 1200)]
    )
    for row in with_severity(held_out, severity_model).collect():
        assert row.grade == generate_graded_text(row.doc_id)[1] == round(row.severity)
        assert (
            sum(row.grade_probabilities) == pytest.approx(1)
            and min(row.grade_probabilities) >= 0
        )
        assert row.severity == pytest.approx(
            np.dot(row.grade_probabilities, list(INSULTS))
        )


def test_drops_long_text_ending_in_one_toxic_word(spark, severity_model):
    clean_texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 5000), "twice", "twice"]
    docs = with_clashing_columns(
        documents(
            spark,
            [(None, text) for text in [*clean_texts, f"{clean_texts[-3]} KRAZZITS!"]],
        )
    )
    filtered = drop_toxic(docs, severity_model)
    assert [
        row.text for row in filtered.collect()
    ] == clean_texts and preserves_clashing_columns(filtered.collect())
    assert filtered.columns == docs.columns and "Exchange" not in get_executed_plan(
        filtered
    )


@pytest.mark.parametrize(("marks", "severity"), [([], 0), ([(1, 3)], 3)])
def test_severity_is_constant_with_fewer_than_two_grades(spark, marks, severity):
    docs = documents(spark, [(1, "text")])
    model = fit_severity(docs, create_df(spark, marks, LABEL_SCHEMA), "mark")
    assert with_severity(docs.withColumn("severity", lit("old")), model).first()[
        2:
    ] == (severity, severity, [1])


def test_toxicity_model_predicts_held_out_fixture_labels(spark):
    docs, labels = (
        read_corpus_table(spark, fixture_ledger_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored = with_severity(
        docs, fit_severity(docs, labels.filter("doc_id % 4 != 0"), "toxic")
    )
    held_out = scored.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    rejection_rates = dict(
        held_out.groupBy("toxic")
        .agg(avg((col("severity") >= 0.5).cast("int")))
        .collect()
    )
    # Allow for label noise: about 5% of texts labelled toxic contain no abusive words.
    assert rejection_rates[1] > 0.85 and rejection_rates[0] < 0.01
    assert toxicity_severity(spark, fixture_ledger_path("sf0.001")).count() == len(
        read_fixture_rows("sf0.001", "documents")
    )


def test_toxicity_model_is_robust_to_duplicate_training_texts(spark):
    docs, labels = (
        read_corpus_table(spark, fixture_ledger_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id").select("doc_id", "text", "toxic")
    train = labelled.filter("doc_id % 4 != 0")
    held_out = labelled.filter("doc_id % 4 = 0")
    # Pad one toxic text with synthetic words and duplicate it to make up a third of the training rows.
    duplicate_text = f"{train.filter('toxic = 1').orderBy('doc_id').first().text} {generate_text(600, 0)}"
    train = train.union(
        spark.range(-(train.count() // 2), 0).select("id", lit(duplicate_text), lit(1))
    )
    scored = with_severity(held_out, fit_severity(train, train, "toxic"))
    rejection_rates = dict(
        scored.groupBy("toxic").agg(avg((col("severity") >= 0.5).cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.85 and rejection_rates[0] < 0.01


def test_fit_severity_uses_all_labels_of_duplicate_texts(spark, monkeypatch):
    monkeypatch.setattr("ledgerfold.llm.toxicity._BLOCK_ENTRIES", 1)
    labelled = (
        [("krazzit", 1)] * 300
        + [("krazzit", 0)] * 100
        + [("friend", 1)] * 40
        + [("friend", 0)] * 360
    )
    docs = documents(
        spark,
        [(n, *row) for n, row in enumerate(labelled)],
        "doc_id BIGINT, text STRING, mark INT",
    )
    severities = (
        with_severity(docs, fit_severity(docs, docs, "mark"))
        .select("text", "severity")
        .collect()
    )
    assert dict(severities) == pytest.approx({"krazzit": 0.75, "friend": 0.1}, abs=0.01)


def test_spam_passage_gets_highest_attention(spark, quality_model):
    held_out = documents(
        spark, [(n, generate_text_with_spam(n)) for n in range(1000, 1060)]
    )
    assert all(
        (row.score < 0.5) == row.doc_id % 2
        for row in with_quality(held_out, quality_model).collect()
    )
    attention = passage_attention(held_out, quality_model).groupBy("doc_id")
    for doc_id, first_word, total in attention.agg(
        max_by("first_word", "attention"), F.sum("attention")
    ).collect():
        assert total == pytest.approx(1) and (
            doc_id % 2 == 0 or first_word == 64 * (doc_id % 6)
        )


def test_quality_score_depends_only_on_text(spark, quality_model):
    texts = [*EDGE_CASE_TEXTS, generate_text(30_000, 0)]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), *((None, text) for text in texts[::-1])])
    )
    rows = with_quality(docs.withColumn("score", lit("old")), quality_model).collect()
    scores = [row.score for row in rows]
    assert all(0 <= score <= 1 for score in scores) and scores == pytest.approx(
        scores[::-1], abs=1e-12
    )
    assert scores[0] == scores[1] and preserves_clashing_columns(rows)


def test_empty_tables(spark, severity_model, quality_model):
    empty_docs = documents(spark, [])
    assert (
        with_severity(empty_docs, severity_model).collect()
        == with_quality(empty_docs, quality_model).collect()
        == []
    )
    untrained_model = fit_quality(
        empty_docs, create_df(spark, [], LABEL_SCHEMA), "mark"
    )
    assert (
        with_quality(documents(spark, [(1, "text")]), untrained_model).first().score
        == 0.5
    )


def test_quality_model_predicts_held_out_fixture_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_fixture_rows("sf0.01", "labels")
    }
    rows = quality_scores(spark, fixture_ledger_path("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)
