"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from unittest import mock

import pytest

import corpus_pipeline
from ledgerfold.sources.scratch import materialize
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
BENCHMARK_TEXT = generate_text(25, 999)
# "Krazzit" is a synthetic insult.
TOXIC_TEXTS = {n: f"{generate_text(40, n)} krazzit" for n in range(60, 80)}
TEXTS = {
    **{n: generate_text(60, n) for n in range(60)},
    **TOXIC_TEXTS,
    80: generate_text(60, 0),
    81: f"{generate_text(60, 1)} more",
    82: f"{generate_text(30, 82)} {BENCHMARK_TEXT}",
    83: None,
    84: "",
    85: generate_text(20_000, 85),
}


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    labels = [(n, int(n in TOXIC_TEXTS)) for n in range(0, 80, 2)]
    create_df(spark, [*labels, (1, None)], "doc_id BIGINT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(
        spark, [(0, BENCHMARK_TEXT), (1, None)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_documents(spark, corpus):
    rows = [
        (n, text, ["en", "de", None][n % 3], ["src0", "src16", None, "src0"][n % 4])
        for n, text in TEXTS.items()
    ]
    docs = raw = with_clashing_columns(
        documents(spark, [*rows, rows[5], (None, "no id", None, None)], DOCUMENT_SCHEMA)
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus))
        ids_by_stage[name] = [row.doc_id for row in docs.orderBy("doc_id").collect()]
        assert docs.columns == raw.columns + ["size", "shard", "slot"] * (
            name == "sharding"
        )

    assert set(ids_by_stage["toxicity"]) == {None, *TEXTS} - TOXIC_TEXTS.keys()
    assert ids_by_stage["near_dedup"] == [*range(60), 82, 83, 84, 85]
    assert ids_by_stage["decontamination"] == [*range(60), 83, 84, 85]
    assert set(ids_by_stage["mixing"]) < {*range(60), 85} and len(
        ids_by_stage["mixing"]
    ) > len(set(ids_by_stage["mixing"]))
    assert ids_by_stage["sharding"] == ids_by_stage[
        "mixing"
    ] and preserves_clashing_columns(docs.collect())


def test_empty_corpus_produces_no_shards(spark, corpus):
    documents(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus).collect() == []


def test_cli_writes_shards_and_rerun_skips_completed_stages(spark, corpus):
    rows = [(n, text, "en", "src0") for n, text in TEXTS.items() if n != 85]
    documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{corpus}/documents.parquet")
    argv = ["--data", corpus, "--output", f"{corpus}/out"]
    corpus_pipeline.main(argv)
    mock_stage = mock.Mock()
    with mock.patch.object(
        corpus_pipeline,
        "STAGES",
        [(name, mock_stage) for name, _ in corpus_pipeline.STAGES],
    ):
        corpus_pipeline.main(argv)

    written = spark.read.parquet(f"{corpus}/out/shards").collect()
    assert len(written) == 48 and all(
        row.doc_id < 60 and row.text == TEXTS[row.doc_id] for row in written
    )
    assert not mock_stage.called
