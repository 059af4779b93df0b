"""Tests for token counts and stored token ids against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerfold.llm.queries import stored_token_ids, token_counts
from ledgerfold.llm.token_counts import with_token_counts
from ledgerfold.llm.token_store import TokenStore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_fixture_rows,
    preserves_clashing_columns,
    generate_text,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import fixture_ledger_path, get_executed_plan

PIECES, WORDS, BYTES = map(
    tokenizer_file, ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")
)
# Pre-tokenization regex for the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def generate_garbled_texts(count: int) -> list[str]:
    """Generate synthetic fuzz inputs from random vocabulary pieces, unusual characters and whitespace."""
    rng = random.Random(0)
    model = SentencePieceProcessor(model_file=PIECES)
    edge_case_parts = [*"".join(EDGE_CASE_TEXTS[2:9]), *[" "] * 60, "<|endoftext|>"]
    parts = (
        rng.choice(
            [model.id_to_piece(rng.randrange(32_000)), rng.choice(edge_case_parts)]
        )
        for _ in range(60 * count)
    )
    return ["".join(next(parts) for _ in range(60)) for _ in range(count)]


def encode_in_order(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    expected = []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        expected.append(
            (
                doc_id,
                offset,
                [*tokenizer.encode(text, add_special_tokens=False).ids, end_id],
            )
        )
        offset += len(expected[-1][2])
    return expected


def test_counts_match_sentencepiece(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(40_000, 0),
        *generate_garbled_texts(400),
        "twice",
        "twice",
    ]
    counts_df = with_token_counts(
        with_clashing_columns(documents(spark, [(None, text) for text in texts])),
        PIECES,
    )
    rows = counts_df.collect()
    model = SentencePieceProcessor(model_file=PIECES)
    assert [row.n_tokens for row in rows] == [
        len(model.encode(text or "")) for text in texts
    ]
    assert preserves_clashing_columns(rows) and "Exchange" not in get_executed_plan(
        counts_df
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_byte_level_counts_match_tiktoken(spark, name):
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for texts in (
        [
            *EDGE_CASE_TEXTS,
            generate_text(40_000, 0),
            *generate_garbled_texts(400),
            "twice",
            "twice",
        ],
        [None, ""],
        [],
    ):
        counts_df = with_token_counts(
            documents(spark, enumerate(texts)), tokenizer_file(name), SPLIT_PATTERN
        )
        expected = [len(encoding.encode_ordinary(text or "")) for text in texts]
        assert [row.n_tokens for row in counts_df.collect()] == expected


def test_rejects_invalid_byte_level_models(spark, tmp_path):
    with pytest.raises(ValueError, match="capturing groups"):
        with_token_counts(
            documents(spark, []), tokenizer_file("byte_bpe_50k.tiktoken"), r"(\w)+"
        )
    (tmp_path / "one_letter.tiktoken").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every byte"):
        with_token_counts(
            documents(spark, []), str(tmp_path / "one_letter.tiktoken"), SPLIT_PATTERN
        )


def test_counts_for_fixture_documents_and_empty_input(spark):
    model = SentencePieceProcessor(model_file=PIECES)
    assert sorted(
        map(tuple, token_counts(spark, fixture_ledger_path("sf0.01")).collect())
    ) == sorted(
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := len(model.encode(row["text"])),
            count > 4096,
        )
        for row in read_fixture_rows("sf0.01", "documents")
    )
    assert with_token_counts(documents(spark, []), PIECES).collect() == []


@pytest.mark.parametrize(
    ("tokenizer", "end_id", "by_word"), [(WORDS, 1, True), (BYTES, 70_000, False)]
)
def test_store_round_trip(spark, as_if_huge, tmp_path, tokenizer, end_id, by_word):
    texts = [*EDGE_CASE_TEXTS, generate_text(20_000, 0), *generate_garbled_texts(200)]
    rows = [(3 * n - 50, text) for n, text in enumerate(texts)]
    rows += [
        (-(2**63), "least"),
        (2**63 - 1, "most"),
        (2, "b"),
        (2, "a"),
        (2, "a"),
        (None, "no id"),
    ]
    store = TokenStore(spark, f"{tmp_path}/my store é")
    store.write(
        with_clashing_columns(documents(spark, rows[::-1])),
        tokenizer,
        end_id,
        by_word,
        segment_tokens=3000,
    )

    expected = encode_in_order(rows, tokenizer, end_id)
    assert sorted(map(tuple, store.read().collect())) == expected
    assert sorted(map(tuple, store.read(2, 100).collect())) == [
        row for row in expected if 2 <= row[0] <= 100
    ]
    segments = store.segments().orderBy("start").collect()
    stored_ids = [
        np.fromfile(
            tmp_path / f"my store é/segments/{row.name}.ids", f"<u{row.id_bytes}"
        )
        for row in segments
    ]
    assert len(segments) > 5 and np.concatenate(stored_ids).tolist() == [
        n for _, _, ids in expected for n in ids
    ]


def test_store_reads_only_latest_manifest_and_detects_corruption(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, [(1, "first")]), WORDS, 1)
    store.write(documents(spark, [(2, "second")]), WORDS, 1)
    assert [row.doc_id for row in store.read().collect()] == [2]
    (tmp_path / f"segments/{store.segments().first().name}.ids").write_bytes(b"\0")
    with pytest.raises(Exception, match="length that the manifest states"):
        store.read().collect()
    store.write(documents(spark, []), WORDS, 1)
    assert store.read().collect() == []


def test_by_word_encoding_rejects_whitespace_sensitive_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="by_word"):
        TokenStore(spark, str(tmp_path)).write(
            documents(spark, []), BYTES, 1, by_word=True
        )


def test_stored_ids_for_fixture_documents(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_fixture_rows("sf0.001", "documents")
    ]
    assert sorted(
        map(tuple, stored_token_ids(spark, fixture_ledger_path("sf0.001")).collect())
    ) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, offset, ids in encode_in_order(rows, WORDS, 1)
    ]
