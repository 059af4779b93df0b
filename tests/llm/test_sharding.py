"""Tests for sharding, using sequential assignment as the reference."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ledgerfold.llm.queries import balanced_shards
from ledgerfold.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_fixture_rows,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import fixture_ledger_path, get_executed_plan


def assert_balanced_and_gapless(rows, num_shards):
    target_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max_row_size
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_shards_match_sequential_assignment(spark, as_if_huge):
    texts = dict(
        enumerate(
            [*(generate_text(n * 7 % 90, n) for n in range(300)), *EDGE_CASE_TEXTS], -20
        )
    )
    sizes = {doc_id: len((text or "").encode()) + 16 for doc_id, text in texts.items()}
    expected, offset, next_slot = [], 0, Counter()
    for doc_id, size in sizes.items():
        shard = (2 * offset + size) * 9 // (2 * sum(sizes.values()))
        expected.append((doc_id, texts[doc_id], size, shard, next_slot[shard]))
        offset += size
        next_slot[shard] += 1
    sharded = assign_shards(documents(spark, reversed(texts.items())), 9)
    assert sorted(map(tuple, sharded.collect())) == expected
    assert "SinglePartition" not in get_executed_plan(sharded)


def test_sharding_preserves_null_ids_duplicates_and_extra_columns(spark, as_if_huge):
    docs = documents(
        spark, [(None, "x"), (None, None), (1, "other"), *[(1, "same")] * 60]
    )
    rows = assign_shards(
        with_clashing_columns(docs).withColumn("Shard", lit("old")), 4
    ).collect()
    assert (
        len(rows) == 63
        and preserves_clashing_columns(rows)
        and "Shard" not in rows[0].asDict()
    )
    assert_balanced_and_gapless(rows, 4)


def test_only_oversized_groups_are_split_across_shards(spark, as_if_huge):
    texts = [
        "x" * 900,
        *["hot text"] * 400,
        *(generate_text(12, n % 50) for n in range(300)),
    ]
    rows = assign_shards(
        documents(spark, enumerate(texts)), 12, group=col("text")
    ).collect()
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot text"
    ]
    assert_balanced_and_gapless(rows, 12)


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 3, group=col("text")).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_fixture_documents_are_sharded_evenly(spark):
    rows = balanced_shards(spark, fixture_ledger_path("sf0.01")).collect()
    encoded = {
        row["doc_id"]: row["text"].encode()
        for row in read_fixture_rows("sf0.01", "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_balanced_and_gapless(rows, 40)


def test_write_shards_preserves_row_order_across_files(spark, as_if_huge, tmp_path):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n % 70, n) for n in range(400))])
    )
    sharded = assign_shards(with_clashing_columns(documents(spark, rows[::-1])), 2)
    output_dir = tmp_path / "out[1]"
    write_shards(sharded, str(output_dir))
    files = sorted(output_dir.glob("shard=*/*.parquet"))
    written = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert [(row["doc_id"], row["text"]) for row in written] == rows and len(files) > 2
    with pytest.raises(FileExistsError):
        write_shards(sharded, str(output_dir))
    assert list(tmp_path.iterdir()) == [output_dir]


def test_empty_table_writes_no_shards(spark, tmp_path):
    write_shards(assign_shards(documents(spark, []), 3), str(tmp_path / "shards"))
    assert (tmp_path / "shards").is_dir() and not list(tmp_path.glob("shards/shard=*"))
