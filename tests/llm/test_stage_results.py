"""Tests for resuming an interrupted pipeline from cached stage results."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from ledgerfold.llm.stage_results import StageCache
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)


@pytest.fixture
def source(spark, tmp_path) -> str:
    docs = with_clashing_columns(documents(spark, [(1, "a"), (2, None)])).withColumn(
        "_metadata", lit("own")
    )
    docs.write.parquet(f"{tmp_path}/source")
    return f"{tmp_path}/source"


def test_rerun_computes_only_incomplete_stages(spark, source, tmp_path):
    docs = spark.read.parquet(source)
    path = f"{tmp_path}/out[1]"
    initial_cache = StageCache(spark, path, [docs])
    initial_cache.get("first", lambda: docs)
    with pytest.raises(PySparkException, match="stopped"):
        initial_cache.get(
            "second",
            lambda: docs.filter("IF(doc_id = 2, raise_error('stopped'), true)"),
        )

    resumed_cache = StageCache(spark, path, [spark.read.parquet(source)])
    mock_stage = mock.Mock()
    first_result = resumed_cache.get("first", mock_stage)
    rows = resumed_cache.get("second", lambda: first_result).collect()
    assert (
        sorted(row.doc_id for row in rows) == [1, 2]
        and preserves_clashing_columns(rows)
        and not mock_stage.called
    )


def test_cache_rejects_changed_input_files(spark, source, tmp_path):
    StageCache(spark, f"{tmp_path}/out", [spark.read.parquet(source)])
    spark.read.parquet(source).write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="other input files"):
        StageCache(spark, f"{tmp_path}/out", [spark.read.parquet(source)])


def test_empty_result_preserves_columns(spark, tmp_path):
    empty = StageCache(spark, str(tmp_path), []).get(
        "nothing", lambda: documents(spark, [])
    )
    assert empty.columns == ["doc_id", "text"] and empty.collect() == []
