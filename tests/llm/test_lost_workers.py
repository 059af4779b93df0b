"""Tests that results are unchanged when workers crash mid-task."""

from __future__ import annotations

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path
from unittest import mock

from pyspark import TaskContext
from pyspark.sql import SparkSession

from ledgerfold.llm import queries, tasks, token_store
from ledgerfold.session import build_session
from tests.support import LOCAL_SETTINGS, fixture_ledger_path, collect_sorted_rows

JOBS = (
    queries.stored_token_ids,
    queries.near_duplicate_groups,
    queries.texts_without_repeats,
    queries.source_mixture,
)


def collect_job_results(spark: SparkSession) -> list[list[tuple]]:
    tasks.ship_package(spark)
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return list(
            pool.map(
                lambda job: collect_sorted_rows(
                    job(spark, fixture_ledger_path("sf0.001"))
                ),
                JOBS,
            )
        )


def results_with_deaths(folder: str) -> list[list[tuple]]:
    """Run the jobs with task retries enabled, crashing each first attempt after it processes one chunk of text."""

    def crash_on_first_attempt(batches, piece_bytes):
        context = TaskContext.get()
        for chunk in import_module("ledgerfold.llm.tasks").in_pieces(
            batches, piece_bytes
        ):
            yield chunk
            if context.attemptNumber() == 0:
                Path(folder, f"death-{context.taskAttemptId()}").touch()
                os._exit(1)

    with build_session(
        {
            **LOCAL_SETTINGS,
            "spark.master": "local[4,4]",
            "spark.checkpoint.dir": f"{folder}/shared",
        }
    ) as spark:
        spark.sparkContext.setLogLevel("OFF")
        with mock.patch.object(
            tasks, "in_pieces", crash_on_first_attempt
        ), mock.patch.object(token_store, "in_pieces", crash_on_first_attempt):
            return collect_job_results(spark)


def test_task_retries_produce_identical_results(spark, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(results_with_deaths, str(tmp_path))
        expected = collect_job_results(spark)
        assert all(expected) and retry_future.result() == expected
    assert len(list(tmp_path.glob("death-*"))) >= len(JOBS)
