"""Helpers for building small ledgers and comparing results."""

from __future__ import annotations

import csv
import json
import math
import os
import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.catalog import Job, expected_sql
from ledgerfold.operators.skew import HOT_ROWS_SETTING
from ledgerfold.session import build_session
from ledgerfold.sources.files import Folder
from ledgerfold.sources.tables import SCHEMAS

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Disable the JVM's optimising JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}
# Force small test inputs through the code paths for large, skewed tables.
LARGE_SCALE_SETTINGS = {
    HOT_ROWS_SETTING: "2",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def build_local_session(checkpoint_dir: Path) -> SparkSession:
    spark = build_session(LOCAL_SETTINGS)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def fixture_ledger_path(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_commit(table: str, batch_id: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after a batch is committed to the table whose path ends in ``table``."""
    original_move_in = Folder.move_in

    def failing_move_in(folder: Folder, source: str, name: str, **options) -> None:
        is_target = folder.path.endswith(f"/{table}") and name == f"batch={batch_id}"
        if after or not is_target:
            original_move_in(folder, source, name, **options)
        if is_target:
            raise Stopped

    with mock.patch.object(Folder, "move_in", failing_move_in):
        yield


@contextmanager
def work_done(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect task metrics for the Spark jobs run inside the ``with`` block.

    ``read`` and ``shuffled`` are the total input and shuffle write row counts; ``shuffled_bytes`` is the total
    shuffle write size. ``written`` and ``received`` list the output and shuffle read row counts per task.
    """
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace(
        read=0, shuffled=0, shuffled_bytes=0, written=[], received=[]
    )
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "work").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics.read += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.written.append(
                    task_metrics["Output Metrics"]["Records Written"]
                )
                metrics.received.append(
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of a ledger table."""
    table = _to_arrow_table(rows, schema)
    return spark.createDataFrame(table, StructType.fromDDL(SCHEMAS.get(schema, schema)))


def add_rows(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, name),
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return normalize_rows(df.collect())


def normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted((_to_nested_tuples(row) for row in rows), key=_sort_key)


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the schema and rows match the job's reference SQL, comparing floats with a tolerance."""
    table = run_sql(expected_sql(job), data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual_rows = collect_sorted_rows(result_df)
    expected_rows = normalize_rows(table.to_pylist())
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or all(
            map(_approx_equal, actual, expected)
        ), f"{actual} != {expected}"


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
