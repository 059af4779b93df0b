"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.files import Folder, escape_glob

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up with the enclosing ``scratch_scope`` or otherwise at application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it doesn't accumulate in long-running jobs."""
    with Folder(spark, _get_application_folder(spark)).staging("scope") as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given or its own session otherwise.

    This truncates the lineage like a checkpoint. It also gives the optimizer accurate size statistics, so that
    a join broadcasts the result exactly when it is small, and enables column pruning downstream.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_alone(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate scratch data it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = (
            Folder(spark, shared_dir).staging_until_exit("ledgerfold").path
        )
    return _application_folders[cache_key]
