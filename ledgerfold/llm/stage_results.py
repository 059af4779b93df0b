"""Checkpoint pipeline stage outputs so that an interrupted run can resume after its last completed stage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from ledgerfold.sources.files import Folder, escape_glob
from ledgerfold.sources.scratch import scratch_scope

_INPUTS_FILE = "_inputs"


class StageCache:
    """A cache with one atomically written Parquet directory per stage under ``path``.

    ``inputs`` are the stages' source DataFrames, read directly from files. The cache is tied to the paths, sizes and
    modification times of those files, and opening it with different inputs raises ``ValueError``. Changes to a stage's
    code or configuration are not detected and require a new ``path``.
    """

    def __init__(
        self, spark: SparkSession, path: str, inputs: Sequence[DataFrame]
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        fingerprints = " ".join(str(_table_fingerprint(df)) for df in inputs).encode()
        if _INPUTS_FILE not in self._folder.names():
            with self._folder.staging() as staging:
                self._folder.move_in(
                    staging.write(_INPUTS_FILE, fingerprints), _INPUTS_FILE
                )
        if self._folder.read(f"{path}/{_INPUTS_FILE}") != fingerprints:
            raise ValueError(
                f"{path} holds the results of other input files; choose a new folder"
            )

    def get(self, stage_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's cached output. On a miss, write the result of ``compute`` and free its scratch space."""
        if stage_name not in self._folder.names():
            with scratch_scope(self._spark), self._folder.staging() as staging:
                compute().write.parquet(f"{staging.path}/rows")
                self._folder.move_in(f"{staging.path}/rows", stage_name)
        return self._spark.read.parquet(
            escape_glob(f"{self._folder.path}/{stage_name}")
        )


def _table_fingerprint(df: DataFrame) -> int | None:
    """Return a hash of the source files' metadata, or None if ``df`` is empty. No data columns are read."""
    metadata = df.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return df.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()[0]
