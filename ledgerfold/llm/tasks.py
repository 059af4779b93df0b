"""Helpers for running NumPy and Arrow kernels on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.llm import ragged
from ledgerfold.sources.files import Folder
from ledgerfold.sources.scratch import get_shared_folder

T = TypeVar("T")
Columns = Sequence[pa.Array | np.ndarray | list]

# Target batch size, small enough for a kernel's temporary arrays to fit in the CPU cache.
PIECE_BYTES = 2**19
_BYTES_PER_ROW = 256

_PACKAGE = __package__.partition(".")[0]
_shipped_app_ids: set[str] = set()
_worker_state: dict[str, object] = {}


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to size-bounded batches of ``df``, which must have a ``text`` column."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_pieces(batches, piece_bytes):
            yield pa.record_batch(list(kernel(chunk)), schema=output_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_text_column(
    spark: SparkSession,
    kernel: Callable[[pa.Array], np.ndarray],
    data_type: str,
    piece_bytes: int = PIECE_BYTES,
) -> Column:
    """Return a numeric column computed by applying ``kernel`` to ``text``. Other columns stay in the JVM."""
    ship_package(spark)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = in_pieces([pa.record_batch({"text": texts})], piece_bytes)
        return pa.array(np.concatenate([kernel(chunk["text"]) for chunk in chunks]))

    return arrow_udf(apply_kernel, data_type)(sanitized_text())


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def in_pieces(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``piece_bytes`` of text. A chunk may exceed that by less than one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        starts = np.flatnonzero(
            np.diff(
                ragged.lengths_to_offsets(row_sizes)[:-1] // piece_bytes, prepend=-1
            )
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Otherwise an idle worker retains it while later stages fill the JVM heap."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def once_per_worker(
    spark: SparkSession, build: Callable[[bytes], T], content: bytes
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily computes and caches ``build(content)`` on each Python worker.

    ``content`` is broadcast; it is a vocabulary file, so its size is independent of the data. Each worker caches only
    one such object at a time.
    """
    broadcast_content = spark.sparkContext.broadcast(content)
    key = uuid.uuid4().hex
    return lambda: _get_or_build_cached(key, lambda: build(broadcast_content.value))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it doesn't need to be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            path, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                ]
            elif path.endswith(".py"):
                archive.writestr(path, entry.read_bytes())
    folder = Folder(spark, get_shared_folder(spark)).staging_until_exit("code")
    archive_name = f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
    folder.write(archive_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.uri()}/{archive_name}")
    _shipped_app_ids.add(sc.applicationId)


def _get_or_build_cached(key: str, build: Callable[[], T]) -> T:
    if key not in _worker_state:
        _worker_state.clear()
        _worker_state[key] = build()
    return _worker_state[key]
