"""Store a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

The array is sorted by ascending ``doc_id`` and split into segments that tasks write and read in parallel::

    segments/<name>.ids     token ids as little-endian 2- or 4-byte unsigned integers, suitable for memory mapping
    segments/<name>.bounds  Elias-Fano: each document's start offset in the segment, followed by the final end offset
    segments/<name>.docs    Elias-Fano: each doc_id relative to the segment's first doc_id
    manifest/               Parquet: one row per segment, with its doc_id range and global ``start`` offset

Each task attempt writes to unique file names. The manifest is written last and lists only files from attempts that
Spark accepted, so an executor failure can leave orphaned files but cannot corrupt the store.
"""

from __future__ import annotations

import bisect
import itertools
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from ledgerfold.llm import ragged
from ledgerfold.llm.elias_fano import EliasFano
from ledgerfold.llm.memo import MEMO_PIECE_BYTES, WordCache
from ledgerfold.llm.prefix_sums import prefix_sums
from ledgerfold.llm.tasks import (
    arrow_schema,
    in_pieces,
    once_per_worker,
    ship_package,
    sanitized_text,
)
from ledgerfold.session import get_shuffle_partitions
from ledgerfold.sources.files import Folder
from ledgerfold.sources.scratch import materialize, scratch_scope
from ledgerfold.sources.stored import BatchTable

_SEGMENT_SCHEMA = "name STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_docs BIGINT, n_tokens BIGINT, id_bytes INT"
_TOKENS_PER_READ = 2**20
_SMALLEST_ID, _LARGEST_ID = -(2**63), 2**63 - 1


class TokenStore:
    """A token store at a path that executors can access through an Arrow file system (local, HDFS, S3 or GCS)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._segments_uri = Folder(spark, f"{path}/segments").uri()
        self._manifest = BatchTable(
            spark, f"{path}/manifest", f"{_SEGMENT_SCHEMA}, start BIGINT"
        )
        ship_package(spark)

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str,
        end_id: int,
        by_word: bool = False,
        segment_tokens: int = 2**26,
    ) -> None:
        """Tokenize and store each full text using a ``tokenizers`` file, without special tokens, appending ``end_id``.

        Null and empty texts are stored as just ``end_id``. Rows with a null ``doc_id`` are dropped. Rows with the same
        ``doc_id`` are all stored, ordered by text, because data mixtures can repeat documents. Writing again atomically
        replaces the content visible to readers and leaves the old files in place.

        ``by_word`` encodes each distinct word once. This is several times faster and produces the same ids for
        tokenizers that split on whitespace and discard it; other tokenizers raise ``ValueError``.
        """
        tokenizer_bytes = Path(tokenizer_path).read_bytes()
        build_encoder = partial(_Encoder, end_id=end_id, by_word=by_word)
        build_encoder(tokenizer_bytes).check()
        get_encoder = once_per_worker(self._spark, build_encoder, tokenizer_bytes)
        schema = f"{_SEGMENT_SCHEMA}, place INT"
        uri = self._segments_uri
        output_schema = arrow_schema(schema)
        chunk_bytes = min(MEMO_PIECE_BYTES, segment_tokens)

        def write_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = in_pieces(batches, chunk_bytes)
            for segment_index, first_chunk in enumerate(chunks):
                segment = _write_segment(
                    uri,
                    itertools.chain([first_chunk], chunks),
                    get_encoder(),
                    segment_tokens,
                )
                yield pa.RecordBatch.from_pylist(
                    [{**segment, "place": segment_index}], output_schema
                )

        texts_df = docs_df.select(
            col("doc_id").cast("bigint"), sanitized_text().alias("text")
        ).filter("doc_id IS NOT NULL")
        sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        with scratch_scope(self._spark):
            segments_df = materialize(
                sorted_df.mapInArrow(write_segments, schema).withColumn(
                    "task", spark_partition_id()
                )
            )
            manifest_df = prefix_sums(segments_df, ["task", "place"], "n_tokens").rows
            self._manifest.append(manifest_df.withColumnRenamed("offset", "start"))

    def segments(self) -> DataFrame:
        """Return the latest manifest, with one row per segment."""
        return self._manifest.read_latest()

    def read(
        self,
        min_doc_id: int = _SMALLEST_ID,
        max_doc_id: int = _LARGEST_ID,
        packed: bool = False,
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset) and ``ids`` for an inclusive ``doc_id`` range.

        ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. Only the
        segments and byte ranges containing the requested documents are read.
        """
        schema = (
            f"doc_id BIGINT, start BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
        )
        uri = self._segments_uri
        output_schema = arrow_schema(schema)
        split_by_doc = ragged.as_blobs if packed else ragged.as_lists

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in (row for batch in batches for row in batch.to_pylist()):
                for doc_ids, offsets, token_ids in _read_segment(
                    uri, segment, min_doc_id, max_doc_id
                ):
                    columns = [
                        doc_ids,
                        segment["start"] + offsets[:-1],
                        split_by_doc(token_ids, offsets - offsets[0]),
                    ]
                    yield pa.record_batch(columns, schema=output_schema)

        segments_df = self.segments().filter(
            (col("last_doc_id") >= min_doc_id) & (col("first_doc_id") <= max_doc_id)
        )
        return segments_df.repartitionByRange(
            get_shuffle_partitions(self._spark), "start"
        ).mapInArrow(read_segments, schema)


class _Encoder:
    """Encodes texts into a flat array of token ids."""

    def __init__(self, tokenizer_bytes: bytes, end_id: int, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._encode = self._encode_by_word if by_word else self._encode_whole
        self._ids_of_words = WordCache(self._encode_words)
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    def check(self) -> None:
        """Validate that ``end_id`` is in range and that the encoding mode matches full-text tokenization."""
        if not 0 <= self._end_id < 2**31:
            raise ValueError("end_id must be between 0 and 2**31 - 1")
        sample = pa.array(
            [" It's one  text,\tof 12 words;\r\n\nand\x0btwo\x0clines . "]
        )
        if not np.array_equal(self._encode(sample)[0], self._encode_whole(sample)[0]):
            raise ValueError(
                "by_word needs a tokenizer that splits at white space and drops it"
            )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
        token_ids, offsets = self._encode(texts)
        return np.insert(token_ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(ids_per_text), ragged.lengths_to_offsets(
            np.array([len(ids) for ids in ids_per_text])
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        token_ids = self._ids_of_words(words.values)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _encode_words(self, words: pa.Array, batch_size: int = 256) -> pa.Array:
        token_ids = [np.empty(0, self.id_type)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), batch_size):
            batch = words[start : start + batch_size].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, self.id_type))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return ragged.as_lists(
            np.concatenate(token_ids), ragged.lengths_to_offsets(np.concatenate(counts))
        )


def _write_segment(
    uri: str, batches: Iterable[pa.RecordBatch], encoder: _Encoder, target_tokens: int
) -> dict:
    """Write batches until ``target_tokens`` is reached or the input ends, and return the segment's manifest row."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    name = uuid.uuid4().hex
    doc_id_chunks, length_chunks, n_tokens = [], [], 0
    with fs.open_output_stream(f"{folder}/{name}.ids") as stream:
        for batch in batches:
            token_ids, counts = encoder(batch["text"])
            stream.write(token_ids)
            doc_id_chunks.append(batch["doc_id"].to_numpy().copy())
            length_chunks.append(counts)
            n_tokens += len(token_ids)
            if n_tokens >= target_tokens:
                break
    doc_ids = np.concatenate(doc_id_chunks)
    for suffix, values in (
        ("bounds", ragged.lengths_to_offsets(np.concatenate(length_chunks))),
        ("docs", doc_ids - doc_ids[0]),
    ):
        with fs.open_output_stream(f"{folder}/{name}.{suffix}") as stream:
            stream.write(EliasFano.encode(values).to_bytes())
    return {
        "name": name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
        "id_bytes": encoder.id_type.itemsize,
    }


def _read_segment(
    uri: str, segment: dict, min_doc_id: int, max_doc_id: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield doc ids, offsets and token ids for a segment's documents in the given range, in size-bounded batches."""
    fs, folder = FileSystem.from_uri(uri)
    stem = f"{folder}/{segment['name']}"
    first_doc_id = segment["first_doc_id"]
    id_bytes = segment["id_bytes"]
    with fs.open_input_file(f"{stem}.docs") as docs_file, fs.open_input_file(
        f"{stem}.bounds"
    ) as bounds_file:
        id_deltas = EliasFano.from_bytes(docs_file.read())
        bounds = EliasFano.from_bytes(bounds_file.read())
    start = bisect.bisect_left(id_deltas, min_doc_id - first_doc_id)
    end = bisect.bisect_right(id_deltas, max_doc_id - first_doc_id)

    with fs.open_input_file(f"{stem}.ids") as ids_file:
        if ids_file.size() != segment["n_tokens"] * id_bytes:
            raise OSError(
                f"{stem}.ids doesn't have the length that the manifest states"
            )
        while start < end:
            batch_end = bisect.bisect_left(
                bounds, bounds[start] + _TOKENS_PER_READ, start + 1, end
            )
            offsets = bounds.select(start, batch_end + 1).view(np.int64)
            buffer = ids_file.read_at(
                (offsets[-1] - offsets[0]) * id_bytes, offsets[0] * id_bytes
            )
            token_ids = np.frombuffer(buffer, f"<u{id_bytes}").astype("<i4")
            yield id_deltas.select(start, batch_end).view(
                np.int64
            ) + first_doc_id, offsets, token_ids
            start = batch_end
