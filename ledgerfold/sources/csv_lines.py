"""Split CSV files into numbered records, reading large files in parallel.

Spark's built-in ``multiLine`` mode reads each file in a single task, and one unbalanced quote can corrupt the
records after it. This module reads each input split as plain lines instead. A line with an unclosed quoted cell is
merged with the following lines only if they close it correctly; otherwise it remains a single malformed record.
"""

from __future__ import annotations

import posixpath
import re
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    first,
    format_string,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerfold.functions.csv_text import Dialect, is_well_formed, split_records
from ledgerfold.sources.files import Folder, escape_glob
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.tables import file_stream
from ledgerfold.sources.text_output import PUBLISHING, STATUS_SUFFIX

SPLIT_KEYS = ["file_path", "split"]
# Lines are reassembled in chunks to limit the amount of text in a single row.
CHUNK_LINES = 8192
MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

# Spark skips these names. Other dot files are in-progress uploads, and marker files contain no records.
_HIDDEN_FILE_PATTERN = re.compile(
    r"_[^=]*|\.[^_].*\.csv(\.gz|\.bz2)?", re.IGNORECASE | re.DOTALL
)
_MARKER_FILE_PATTERN = re.compile(rf"_SUCCESS|.*{re.escape(STATUS_SUFFIX)}")

_CHUNK_KEYS = [*SPLIT_KEYS, "chunk"]
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def scan_lines(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Read the lines under ``path`` as ``file_path``, ``split`` (the input split's byte offset) and ``text``.

    ``path`` is treated as a literal file or directory if it exists, and as a glob pattern otherwise.
    """
    lines = _read_lines(spark, _with_fixed_splits(spark).read, path, dialect)
    # A union uses the session of its first DataFrame, while a scan keeps the split settings of its own session.
    return spark.createDataFrame([], lines.schema).limit(0).union(lines)


def stream_lines(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Stream whole files with the ``scan_lines`` schema, processing each file name once regardless of file age."""
    return _read_lines(
        spark,
        file_stream(spark).options(fileNameOnly=True, maxFileAge="36500d"),
        path,
        dialect,
    )


def check_readable(spark: SparkSession, path: str) -> None:
    """Raise ``OSError`` if reading ``path`` would silently skip an input file or load a partially published report."""
    folder = Folder(spark, path)
    pattern = _pattern(spark, path).rstrip("/")
    parent, slash, name_pattern = pattern.rpartition("/")
    children = set(folder.filled_files(f"{pattern}/[_.]*"))
    # A file system root, such as s3a://bucket, has no siblings.
    siblings = (
        set()
        if parent.endswith(":/")
        else set(folder.filled_files(f"{parent}{slash}[_.]*"))
    )
    for file in sorted(children | siblings):
        name = posixpath.basename(file)
        is_requested = file in children or fnmatchcase(name, name_pattern)
        if (
            is_requested
            and _HIDDEN_FILE_PATTERN.fullmatch(name)
            and not _MARKER_FILE_PATTERN.fullmatch(name)
        ):
            raise OSError(
                f"Spark can't read {file}, because its name starts with {name[0]!r}; rename it"
            )
        status_applies = is_requested or name_pattern.startswith(
            ("*", f"{name[1:].removesuffix(STATUS_SUFFIX)}-")
        )
        if (
            name.endswith(STATUS_SUFFIX)
            and status_applies
            and folder.read(file) == PUBLISHING
        ):
            raise OSError(
                f"{file} says that the files beside it are half published; run their job again"
            )


def assemble_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Assemble freshly scanned lines into records with ``file_path``, ``split``, ``position`` and ``raw_line``.

    Positions are consecutive within a split. Only files with a line that ends inside a quoted cell are shuffled.
    """
    records = lines.withColumn("position", monotonically_increasing_id())
    text = col("text")
    if dialect.multiline and _line_separator(dialect) == "\n":
        multiline_files = materialize(
            lines.filter(_opens_quoted_cell(text, dialect))
            .select("file_path")
            .distinct()
        )
        if not multiline_files.isEmpty():
            chunks = _assign_chunks(
                records.join(multiline_files, "file_path", "semi"), dialect
            )
            records = records.join(multiline_files, "file_path", "anti").unionByName(
                materialize(_merge_multiline_records(chunks, dialect))
            )
    return records.select(
        *SPLIT_KEYS, "position", _strip_trailing_cr(text, dialect).alias("raw_line")
    )


def describe_splits(records: DataFrame) -> DataFrame:
    """Return ``file_name``, ``header_line`` and the inputs to ``line_no`` per split of ``assemble_records`` output."""
    splits = records.groupBy(*SPLIT_KEYS).agg(
        count("*").alias("records"),
        F.min("position").alias("start"),
        expr("min_by(IF(split = 0, raw_line, NULL), position)").alias("first_line"),
    )
    cumulative_window = (
        Window.partitionBy("file_path").orderBy("split").rowsBetween(*_CUMULATIVE_FRAME)
    )
    # Paths are URIs, so a plus sign is literal and must not be decoded as a space.
    file_name = expr(
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
    )
    return splits.select(
        *SPLIT_KEYS,
        file_name.alias("file_name"),
        first("first_line").over(cumulative_window).alias("header_line"),
        "start",
        "records",
        (F.sum("records").over(cumulative_window) - col("records")).alias(
            "records_before"
        ),
    )


def line_no() -> Column:
    """Compute a record's number from its joined split metadata. Fails if its position is outside the split's range."""
    index = expr("position - start")
    error = raise_error(
        format_string(
            "%s or the way it is split changed while it was being read", "file_path"
        )
    )
    return when(
        index.between(0, col("records") - 1), col("records_before") + index + 1
    ).otherwise(error)


def _read_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    dialect: Dialect,
) -> DataFrame:
    check_readable(spark, path)
    return reader.text(
        _pattern(spark, path), lineSep=_line_separator(dialect)
    ).selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split",
        "value AS text",
    )


def _pattern(spark: SparkSession, path: str) -> str:
    return escape_glob(path) if Folder(spark, path).exists() else str(path)


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with deterministic input splits, so that line positions are stable across scans.

    By default, Spark sizes splits by the current core count, which changes as executors are added or removed.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    if cloned_session.conf.get(MIN_SPLITS_SETTING, None) is None:
        cloned_session.conf.set(
            MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism
        )
    return cloned_session


def _record_boundary_flag(text: Column, dialect: Dialect) -> Column:
    """Flag whether a line can open or close a multiline record, or return null if it could be an interior line."""
    quote = lit(dialect.quote)
    may_be_interior = ~text.contains(dialect.quote) | is_well_formed(
        concat(quote, text, quote), dialect
    )
    closes = is_well_formed(concat(quote, _strip_trailing_cr(text, dialect)), dialect)
    return when(
        ~may_be_interior,
        struct(
            _opens_quoted_cell(text, dialect).alias("opens"), closes.alias("closes")
        ),
    )


def _assign_chunks(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Assign each line a ``split`` and ``chunk`` so that no record spans two chunks.

    If a record may cross a chunk boundary, the lines up to the end of that record move to the preceding chunk.
    """
    lines = lines.withColumn("chunk", expr(f"position DIV {CHUNK_LINES}"))
    boundary_position = "IF(edge IS NULL, NULL, position)"
    chunks = (
        lines.withColumn("edge", _record_boundary_flag(col("text"), dialect))
        .groupBy(*_CHUNK_KEYS)
        .agg(
            expr(f"min_by(edge.closes, {boundary_position})").alias("starts_closing"),
            expr(f"max_by(edge.opens, {boundary_position})").alias("ends_open"),
            # A boundary line that opens no quoted cell always ends a record, regardless of the preceding lines.
            expr("min(IF(NOT edge.opens, position, NULL))").alias("settled_at"),
        )
        .withColumn("home", struct("split", "chunk"))
    )
    file_window = Window.partitionBy("file_path")
    preceding = file_window.orderBy("home").rowsBetween(*_PRECEDING_FRAME)
    remaining = file_window.orderBy(desc("home")).rowsBetween(*_CUMULATIVE_FRAME)
    spans_boundary = last("ends_open", True).over(preceding) & last(
        "starts_closing", True
    ).over(remaining)
    boundaries = chunks.withColumn("cuts_record", coalesce(spans_boundary, lit(False)))
    candidate_chunk = expr("IF(NOT cuts_record OR settled_at IS NOT NULL, home, NULL)")
    boundaries = boundaries.withColumn(
        "receiver", F.max(candidate_chunk).over(preceding)
    )
    reassignments = materialize(
        boundaries.filter("cuts_record").select(*_CHUNK_KEYS, "settled_at", "receiver")
    )

    target_chunk = expr(
        "IF(receiver IS NULL OR position > settled_at, struct(split, chunk), receiver)"
    )
    assigned = lines.join(reassignments, _CHUNK_KEYS, "left").withColumn(
        "home", target_chunk
    )
    return assigned.select(
        "file_path", "home.*", struct("split", "position", "text").alias("line")
    )


def _merge_multiline_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse each chunk's text into records and number them within their split, using a single shuffle."""
    text = concat(array_join(sort_array(collect_list("line"))["text"], "\n"), lit("\n"))
    chunks = (
        lines.repartition(*SPLIT_KEYS)
        .groupBy(*_CHUNK_KEYS)
        .agg(split_records(text, dialect).alias("records"))
    )
    preceding = (
        Window.partitionBy(*SPLIT_KEYS).orderBy("chunk").rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        chunks.withColumn(
            "start", coalesce(F.sum(size("records")).over(preceding), lit(0))
        )
        .select(*SPLIT_KEYS, "start", posexplode("records").alias("index", "text"))
        .selectExpr(*SPLIT_KEYS, "start + index AS position", "text")
    )


def _opens_quoted_cell(text: Column, dialect: Dialect) -> Column:
    return text.contains(dialect.quote) & is_well_formed(
        concat(text, lit(dialect.quote)), dialect
    )


def _strip_trailing_cr(text: Column, dialect: Dialect) -> Column:
    if _line_separator(dialect) != "\n":
        return text
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _line_separator(dialect: Dialect) -> str:
    return "\n" if dialect.terminator == "\r\n" else dialect.terminator
