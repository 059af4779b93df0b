"""Publish lines as text files with explicit file names.

Files are written to a staging directory and renamed into place only when all are complete. While a multi-file output
is being renamed, a status file marks it as in progress, so readers can distinguish partial from complete output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ledgerfold.operators.rows import union_by_name
from ledgerfold.operators.skew import estimate_salt_buckets
from ledgerfold.sources.files import Folder
from ledgerfold.sources.scratch import materialize

STATUS_SUFFIX = ".status"
PUBLISHING = b"publishing\n"
COMPLETE = b"complete\n"
BLOCK_LINES = 4096


def presort_lines(lines: DataFrame, terminator: str) -> DataFrame:
    """Presort rows of ``file``, ``place`` and ``line`` to reduce the sort cost for each file's single writer task.

    Lines of large files are sorted in parallel and concatenated into numbered blocks, so the writer only has to
    order the blocks. ``lines`` is evaluated more than once.
    """
    salt_buckets = estimate_salt_buckets(lines, ["file"])
    if salt_buckets is None:
        return lines
    sorted_df = (
        lines.filter(salt_buckets > 1)
        .repartitionByRange("file", "place")
        .sortWithinPartitions("file", "place")
    )
    numbered_df = materialize(
        sorted_df.select(
            "file", monotonically_increasing_id().alias("position"), "line"
        )
    )
    block_text = array_join(
        sort_array(collect_list(struct("position", "line")))["line"], terminator
    )
    blocks = numbered_df.groupBy(
        "file", expr(f"position DIV {BLOCK_LINES} AS block")
    ).agg(block_text.alias("line"))
    return union_by_name([lines.filter(salt_buckets == 1), blocks]).select(
        "file", struct("block", "place").alias("place"), "line"
    )


def publish_sorted(
    lines: DataFrame, folder: Folder, name: str, terminator: str
) -> None:
    """Write every ``line`` to the single file ``name``, ordered by ``place``. ``lines`` is evaluated more than once.

    Each task sorts and writes one range partition as a numbered part file, and the parts are then concatenated.
    """
    with folder.staging() as staging:
        writer = (
            lines.orderBy("place").select("line").write.option("maxRecordsPerFile", 0)
        )
        writer.text(f"{staging.path}/parts", compression="none", lineSep=terminator)
        parts = sorted(
            staging.find("parts/part-*"),
            key=lambda part: int(part.rpartition("/")[2].split("-")[1]),
        )
        if not parts:
            raise OSError(f"no part was written for {folder.path}/{name}")
        folder.move_in(staging.concatenate("whole", parts), name, replace=True)


def publish_files(
    lines: DataFrame,
    folder: Folder,
    terminator: str,
    get_file_name: Callable[[str], str] = str,
    expected_count: int | None = None,
    status_of: str | None = None,
) -> None:
    """Write the lines of each ``file``, ordered by ``place``. All rows of a file must be in one partition.

    If ``expected_count`` is set, nothing is published unless the file count matches.
    ``status_of`` is the base name of the status file.
    """
    sorted_df = lines.sortWithinPartitions("file", "place").select("file", "line")
    with folder.staging() as staging:

        def write_status(status: bytes) -> None:
            if status_of is not None:
                staged_path = staging.write(status.decode().strip(), status)
                folder.move_in(
                    staged_path,
                    f"_{status_of}{STATUS_SUFFIX}".replace("=", "-"),
                    replace=True,
                )

        writer = sorted_df.write.partitionBy("file").option("maxRecordsPerFile", 0)
        writer.text(f"{staging.path}/files", compression="none", lineSep=terminator)
        parts = staging.find("files/file=*/part-*")
        names = [
            get_file_name(part.split("/")[-2].removeprefix("file=")) for part in parts
        ]
        if len(set(names)) != len(names) or expected_count not in (None, len(names)):
            raise OSError(
                f"{len(names)} files were written for {folder.path}, not one for each of {expected_count}"
            )
        write_status(PUBLISHING)
        for part, name in zip(parts, names):
            folder.move_in(part, name, replace=True)
        write_status(COMPLETE)
