"""File operations on any Hadoop-compatible file system, using the session's Hadoop client."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 2**20


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._spark = spark
        self._to_path = self._hadoop_class("Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._to_path(self.path).getFileSystem(self._conf)

    def exists(self) -> bool:
        """Return whether a directory or file exists at this exact path."""
        return self._fs.exists(self._to_path(self.path))

    def find(self, pattern: str) -> list[str]:
        """List paths under this directory that match a pattern with ``*`` and ``?``. The base path is literal."""
        paths = [self._to_path(self.path)] if self.exists() else []
        for segment in pattern.split("/"):
            entries = (
                status.getPath()
                for path in paths
                for status in self._fs.listStatus(path)
            )
            paths = [
                entry for entry in entries if fnmatchcase(entry.getName(), segment)
            ]
        return [path.toString() for path in paths]

    def filled_files(self, pattern: str) -> list[str]:
        """List the non-empty files that match a full-path glob pattern on this directory's file system."""
        matches = self._fs.globStatus(self._to_path(pattern)) or ()
        return [
            match.getPath().toString()
            for match in matches
            if match.isFile() and match.getLen()
        ]

    def read(self, path: str) -> bytes:
        """Read a small file from this directory's file system."""
        stream = self._fs.open(self._to_path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of this directory's entries that match a glob pattern."""
        return [path.rpartition("/")[2] for path in self.find(pattern)]

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().toASCIIString()

    def write(self, name: str, content: bytes) -> str:
        """Write a small file and return its path. The file must not already exist."""
        stream = self._fs.create(self._to_path(f"{self.path}/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.path}/{name}"

    def concatenate(self, name: str, sources: Iterable[str]) -> str:
        """Stream ``sources`` in order into one file and return its path. The file must not already exist."""
        copy_bytes = self._spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(
            self._fs.create(self._to_path(f"{self.path}/{name}"), False)
        ) as output_stream:
            for source in sources:
                with closing(self._fs.open(self._to_path(source))) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)
        return f"{self.path}/{name}"

    def move_in(self, source: str, name: str, replace: bool = False) -> None:
        """Move ``source`` to ``name`` in a single rename. Fails if the target exists, unless ``replace`` is set."""
        source_path = self._to_path(source)
        target_path = self._to_path(f"{self.path}/{name}")
        if not self._fs.exists(target_path):
            if not self._fs.rename(source_path, target_path):
                raise OSError(f"could not move {source} to {self.path}/{name}")
        elif replace and self._fs.getFileStatus(target_path).isFile():
            rename_enum = self._hadoop_class("Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop_class("FileContext").getFileContext(
                self._fs.getUri(), self._conf
            )
            file_context.rename(source_path, target_path, options)
        else:
            raise FileExistsError(f"{self.path}/{name} already exists")

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[Folder]:
        """Yield a new subdirectory that is deleted when the block exits. Spark's readers skip the default prefix."""
        folder = self._new_subfolder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(self._to_path(folder.path), True)

    def staging_until_exit(self, prefix: str) -> Folder:
        """Create a subdirectory that is deleted when the application exits."""
        folder = self._new_subfolder(prefix)
        self._fs.deleteOnExit(self._to_path(folder.path))
        return folder

    def _new_subfolder(self, prefix: str) -> Folder:
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._to_path(path))
        return Folder(self._spark, path)

    def _hadoop_class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")
