"""File operations missing from Spark's DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_NOTE_FILE = "note"
_PARALLEL_READS = 16


class Folder:
    """A directory on the Hadoop file system resolved from its path. Methods take relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if none match."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def names(self, pattern: str, below: str = ".") -> list[str]:
        """List the names matching a glob pattern in subdirectory ``below``; empty if it is missing."""
        if not self.exists(below):
            return []
        statuses = self._fs.listStatus(
            self._child(below), self._hadoop.GlobFilter(pattern)
        )
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def swap_in(self, name: str, text: str) -> None:
        """Atomically overwrite a small file, so readers see either the old or the new content."""
        # Skip the checksum sidecar file, because replacing it would take a second rename.
        fs = self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not fs.rename(temp_path, target_path):
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), fs.getConf()
            )
            file_context.rename(temp_path, target_path, options)

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename a directory written by this run. The destination must not exist."""
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"{self / name} could not be renamed to {new_name}.")

    def read_note(self, name: str) -> str:
        """Read a metadata entry written by :meth:`create_note`."""
        return self.read_text(f"{name}/{_NOTE_FILE}")

    def create_note(self, name: str, text: str) -> None:
        """Atomically create a small metadata entry under a new name.

        The entry is a directory holding one file. On some file systems a file rename overwrites
        its destination, but a directory rename never does, so only one concurrent writer succeeds.

        Raises:
            FileExistsError: The name already exists.
        """
        temp_dir = posixpath.join(posixpath.dirname(name), f"draft-{uuid.uuid4().hex}")
        with closing(
            self._fs.create(self._child(f"{temp_dir}/{_NOTE_FILE}"), False)
        ) as stream:
            stream.write(text.encode())
        published = not self.exists(name) and self._fs.rename(
            self._child(temp_dir), self._child(name)
        )
        if not published or self.read_note(name) != text:
            self.remove(temp_dir)
            raise FileExistsError(self / name)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def remove(self, name: str) -> None:
        """Recursively delete a directory. Only pass names generated and written by this run."""
        self._fs.delete(self._child(name), True)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named directory that is deleted on application exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return self / name


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Read only the first non-blank line of each text file, decompressing if needed."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codecs = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)
    hadoop_path = hadoop.fs.Path
    java_io = spark._jvm.java.io
    buffered_reader = java_io.BufferedReader
    stream_reader = java_io.InputStreamReader

    def read_first_line(file_path: str) -> str | None:
        path = hadoop_path(file_path)
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codecs.getCodec(path)
        reader = buffered_reader(
            stream_reader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        )
        with closing(reader):
            return next(filter(str.strip, iter(reader.readLine, None)), None)

    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        return list(pool.map(read_first_line, paths))
