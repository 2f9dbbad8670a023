"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so any path that Spark can read is supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path. Spark readers treat every path as a glob pattern; writers don't."""
    return re.sub(r"([*?\[\]{}])", r"\\\1", path)


class SharedPath:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._path).getLen()

    def mounted_at(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def children(self, prefix: str) -> list["SharedPath"]:
        """List the directory entries whose names start with ``prefix``."""
        paths = (
            status.getPath() for status in self._file_system.listStatus(self._path)
        )
        return [
            SharedPath(self._spark, path.toString())
            for path in paths
            if path.getName().startswith(prefix)
        ]

    def names_from_last(self) -> Iterator[str]:
        """Return the names of the files or directories matching this path as a glob pattern, in descending order."""
        statuses = self._file_system.globStatus(self._path) or []
        return (status.getPath().getName() for status in reversed(statuses))

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_at_once(self, text: str) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(".draft")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._file_system.rename(temp_path, self._path):
            raise OSError(f"Could not create {self._path}")

    def create_from(self, parts: Sequence["SharedPath"]) -> None:
        """Create this file by concatenating non-empty part files from the same directory, which may delete them.

        HDFS only relinks their blocks. On storage without concat support, bytes are streamed through a small buffer.
        """
        first_part, *remaining_parts = parts
        if remaining_parts and self._file_system.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        ):
            path_class = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
            sources = self._spark.sparkContext._gateway.new_array(
                path_class, len(remaining_parts)
            )
            for index, part in enumerate(remaining_parts):
                sources[index] = part._path
            self._file_system.concat(first_part._path, sources)
            first_part.rename(self)
            return
        with closing(self._file_system.create(self._path, False)) as sink:
            for part in parts:
                with closing(self._file_system.open(part._path)) as source:
                    source.transferTo(sink)

    def rename(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, raising ``OSError`` on failure."""
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not create {target._path}")

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory and cancel any pending deletion on exit."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
