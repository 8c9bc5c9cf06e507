"""Small-file I/O through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems on which rename is atomic and never overwrites the destination.
_EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss", "ofs")


class Folder:
    """A directory on HDFS, an object store or the local disk. Existing files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path_type(self.path))
        return self

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._system.globStatus(self._child(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def size(self, name: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def modified(self, name: str) -> int:
        """Return the modification time of a file or directory in epoch milliseconds."""
        return self._system.getFileStatus(self._child(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the destination exists or the rename fails."""
        self._system.mkdirs(self._child(new_name).getParent())
        if self.exists(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file. If concurrent writers use the same name, one succeeds and the rest raise.

        Raises ``OSError`` if the file system cannot guarantee this through a hard link, rename or conditional write.
        """
        scheme = self._system.getScheme()
        temp_name = f".{uuid.uuid4().hex}.tmp"
        if scheme == "file":
            self._write(self._system.create(self._child(temp_name), False), text)
            os.link(
                *[
                    self._child(file_name).toUri().getPath()
                    for file_name in (temp_name, name)
                ]
            )
            self._system.delete(self._child(temp_name), False)
        elif scheme in _EXCLUSIVE_RENAME_SCHEMES:
            self._write(self._system.create(self._child(temp_name), False), text)
            self.move(temp_name, name)
        elif scheme != "s3a":
            raise OSError(
                f"{scheme} cannot create a file exclusively, so two jobs could overwrite each other"
            )
        else:
            builder = self._system.createFile(self._child(name)).must(
                "fs.option.create.conditional.overwrite", True
            )
            try:
                self._write(builder.build(), text)
            except Py4JJavaError as error:
                if not self.exists(name):
                    raise
                raise FileExistsError(f"{self.path}/{name}") from error

    @staticmethod
    def _write(stream, text: str) -> None:
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")
