"""Basic file operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(root).toString()

    def names(self, subdir: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        dir_path = self._resolve(subdir)
        if not self._files.exists(dir_path):
            return []
        return [entry.getPath().getName() for entry in self._files.listStatus(dir_path)]

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        """Return whether an entry is a file rather than a directory."""
        return self._files.getFileStatus(self._resolve(name)).isFile()

    def size(self, name: str) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._resolve(name)).getLen()

    def version(self, name: str) -> str:
        """Return a fingerprint of size and modification time, used to detect rewritten files."""
        status = self._files.getFileStatus(self._resolve(name))
        return f"{status.getLen()}-{status.getModificationTime()}"

    def date_in_order(self, names: Sequence[str]) -> None:
        """Reassign the files' modification times so they strictly increase in the given order."""
        paths = [self._resolve(name) for name in names]
        mtimes = sorted(
            self._files.getFileStatus(path).getModificationTime() for path in paths
        )
        for path, mtime in zip(
            paths, accumulate(mtimes, lambda prev, curr: max(prev + 1, curr))
        ):
            self._files.setTimes(path, mtime, -1)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
