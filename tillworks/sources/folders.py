"""Read and write small text files on any file system that the Spark session can access."""

import re
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, on any supported storage backend."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's normalized, fully qualified URI."""
        return self._files.makeQualified(self._root).toString()

    def depth(self) -> int:
        """Return the number of components in the fully qualified path."""
        return self._files.makeQualified(self._root).depth()

    def is_file(self) -> bool:
        """Return whether the path refers to a file rather than a directory."""
        return self._files.isFile(self._root)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._hadoop_path(self._root, pattern))
        ]

    def read(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Fails if the file already exists.

        With two concurrent writers, one is guaranteed to fail only if rename is atomic and refuses to overwrite, as
        on HDFS. Object stores lack that guarantee, so there the caller must ensure a single writer at a time.
        """
        temp_path = self._hadoop_path(self._root, f"_unfinished-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._root, name)
        ):
            raise FileExistsError(f"{self.uri()}/{name} was written by another run")

    def rename_files(self, pattern: str, template: str) -> None:
        """Rename each file whose full name matches the regex ``pattern``, expanding group references in ``template``."""
        for status in self._files.listStatus(self._root):
            match = re.fullmatch(pattern, status.getPath().getName())
            if match and not self._files.rename(
                status.getPath(), self._hadoop_path(self._root, match.expand(template))
            ):
                raise OSError(f"{self.uri()}/{match[0]} could not be renamed")
