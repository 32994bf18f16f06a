"""Small-file and folder utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("Path")

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def existing(self, folder: str, names: Sequence[str]) -> set[str]:
        """Return the subset of `names` that exist in `folder`."""
        fs, hadoop_path = self._locate(f"{folder}/{{{','.join(names)}}}")
        matches = fs.globStatus(hadoop_path) or []
        return {matches[index].getPath().getName() for index in range(len(matches))}

    def subfolders(self, folder: str) -> list[str]:
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path)
        return sorted(
            entry.getPath().toString() for entry in entries if entry.isDirectory()
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob, or None if nothing matches."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file, raising FileExistsError if it already exists."""
        fs, temp_path = self._locate(f"{path}.{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        context = self._hadoop("FileContext").getFileContext(
            fs.getUri(), self._configuration
        )
        gateway = self._spark.sparkContext._gateway
        no_overwrite = gateway.new_array(self._hadoop("Options$Rename"), 0)
        try:
            context.rename(temp_path, self._path(path), no_overwrite)
        except Py4JJavaError as error:
            if fs.exists(self._path(path)):
                raise FileExistsError(path) from error
            raise

    def create_folder(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return path

    def folder_until_exit(self, parent: str) -> str:
        """Create a temporary folder that is deleted when the Spark application exits."""
        path = self.create_folder(f"{parent}/scratch-{uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder that is deleted when the context exits."""
        path = self.create_folder(f"{parent}/scratch-{uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)
