"""File system operations that jobs need beyond Spark's readers and writers."""

import re
import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class Storage:
    """A wrapper around the Hadoop FileSystem API that takes string paths and uses the session's credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Fetch the listing as a single string to avoid several Py4J calls per entry.
        entries = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(entries).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def partition_values(self, dataset_path: str) -> list[str]:
        """Return the partition values from a dataset's top-level `column=value` directories."""
        return [
            name.partition("=")[2] for name in self.names(dataset_path) if "=" in name
        ]

    def count_partitions(self, dataset_path: str, levels: int) -> int:
        """Count a dataset's leaf `column=value` directories, including empty ones."""
        fs, pattern = self.locate(dataset_path + "/*=*" * levels)
        return len(fs.globStatus(pattern)) if levels else 0

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def depth(self, path: str) -> int:
        """Return the depth of the path from the file system root."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).depth()

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        fs, hadoop_path = self.locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def mark(self, path: str) -> None:
        """Create an empty marker file."""
        fs, hadoop_path = self.locate(path)
        fs.createNewFile(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file via a temporary file, so that readers never see a partial write."""
        fs, temp_path = self.locate(f"{path}.draft")
        with closing(fs.create(temp_path)) as stream:
            stream.write(text.encode())
        self.move(f"{path}.draft", path)

    def once(self, marker_path: str, step: Callable[[], object]) -> None:
        """Run an idempotent step unless its completion marker already exists."""
        if not self.exists(marker_path):
            step()
            self.mark(marker_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        fs, destination = self.locate(target)
        if fs.exists(destination):
            raise FileExistsError(target)
        fs.mkdirs(destination.getParent())
        if not fs.rename(self._path(source), destination):
            raise OSError(f"Cannot move {source} to {target}")


class WorkFolder:
    """A uniquely named temporary directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = Storage(spark).locate(self.path)
        self._system.mkdirs(self._location)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)
