"""File system utilities for any storage that Spark can access."""

import os
import re
import tempfile
import uuid
from collections.abc import Iterable
from contextlib import suppress
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers treat it literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def uri_to_path(uri: str) -> str:
    """Convert an input file URI reported by Spark to the path format used by `Folder`."""
    return re.sub(r"\A(\w+):///", r"\1:/", unquote(uri))


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Read exactly the given Parquet files. Paths are sent to the JVM as one string to avoid a Py4J call per path."""
    java_paths = spark._jvm.java.util.regex.Pattern.compile("\0").split(
        "\0".join(map(escape_glob, paths))
    )
    return DataFrame(spark.read.schema(schema)._jreader.parquet(java_paths), spark)


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._spark = spark
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._child(""))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path `name`."""
        return self._system.exists(self._child(name))

    def file_count(self) -> int:
        """Count the files at this path recursively."""
        return self._system.getContentSummary(self._child("")).getFileCount()

    def data_files(self) -> dict[str, int]:
        """Return the full path and size in bytes of every file at or below this path that Spark would read.

        Spark lists the files without opening them, using the executors if there are many directories.
        """
        files_df = self._spark.read.load(
            escape_glob(self.path), "binaryFile", recursiveFileLookup=True
        )
        return dict(sorted(files_df.select("path", "length").coalesce(1).collect()))

    def row_groups(self) -> int:
        """Return the row group count of the Parquet file at this path, which caps its read parallelism."""
        reader = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        return (
            reader.readFooter(self._system.getConf(), self._child(""))
            .getBlocks()
            .size()
        )

    def first_match(self, pattern: str) -> str | None:
        """Return the name of the first entry matching a relative glob pattern, or `None` if nothing matches."""
        matches = self._system.globStatus(
            self._to_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[0].getPath().getName() if matches else None

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename an entry. `new_name` must not already exist."""
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {self.path}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def put_text(self, name: str, text: str) -> bool:
        """Atomically create a small file. If it already exists, leave it unchanged and return `False`."""
        if self.path.startswith("file:"):
            with suppress(OSError):
                return _write_via_hard_link(
                    Path(self.path.removeprefix("file:"), name), text
                )
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._system.rename(temp_path, self._child(name))


def _write_via_hard_link(target: Path, text: str) -> bool:
    """Atomically create `target` with a hard link, returning `False` if it already exists.

    On a mounted disk, a rename would overwrite a concurrent writer's file; a hard link, where supported, fails instead.
    """
    target.parent.mkdir(parents=True, exist_ok=True)
    with tempfile.NamedTemporaryFile(dir=target.parent, prefix=".") as temp_file:
        temp_file.write(text.encode())
        temp_file.flush()
        os.fchmod(temp_file.fileno(), 0o644)
        os.fsync(temp_file.fileno())
        try:
            target.hardlink_to(temp_file.name)
        except FileExistsError:
            return False
    return True
