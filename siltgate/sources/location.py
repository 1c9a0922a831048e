"""Paths and file system utilities for operations outside Spark's DataFrame API."""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from siltgate.session import pin, small_tasks

# Duplicate rows compress so well that splitting by size alone would give one read task millions.
_ROWS_PER_FILE = 500_000


class Location:
    """A file or directory, accessed through the same Hadoop ``FileSystem`` API that Spark uses."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = self._files.makeQualified(self._to_path(path)).toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path())

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path())
        )

    def contents(self) -> dict | None:
        """Return a fingerprint of this directory, or None if it does not exist.

        It holds a hash of the Parquet file ``names`` and the total size in ``bytes``. Spark uses
        unique file names for every write, so a rewrite of the same size is detected too. Files
        being copied under a temporary name are excluded from the hash.
        """
        if not self.exists():
            return None
        parquet_names = "/".join(
            name for name in self.names() if name.endswith(".parquet")
        )
        return {
            "names": hashlib.sha256(parquet_names.encode()).hexdigest()[:16],
            "bytes": self._files.getContentSummary(self._path()).getLength(),
        }

    def write_apart(self, df: DataFrame, partition_col: Column) -> dict[str, str]:
        """Write partitioned by ``partition_col`` in one job and return directory names by value.

        There is no shuffle, so a skewed partition is still written by many tasks. A task with few
        partition values writes straight to its files without sorting, regardless of row count.
        """
        writer = df.withColumn("_part", partition_col).write.option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        with small_tasks(df.sparkSession):
            writer.partitionBy("_part").parquet(self.uri)
        return {
            name.removeprefix("_part="): name for name in self.names() if "=" in name
        }

    def read_json(self) -> Any:
        """Read and parse this JSON file. Intended for small files."""
        stream = self._files.open(self._path())
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a value to this path as JSON. Fails if the file already exists."""
        stream = self._files.create(self._path(), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path())

    def move_to(self, target: "Location") -> None:
        """Move this file or directory. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path(), target._path()):
            raise OSError(f"Could not move {self} to {target}")

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a new hidden staging path in this directory, deleting any leftovers on exit."""
        staging_path = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._files.delete(staging_path._path(), True)

    @contextmanager
    def holding(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that materializes DataFrames to staging files, deleted on exit."""
        with self.staging() as staging_dir:
            yield lambda df: pin(df, (staging_dir / uuid.uuid4().hex).uri)

    def _path(self):
        return self._to_path(self.uri)
