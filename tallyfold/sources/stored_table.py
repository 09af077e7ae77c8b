"""Versioned Parquet tables that stay readable if a job fails mid-write."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lit, rank
from pyspark.sql.types import StructType

from tallyfold.operators.joins import join_null_safe

_FOLDER_NAME_PATTERN = re.compile(r"stored_as=(\d{9})-(full|upsert|append)(?:-(\w+))?")
# Parquet readers ignore directories whose names start with an underscore.
_RETIRED_MARKER = "_retired"

# Directories written by this process, which are the only ones it may delete.
_owned_folders: set[str] = set()


class Partitioning(NamedTuple):
    """A table's partition ``column`` and ``schema``.

    The schema is explicit because an empty partitioned write leaves no file to infer it from.
    """

    column: str
    schema: StructType | str


class _Write(NamedTuple):
    number: int
    kind: str
    tag: str
    path: str


class StoredTable:
    """A single-writer table stored as versioned Parquet directories under ``path``.

    Each write goes to a new directory and is committed only once Spark adds its ``_SUCCESS``
    marker, so nothing is overwritten and uncommitted writes are ignored. A ``full`` write is a
    snapshot that supersedes all earlier writes, an ``upsert`` replaces rows with matching
    ``keys``, and an ``append`` adds rows to a table without keys. A write can carry a ``tag``
    that identifies its inputs.

    Superseded directories are deleted if this process wrote them, and otherwise moved to
    ``_retired``. ``keep_previous`` defers this cleanup by one snapshot so active readers can
    finish. With it disabled and no upserts, ``path`` is a plain Parquet table with an extra
    ``stored_as`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partitioning: Partitioning | None = None,
        keep_previous: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partitioning = partitioning
        self.keep_previous = keep_previous
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._finished_bytes: dict[_Write, int] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._current())

    def tag(self) -> str | None:
        """Return the tag of the latest commit, or None if there are no commits."""
        commits = self._current()
        return commits[-1].tag if commits else None

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit.

        If ``partitions_of`` is given, read only the partitions that its rows belong to.
        """
        commits = self._current()
        if not commits:
            raise FileNotFoundError(f"No finished table in {self.path}.")
        reader = self.spark.read
        partition_filter = lit(True)
        if self.partitioning:
            reader = reader.schema(self.partitioning.schema)
        if partitions_of is not None:
            column = self.partitioning.column
            partition_filter = col(column).isin(
                partitions_of.agg(collect_set(column)).first()[0]
            )
        snapshot = reader.parquet(commits[0].path).filter(partition_filter)
        if len(commits) == 1:
            return snapshot
        if commits[-1].kind == "upsert" and not self.keys:
            raise ValueError(
                f"The table in {self.path} holds upserts; give its keys to read it."
            )
        reader = self.spark.read.schema(snapshot.schema).option("basePath", self.path)
        changes = reader.parquet(*(write.path for write in commits[1:])).filter(
            partition_filter
        )
        if self.keys:
            snapshot = join_null_safe(
                snapshot, changes.select(*self.keys), self.keys, "left_anti"
            )
        if self.keys and len(commits) > 2:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("stored_as"))
            )
            changes = (
                changes.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
            )
        return snapshot.unionByName(changes.drop("stored_as"))

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents with ``df`` and read back the new snapshot."""
        previous_commits = self._current()
        write = self._write(df, "full", tag)
        oldest_retained = (
            previous_commits[0] if previous_commits and self.keep_previous else write
        )
        for candidate in self._started():
            if candidate < oldest_retained:
                self._retire(candidate)
        return self._read_back(write, df)

    def build_once(self, build: Callable[[], DataFrame], tag: str = "") -> DataFrame:
        """Read the table if its latest commit has this tag; otherwise build and store it."""
        return self.read() if self.tag() == tag else self.replace(build(), tag)

    def upsert(self, changes: DataFrame, tag: str = "") -> None:
        """Upsert ``changes``, replacing all rows with matching keys, or append if there are no keys.

        Key matching is null-safe, and empty change sets are discarded. Only the changes are
        written until their combined size exceeds the latest snapshot. The table is then compacted
        into a new snapshot, which keeps total bytes written proportional to the changes.
        """
        if not self.exists():
            self.replace(changes, tag)
            return
        write = self._write(changes, "upsert" if self.keys else "append", tag)
        snapshot_bytes, *change_bytes = map(self._finished_bytes.get, self._current())
        if self._read_back(write, changes).isEmpty():
            self._retire(write)
        elif sum(change_bytes) > snapshot_bytes:
            self.replace(self.read(), tag)

    def _started(self) -> list[_Write]:
        """List all writes, committed or not, oldest first."""
        root = self._hadoop_path(self.path)
        entries = self._files.listStatus(root) if self._files.exists(root) else []
        matches = (
            _FOLDER_NAME_PATTERN.fullmatch(entry.getPath().getName())
            for entry in entries
        )
        return sorted(
            _Write(int(match[1]), match[2], match[3] or "", f"{self.path}/{match[0]}")
            for match in matches
            if match
        )

    def _is_finished(self, write: _Write) -> bool:
        if write not in self._finished_bytes:
            if not self._files.exists(self._hadoop_path(write.path, "_SUCCESS")):
                return False
            summary = self._files.getContentSummary(self._hadoop_path(write.path))
            self._finished_bytes[write] = summary.getLength()
        return True

    def _current(self) -> list[_Write]:
        """Return the latest committed snapshot and all later commits, oldest first."""
        commits = []
        for write in filter(self._is_finished, reversed(self._started())):
            commits.append(write)
            if write.kind == "full":
                return commits[::-1]
        return []

    def _write(self, df: DataFrame, kind: str, tag: str) -> _Write:
        version = max((write.number for write in self._started()), default=0) + 1
        dir_name = f"stored_as={version:09d}-{kind}" + (f"-{tag}" if tag else "")
        if not _FOLDER_NAME_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"A tag may hold only letters, digits and underscores, got {tag!r}."
            )
        write = _Write(version, kind, tag, f"{self.path}/{dir_name}")
        writer = df.write
        if self.partitioning:
            column = self.partitioning.column
            writer = df.hint("rebalance", column).write.partitionBy(column)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            write.path
        )
        _owned_folders.add(write.path)
        return write

    def _read_back(self, write: _Write, source_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(source_df.schema).parquet(write.path)

    def _retire(self, write: _Write) -> None:
        write_dir = self._hadoop_path(write.path)
        self._finished_bytes.pop(write, None)
        if write.path in _owned_folders:
            _owned_folders.remove(write.path)
            self._files.delete(write_dir, True)
        else:
            retired_dir = self._hadoop_path(self.path, _RETIRED_MARKER)
            self._files.mkdirs(retired_dir)
            self._files.rename(
                write_dir, self._hadoop_path(retired_dir, write_dir.getName())
            )
