"""Versioned Parquet tables under one shared folder.

``replace`` writes a complete new version into a fresh folder and only then
records it in the table's version log, so readers never see a half-written
table and a table is never overwritten while a query reads it.  ``prune``
removes old versions that the same store object wrote, except those that a
reader holds.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir


def new_version_id() -> str:
    """A sortable, unique version name: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written, in whatever storage it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class TableStore:
    """Named, versioned tables in ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self.written: list[tuple[str, str]] = []  # versions that this object has written, oldest first

    @classmethod
    def in_work_dir(cls, spark: SparkSession, name: str = "tables") -> "TableStore":
        return cls(spark, f"{work_dir(spark)}/{name}")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{version}"

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back."""
        version = new_version_id()
        path = self.version_path(name, version)
        if partition_by:
            # Group rows by the partition columns so each task writes few,
            # well-sized files; adaptive execution splits a large partition
            # value over several tasks instead of sending it to one.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").format(self.fmt).options(**self.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.log(name, version)
        self.written.append((name, version))
        return self.read_version(name, version, df.columns, df.schema)

    def log(self, name: str, version: str) -> None:
        """Record a written version; from now on readers find it."""
        entry = self.spark.createDataFrame([(version,)], "version string")
        entry.coalesce(1).write.mode("append").json(self._log_path(name))

    def logged(self, name: str) -> list[str]:
        """All recorded versions, oldest first."""
        return self._entries(self._log_path(name))

    def _entries(self, path: str) -> list[str]:
        try:
            rows = self.spark.read.schema("version string").json(path).distinct().collect()
        except AnalysisException as exc:  # a table that was never written has no log
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted(row["version"] for row in rows)

    def current_version(self, name: str) -> str | None:
        return max(self.logged(name), default=None)

    @contextmanager
    def held(self, name: str) -> Iterator[DataFrame]:
        """The current version of a table, which no ``prune`` removes before the ``with`` block ends, in any session."""
        version = self.current_version(name)
        hold = f"{self.root}/{name}/_holds/{uuid.uuid4().hex}"
        self.spark.createDataFrame([(version,)], "version string").coalesce(1).write.json(hold)
        try:
            yield self.read_version(name, version)
        finally:
            remove(self.spark, hold)

    def prune(self, name: str, keep: int) -> list[str]:
        """Remove the versions of ``name`` that this object wrote, but for the ``keep`` newest and those that a reader holds.

        A removed version stays in the log; it is never the newest.
        """
        newest = set(self.logged(name)[-keep:])
        old = [version for table, version in self.written if table == name and version not in newest]
        held = set(self._entries(f"{self.root}/{name}/_holds/*")) if old else set()
        gone = [version for version in old if version not in held]
        for version in gone:
            remove(self.spark, self.version_path(name, version))
            self.written.remove((name, version))
        return gone

    def read_version(self, name: str, version: str, columns: list[str] | None = None, schema=None) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None and self.fmt != "parquet":
            reader = reader.schema(schema)
        df = reader.load(self.version_path(name, version))
        return df.select(*columns) if columns else df

    def read(self, name: str, schema=None) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.read_version(name, version, schema=schema)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None


def table_append(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None, as_table: bool = False) -> None:
    """Append rows to a path (any file format), a catalog table (``as_table``), or a JDBC table (``fmt="jdbc"``)."""
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if as_table:
        writer.saveAsTable(target)
    elif fmt == "jdbc":
        writer.option("dbtable", target).save()
    else:
        writer.save(target)


def table_scan(spark: SparkSession, target: str, fmt: str = "parquet", options: dict | None = None, as_table: bool = False) -> DataFrame:
    """Read a path, a catalog table (``as_table``) or a JDBC table (``fmt="jdbc"``)."""
    if as_table:
        return spark.table(target)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        return reader.option("dbtable", target).load()
    return reader.load(target)
