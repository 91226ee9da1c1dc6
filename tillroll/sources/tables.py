"""Atomic, versioned table sets on any Hadoop-compatible file system.

A store is a folder.  Each commit writes one or more named parquet tables into a new
version folder and then creates a ``_COMMITTED`` marker in it; readers only ever see the
newest committed version.  A job stopped part way leaves an unmarked version that no
reader sees, so running it again yields exactly the tables of one complete run, and
tables committed together (the two clean tables, the four reports) always come from the
same run.  Earlier versions are kept as history; pruning them is left to the operator.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


class TableStore:
    """Named tables committed together as versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        fmt: str = "parquet",
        options: Mapping[str, str] | None = None,
        tag: str | None = None,
    ) -> str:
        """Write every table into a new version, then mark it committed; returns the
        version folder.  Tables are written one after another, in the given order.

        A ``tag`` names the version (for example a stream's batch id) so a repeated
        commit of the same work can be recognised with ``has_tag``.
        """
        version = f"{VERSION_PREFIX}{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"
        folder = _join(self.root, version)
        for name, df in tables.items():
            df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(_join(folder, name))
        fs, marker = _fs(self.spark, _join(folder, MARKER))
        fs.create(marker, False).close()
        return folder

    def committed(self) -> list[str]:
        """Folders of all committed versions, oldest first."""
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
        return [
            _join(self.root, n)
            for n in names
            if n.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(_join(self.root, n, MARKER)))
        ]

    def current(self) -> str | None:
        """Folder of the newest committed version, or None."""
        versions = self.committed()
        return versions[-1] if versions else None

    def has_tag(self, tag: str) -> bool:
        return any(v.endswith(f"-{tag}") for v in self.committed())

    def read_all(self, name: str, schema=None) -> DataFrame | None:
        """The union of table ``name`` over every committed version that has it (a log of
        appended batches), or None when there is none."""
        fs, _ = _fs(self.spark, self.root)
        jvm = self.spark.sparkContext._jvm
        paths = [
            _join(v, name) for v in self.committed() if fs.exists(jvm.org.apache.hadoop.fs.Path(_join(v, name)))
        ]
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def path(self, name: str) -> str:
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return _join(current, name)

    def read(self, name: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
        return self.spark.read.format(fmt).options(**(options or {})).load(self.path(name))
