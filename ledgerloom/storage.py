"""Warehouse tables on Parquet: appends, whole and partition-wise replacement, bookmarks.

Parquet tables support neither UPDATE, DELETE nor MERGE, so a change is a
rewrite, and no rewrite touches what readers see before it is complete:

* A table written whole goes to a new version folder. Spark's success marker
  makes it the current version; a stopped write leaves the old one in place.
* A keyed change rewrites the partitions it touches. They are written once, to a
  folder of their own, and then moved into place; the old ones are moved aside.
  Opening the warehouse again finishes moves that a stop cut short.

One process at a time loads a warehouse. It removes only folders that it wrote
itself; versions and partitions replaced by a later process stay below ``_replaced``
or in their version folder until the owner of the warehouse removes them.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import BOOKMARKS
from ledgerloom.session import new_run_dir

PARTITION_DEFAULT = "__HIVE_DEFAULT_PARTITION__"
CONTROL = "_control/load_bookmarks"


def grouped_for_partitioned_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Bring the rows of each output partition together before a partitioned write.

    Without it every write task emits one file per partition value it holds.
    The rebalance shuffles on the partition columns; adaptive execution then
    coalesces small partitions and splits a large one to the advisory size, so
    a hot partition value is written by several tasks, not one.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


class Warehouse:
    """A folder of named Parquet tables plus per-layer bookmark tables."""

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "warehouse"):
        self.spark = spark
        self.root = (root or new_run_dir(spark, label)).rstrip("/")
        self._written: set[str] = set()
        self._schemas: dict[str, T.StructType] = {}
        if root:
            self._finish_moves()

    # -- paths and file system -------------------------------------------------
    def path(self, name: str) -> str:
        """The folder that holds the table now: its newest complete version."""
        complete = [v for v in self._versions(name) if self._has(f"{self._version(name, v)}/_SUCCESS")]
        return self._version(name, max(complete)) if complete else f"{self.root}/{name}"

    def _version(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/version-{number}"

    def _versions(self, name: str) -> list[int]:
        found = (re.fullmatch(r"version-(\d+)", child) for child in self._children(f"{self.root}/{name}"))
        return sorted(int(m[1]) for m in found if m)

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _has(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []

    def _move(self, source: str, target: str) -> None:
        fs, src = self._fs_path(source)
        _, dst = self._fs_path(target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not move {source} to {target}")

    def exists(self, name: str) -> bool:
        return self._has(self.path(name))

    def _remove_own(self, path: str) -> None:
        """Delete a folder this warehouse wrote below its own root."""
        if not path.startswith(self.root + "/") or not any(
            path == w or path.startswith(w + "/") for w in self._written
        ):
            raise PermissionError(f"refusing to remove {path}: not written by this warehouse")
        fs, p = self._fs_path(path)
        fs.delete(p, True)

    def scratch(self, label: str) -> str:
        path = f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:8]}"
        self._written.add(path)
        return path

    # -- reads -------------------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or self._schemas.get(name)
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(self.path(name))
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df

    # -- writes ------------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "append",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> int:
        """Write and return the number of rows written, counted during the write.

        ``mode="overwrite"`` writes a new version, so ``df`` may read the old one.
        """
        if mode == "overwrite":
            old = self._versions(name)
            target = self._version(name, max(old, default=0) + 1)
        else:
            old, target = [], self.path(name)
        obs = Observation(f"write_{name}_{uuid.uuid4().hex[:6]}")
        observed = grouped_for_partitioned_write(df, partition_by).observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if compression:
            writer = writer.option("compression", compression)
        if not self._has(target):
            self._written.add(target)
        writer.parquet(target)
        if mode == "overwrite" or name not in self._schemas:
            self._schemas[name] = df.schema
        # Plans made before this write may still read the version before it, but none older.
        for version in old[:-1]:
            if self._version(name, version) in self._written:
                self._remove_own(self._version(name, version))
                self._written.discard(self._version(name, version))
        return int(obs.get.get("rows", 0) or 0)

    def replace_partitions(
        self,
        merged: DataFrame,
        name: str,
        partition_col: str,
        touched: Iterable,
        grouped: bool = False,
    ) -> int:
        """Replace the listed partitions of ``name`` with ``merged``.

        ``merged`` holds the complete new content of the touched partitions and may
        read the old one. Touched partitions left without rows disappear. ``grouped``
        says that its rows are already dealt to tasks as the files should hold them.
        """
        table = self.path(name).removeprefix(f"{self.root}/")
        new = f"{self.root}/_moves/{uuid.uuid4().hex[:12]}/{table.replace('/', '@')}"
        if not self._has(f"{self.root}/{table}"):
            self._written.add(f"{self.root}/{table}")
        fs, _ = self._fs_path(new)
        for value in touched:
            folder = PARTITION_DEFAULT if value is None else _partition_text(value)
            fs.mkdirs(self._fs_path(f"{new}/{partition_col}={folder}")[1])
        obs = Observation(f"replace_{uuid.uuid4().hex[:6]}")
        rows = merged if grouped else grouped_for_partitioned_write(merged, [partition_col])
        counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("append").partitionBy(partition_col).parquet(new)
        self._move_partitions(new)
        return int(obs.get.get("rows", 0) or 0)

    def _move_partitions(self, new: str) -> None:
        """Put written partitions in the place of the old ones; can be repeated after a stop.

        A partition that is still in ``new`` has not been replaced yet, or has no rows.
        """
        _, number, table = new.rsplit("/", 2)
        table, aside = f"{self.root}/{table.replace('@', '/')}", f"{self.root}/_replaced/{number}"
        fs, folder = self._fs_path(table)
        fs.mkdirs(folder)
        for part in sorted(c for c in self._children(new) if "=" in c):
            if self._has(f"{table}/{part}"):
                self._move(f"{table}/{part}", f"{aside}/{part}")
            if self._children(f"{new}/{part}"):
                self._move(f"{new}/{part}", f"{table}/{part}")
        fs.createNewFile(self._fs_path(f"{new}/_DONE")[1])
        if table in self._written and self._has(aside):
            self._written.add(aside)
            self._remove_own(aside)

    def _finish_moves(self) -> None:
        for number in self._children(f"{self.root}/_moves"):
            for table in self._children(f"{self.root}/_moves/{number}"):
                new = f"{self.root}/_moves/{number}/{table}"
                if self._has(f"{new}/_SUCCESS") and not self._has(f"{new}/_DONE"):
                    self._move_partitions(new)

    # -- bookmarks ---------------------------------------------------------------
    def seed_bookmarks(self, bookmarks: DataFrame) -> None:
        """Start the control tables from a source ``load_bookmarks`` extract."""
        rows = bookmarks.select("layer", "table_name", "last_load_date").distinct().collect()
        self._write_bookmarks([tuple(r) for r in rows])

    def _bookmark_rows(self) -> list[tuple]:
        return [tuple(r) for r in self.read(CONTROL, BOOKMARKS).collect()]

    def _write_bookmarks(self, rows: list[tuple]) -> None:
        self.write(self.spark.createDataFrame(rows, BOOKMARKS).coalesce(1), CONTROL, mode="overwrite")

    def bookmark(self, layer: str, table: str) -> dt.datetime | None:
        for lay, tab, ts in self._bookmark_rows():
            if lay == layer and tab == table:
                return ts
        return None

    def set_bookmark(self, layer: str, table: str, value: dt.datetime) -> None:
        rows = [r for r in self._bookmark_rows() if not (r[0] == layer and r[1] == table)]
        rows.append((layer, table, value))
        self._write_bookmarks(rows)


def _partition_text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def bookmark_from(bookmarks: DataFrame, layer: str, table: str) -> dt.datetime | None:
    """Read one bookmark from a ``load_bookmarks`` extract (NULL or absent gives None)."""
    row = (
        bookmarks.filter((F.col("layer") == layer) & (F.col("table_name") == table))
        .agg(F.max("last_load_date").alias("b"))
        .first()
    )
    return row["b"] if row else None
