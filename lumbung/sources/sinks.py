"""Writing tables: full refreshes, runs in folders of their own, and atomic publishing.

A *run* writes every table under its own folder.  Publishing a run creates
one new, empty marker file named after it; readers resolve the newest marker.
Creating a file is atomic on every Hadoop file system, so readers see either
the previous run or the new one in full, never a mix, and a stopped or
failed run publishes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it already exists."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes SQL NULL; other columns are unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  sort_within: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the rows written, counted on the same pass."""
    obs = Observation(f"rows_{abs(hash(path))}")
    out = nan_to_null(df)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get.get("rows", 0))


def overwrite_table(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` (an empty table is still written with its schema)."""
    return write_counted(df, path, mode="overwrite")


class Warehouse:
    """A published warehouse: run folders plus publish markers under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.run_dir(run_id)}/{table}"

    def is_done(self, run_id: str, table: str) -> bool:
        return exists(self.spark, f"{self.table_path(run_id, table)}/_SUCCESS")

    def published_path(self, run_id: str, table: str) -> str:
        """Where a run keeps a table in its declared types, if it publishes those."""
        return f"{self.run_dir(run_id)}/published/{table}"

    def quarantine_path(self, run_id: str, table: str) -> str:
        return f"{self.run_dir(run_id)}/quarantine/{table}"

    def quarantined(self, table: str, run_id: str | None = None) -> DataFrame:
        """The rows that a run set aside (the published one by default), with the rules they broke."""
        return self.spark.read.parquet(self.quarantine_path(run_id or self.published_run(), table))

    def reject(self, run_id: str) -> None:
        """Bar a run from ever being published."""
        if not self.is_rejected(run_id):
            touch(self.spark, f"{self.root}/_rejected/{run_id}")

    def is_rejected(self, run_id: str) -> bool:
        return exists(self.spark, f"{self.root}/_rejected/{run_id}")

    def publish(self, run_id: str) -> None:
        if self.is_rejected(run_id):
            raise ValueError(f"run {run_id} was rejected")
        touch(self.spark, f"{self.root}/_published/{time.time_ns():020d}_{run_id}")

    def current_run(self) -> str | None:
        names = [n for n in list_names(self.spark, f"{self.root}/_published") if "_" in n]
        return names[-1].split("_", 1)[1] if names else None

    def published_run(self) -> str:
        run_id = self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return run_id

    def unpublished_runs(self) -> list[str]:
        """Runs that stopped before they were published and may be resumed."""
        published = {n.split("_", 1)[1] for n in list_names(self.spark, f"{self.root}/_published")
                     if "_" in n}
        return [r for r in list_names(self.spark, f"{self.root}/runs") if r not in published and not self.is_rejected(r)]

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.published_run()
        return self.spark.read.parquet(self.readable_path(run_id, table))

    def readable_path(self, run_id: str, table: str) -> str:
        typed = self.published_path(run_id, table)
        return typed if exists(self.spark, f"{typed}/_SUCCESS") else self.table_path(run_id, table)
