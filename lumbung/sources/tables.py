"""Read the operational source tables with their declared schemas.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every read applies the declared schema, so Catalyst can push filters and column
pruning into the scan, and a file whose types drift fails at read time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.schemas import SOURCE_SCHEMAS


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet") if "://" not in folder else f"{folder}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table from ``folder`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(table_path(folder, table))


def as_declared(df: DataFrame, table: str) -> DataFrame:
    """A table from elsewhere with the columns and types that ``table`` is declared to have.

    Text that is no number, date or whatever a column holds becomes NULL, and
    so does a column that is absent; columns that aren't declared stay.
    """
    given = {field.name: field.dataType for field in df.schema}
    if all(given.get(field.name) == field.dataType for field in SOURCE_SCHEMAS[table]):
        return df
    declared = [(F.col(f.name).try_cast(f.dataType) if f.name in given else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in SOURCE_SCHEMAS[table]]
    return df.select(*declared, *(name for name in given if name not in SOURCE_SCHEMAS[table].names))


class Sources:
    """Lazy accessor for the source tables of one folder: ``src.shop_orders`` etc.

    Tables may also be supplied directly (``overrides``), which is how a job is
    run over a batch of new rows or a table built in memory instead of files.
    They are read ``as_declared``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {
            name: as_declared(df, name) if name in SOURCE_SCHEMAS else df for name, df in (overrides or {}).items()}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SOURCE_SCHEMAS:
            raise AttributeError(table)
        return self[table]

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            if self.folder is None:
                raise KeyError(f"no source folder and no table {table!r} supplied")
            self._tables[table] = read_source(self.spark, self.folder, table)
        return self._tables[table]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._tables)
        merged.update(tables)
        return Sources(self.spark, self.folder, merged)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables: ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only a
    local-mode session without it gets a fresh folder of its own under the
    system temporary folder.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        import tempfile

        base = tempfile.mkdtemp(prefix="lumbung-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work folder for one run of one job."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the work folder and read back, for plans that would evaluate it more than once."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
