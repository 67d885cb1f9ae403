"""Tables that grow by whole batches.

Spark moves the files of a finished write into place one by one, so a plain
append that stops midway can leave some of them behind.  Here each batch has a
folder of its own, and belongs to the table only once a marker with its name
exists.  Creating that marker is atomic, so readers see a batch in full or not
at all, and a batch that is delivered twice counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lumbung.sources.sinks import list_names, touch, write_counted


class BatchTable:
    """A Parquet table under ``path`` made of committed batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batches(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/_committed")

    def read(self) -> DataFrame:
        """All rows of all committed batches."""
        committed = self.batches()
        if not committed:
            raise FileNotFoundError(f"no batch was committed under {self.path}")
        return self.spark.read.parquet(*(f"{self.path}/batches/{name}" for name in committed))

    def append(self, batch: DataFrame, batch_id: str | None = None) -> int:
        """Add ``batch``, whose columns are matched by name and cast to the table's types; returns its rows.

        The first batch sets the columns.  An empty later batch adds nothing.
        Give a ``batch_id`` where a delivery may be repeated: one that is
        committed is not added again and returns 0.
        """
        committed = self.batches()
        if batch_id in committed:
            return 0
        if committed:
            batch = aligned(batch, self.read())
            if batch.isEmpty():
                return 0
        name = batch_id or uuid.uuid4().hex
        rows = write_counted(batch, f"{self.path}/batches/{name}")
        touch(self.spark, f"{self.path}/_committed/{name}")
        return rows


def aligned(batch: DataFrame, table: DataFrame) -> DataFrame:
    """``batch`` with the columns of ``table``, in its order and types."""
    missing = [name for name in table.columns if name not in batch.columns]
    extra = [name for name in batch.columns if name not in table.columns]
    if missing or extra:
        raise ValueError(f"the batch does not match the table: missing {missing}, unexpected {extra}")
    return batch.select(*(batch[field.name].cast(field.dataType).alias(field.name) for field in table.schema))
