"""What the text operators share: how they read a table of documents and feed it to Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_ID = -(2**63)
SLICE_BYTES = 4 << 20


def pick(table: DataFrame, *names: str) -> DataFrame:
    """The first column of each given name, whatever other columns (even of the same name) there are."""
    numbered = table.toDF(*(f"_{i}" for i in range(len(table.columns))))
    return numbered.select(*(F.col(f"_{table.columns.index(name)}").alias(name) for name in names))


def whole_texts(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id`` (long) and ``text`` of every row, and other columns as they are; a null text is empty."""
    return pick(docs, "doc_id", "text", *also).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *also)


def keyed_texts(docs: DataFrame, *also: str) -> DataFrame:
    """``whole_texts`` with a key that is never null: ``doc`` (a null id comes first) and ``crc``.

    Rows that repeat an id with the same text have the same key and count as
    one document; rows that repeat an id with another text are told apart.
    """
    return whole_texts(docs, *also).select(
        F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc"), F.crc32(F.col("text").cast("binary")).alias("crc"), "text", *also)


def given_id(doc: str = "doc") -> Column:
    """The id as it was given, from a key of ``keyed_texts``."""
    return F.when(F.col(doc) != NULL_ID, F.col(doc)).alias("doc_id")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text (or one longer text), to bound a task's memory."""
    for batch in batches:
        size = max(1, batch.column(column).nbytes)
        rows = max(1, batch.num_rows * most // size)
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, rows)
            while part.num_rows > 1 and part.column(column).nbytes > 2 * most:
                part = part.slice(0, part.num_rows // 2)
            yield part
            start += part.num_rows


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` again in tables that never part the rows of a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(key).to_numpy()
            cut = int(np.argmax(keys == keys[-1]))
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
