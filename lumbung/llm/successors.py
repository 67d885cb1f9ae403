"""Show each document together with the next one in the order of ids, without sorting the corpus in one place."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.texts import keyed_texts

RANGE_DOCS = 1000
MOST_RANGES = 10_000


def deal(batches: Iterator[pa.RecordBatch], firsts: list[int]) -> Iterator[pa.RecordBatch]:
    """Number each row's range; the first document of a range is also shown at the end of the one before."""
    for batch in batches:
        ids = batch.column("doc").to_numpy()
        ranges = np.searchsorted(firsts, ids, side="right") - 1
        first = np.array(firsts)[ranges] == ids
        for rows, ahead in ((np.arange(len(ids)), False), (np.flatnonzero(first), True)):
            part = batch.take(pa.array(rows))
            place = (ranges[rows] - ahead) % len(firsts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place, pa.int32()), pa.array(np.full(len(rows), ahead)), part.column("doc"), part.column("text")],
                ["id_range", "ahead", "doc", "text"])


def successive(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """``(doc, text, text of the next document)`` from the sorted rows of whole ranges."""
    held = None
    for batch in batches:
        for ahead, doc, text in zip(*(batch.column(name).to_pylist() for name in ("ahead", "doc", "text"))):
            if held:
                yield *held, text
            held = None if ahead else (doc, text)


def in_order(docs: DataFrame) -> DataFrame:
    """The documents in ranges of ids, sorted for ``successive``.

    The ranges begin at ids of the table that part it about evenly, so their
    number is bounded and their sizes don't depend on how ids are spread.
    """
    keyed = keyed_texts(docs).select("doc", "text")
    rows, least = keyed.agg(F.count("*"), F.min("doc")).first()
    ranges = min(MOST_RANGES, max(1, rows // RANGE_DOCS))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = keyed.agg(F.percentile_approx("doc", shares, 10 * MOST_RANGES)).first()[0] if shares else []
    firsts = sorted({least, *cuts}) if rows else [0]
    dealt = keyed.mapInArrow(partial(deal, firsts=firsts), "id_range int, ahead boolean, doc long, text string")
    return dealt.repartition("id_range").sortWithinPartitions("id_range", "ahead", "doc", "text")
