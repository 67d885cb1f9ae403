"""Sets that share most of their elements, found without comparing all with all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = 60
BAND_SIZE = 10
# An odd factor and a summand for each order of the elements.
ORDERS = np.random.default_rng(11).integers(0, 2**64, (BANDS, BAND_SIZE, 2), np.uint64) | np.array([1, 0], np.uint64)


def band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, n, marks)`` -> ``(id, n, bands)``; a band is a hash of the elements that come first in some orders."""
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = batch.column("marks")
        elements, starts = marks.values.to_numpy().view(np.uint64), marks.offsets.to_numpy()[:-1]
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        for band, orders in enumerate(ORDERS):
            for factor, summand in orders:
                bands[:, band] = bands[:, band] * ORDERS[0, 0, 0] + np.minimum.reduceat(elements * factor + summand, starts)
        lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, np.int32), bands.ravel().view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), lists], ["id", "n", "bands"])


def hash_bands(sets: DataFrame) -> DataFrame:
    """``(id, n, bands)`` of ``sets(id, phrases)``: the number of phrases, and hashes that similar sets have in common."""
    marked = sets.where(F.size("phrases") > 0).select("id", F.size("phrases").alias("n"), F.transform("phrases", lambda p: F.xxhash64(p)).alias("marks"))
    return marked.mapInArrow(band_batches, "id long, n int, bands array<long>")


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """``(id, other, similarity)`` of pairs of ``sets(id, phrases)`` that share at least that part of their phrases, both ways.

    In a random order of all phrases, two sets have the same first phrase as
    often as they are similar.  Sets that agree on all orders of a band are
    compared in full, so similarities are exact.  Of pairs with similarity
    0.8 one in 900 is missed, of those with 0.85 one in a million.  Common
    phrases cost nothing: texts made of the same few phrases in other
    combinations rarely meet.
    """
    bands = hash_bands(sets).select("id", "n", F.explode("bands").alias("band"))
    # Bands take many times the room of their sets, so they aren't broadcast, whatever size the sets' files have.
    a, b = bands.alias("a").hint("merge"), bands.alias("b")
    alike = (F.col("a.id") < F.col("b.id")) & (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * least - 1e-9)
    pairs = a.join(b, F.col("a.band") == F.col("b.band")).where(alike).select(F.col("a.id").alias("id"), F.col("b.id").alias("other")).distinct()
    whole = pairs.join(sets, "id").join(sets.select(F.col("id").alias("other"), F.col("phrases").alias("others")), "other")
    similarity = F.size(F.array_intersect("phrases", "others")) / F.size(F.array_union("phrases", "others"))
    found = whole.select("id", "other", similarity.alias("similarity")).where(F.col("similarity") >= least)
    ways = [F.struct(F.col(one).alias("id"), F.col(two).alias("other"), "similarity") for one, two in (("id", "other"), ("other", "id"))]
    return found.select(F.inline(F.array(*ways)))
