"""Fingerprints from a document's improbable features, comparable for likeness.

Every 16-byte window of a text has an entropy, from how often its bytes
repeat.  Entropies that are rare in the whole corpus mark windows that few
other texts have, so in each stretch of 64 windows the one of rarest entropy is
a feature.  Features go, in their order, into a chain of small Bloom filters;
a new filter begins when one is full.  Two chains are alike as far as their
filters share more bits than chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.texts import slices, whole_texts

WINDOW = 16
STRETCH = 64
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
ENTROPIES = WINDOW * (WINDOW - 1) // 2 + 1
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For each window the pairs of equal bytes in it: 0 at the highest (collision) entropy, 120 at none."""
    earlier, later = np.zeros(len(data), np.int16), np.zeros(len(data), np.int16)
    for distance in range(1, min(WINDOW, len(data))):
        same = data[distance:] == data[:-distance]
        earlier[distance:] += same
        later[:-distance] += same
    if len(data) <= WINDOW:
        return np.array([earlier.sum()])
    # Moving on by a byte loses the pairs of the first byte and gains those of the new one.
    change = earlier[WINDOW:].astype(np.int64) - later[:-WINDOW]
    return np.cumsum(np.append(earlier[:WINDOW].sum(), change))


def entropy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(ENTROPIES, np.int64)
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            if text:
                total += np.bincount(equal_pairs(np.frombuffer(text.encode(), np.uint8)), minlength=ENTROPIES)
    yield pa.RecordBatch.from_arrays([pa.array(range(ENTROPIES), pa.int32()), pa.array(total)], ["pairs", "windows"])


def entropy_ranks(docs: DataFrame) -> list[int]:
    """The rank of each window entropy over all documents, 0 for the rarest; 121 numbers for any corpus."""
    counts = (whole_texts(docs).select("text").mapInArrow(entropy_batches, "pairs int, windows long")
              .groupBy("pairs").agg(F.sum("windows").alias("windows")).collect())
    windows = dict(map(tuple, counts))
    order = sorted(range(ENTROPIES), key=lambda pairs: (windows.get(pairs, 0), pairs))
    return [order.index(pairs) for pairs in range(ENTROPIES)]


def features(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows in their order; a text shorter than a window is one feature."""
    key = data.astype(np.uint64) + np.uint64(1)
    if len(data) < WINDOW:
        key = np.append(key, np.uint64(len(data)))
        key = (key * np.cumprod(np.full(len(key), MULTIPLIER))).sum(keepdims=True)
        return (key ^ (key >> np.uint64(29))) * MULTIPLIER
    reach, factor = 1, MULTIPLIER
    while reach < WINDOW and len(key) > reach:
        key = key[:-reach] + key[reach:] * factor
        reach, factor = 2 * reach, factor * factor
    key = (key ^ (key >> np.uint64(29))) * MULTIPLIER
    key = (ranks[equal_pairs(data)].astype(np.uint64) << np.uint64(57)) | (key >> np.uint64(7))
    reach = 1
    while reach < STRETCH and len(key) > reach:
        key = np.minimum(key[:-reach], key[reach:])
        reach *= 2
    return key[np.append(True, key[1:] != key[:-1])]


def fingerprint(text: str, ranks: np.ndarray) -> np.ndarray:
    """The chain of filters as rows of bits; an empty text has none."""
    if not text:
        return np.zeros((0, FILTER_BITS), bool)
    with np.errstate(over="ignore"):
        found = features(np.frombuffer(text.encode(), np.uint8), ranks) * MULTIPLIER
    filters = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), bool)
    place = np.arange(len(found)) // FILTER_FEATURES
    for _ in range(FEATURE_BITS):
        filters[place, (found % np.uint64(FILTER_BITS)).astype(np.int64)] = True
        found = found // np.uint64(FILTER_BITS)
    return filters


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: for each filter of the shorter chain the best match in the other, beyond what chance gives."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    ones_a, ones_b = a.sum(1, dtype=np.float32)[:, None], b.sum(1, dtype=np.float32)[None]
    shared = a.astype(np.float32) @ b.T.astype(np.float32)
    chance, most = ones_a * ones_b / FILTER_BITS, np.minimum(ones_a, ones_b)
    alike = np.clip((shared - chance) / np.maximum(most - chance, 1e-6), 0, 1).max(1)
    return float(np.average(alike, weights=ones_a[:, 0]))


def as_text(filters: np.ndarray) -> str:
    return np.packbits(filters).tobytes().hex()


def fingerprint_batches(batches: Iterator[pa.RecordBatch], ranks: list[int]) -> Iterator[pa.RecordBatch]:
    table = np.array(ranks)
    for batch in slices(batches):
        found = [as_text(fingerprint(text, table)) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, ranks: list[int]) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, with the ``entropy_ranks`` of the corpus.

    The fingerprint is the chain in hexadecimal.  It is empty for a null or
    empty text; repeated rows have one each; other columns are ignored.
    """
    return whole_texts(docs).mapInArrow(partial(fingerprint_batches, ranks=ranks), "doc_id long, fingerprint string")
