"""Find where fixed-length windows of symbols may repeat, without comparing or shipping all windows.

In every window the smallest hash of a few consecutive symbols is its anchor.
Equal windows have equal anchors at the same place, so a window whose anchor
occurs once in the corpus occurs once too.  Neighbouring windows mostly share
their anchor: such runs of windows are what is counted, sent and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.texts import slices
from lumbung.sources.tables import fresh_dir

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64(2**31 - 1)
SLICE = 2 << 20


class Runs(NamedTuple):
    """Runs of windows that share an anchor: first window, number of windows, hash and place of the anchor."""

    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    anchor: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers over all places."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash (a polynomial modulo 2**64) of every window of ``width`` symbols."""
    total, covered = np.zeros(max(0, len(symbols) - width + 1), np.uint64), 0
    part, reach = symbols, 1
    while covered < width:
        if width & reach:
            total += part[covered:covered + len(total)] * np.uint64(pow(int(MULTIPLIER), covered, 2**64))
            covered += reach
        if covered < width:
            part = part[:-reach] + part[reach:] * np.uint64(pow(int(MULTIPLIER), reach, 2**64))
            reach *= 2
    return total


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def find_runs(symbols: np.ndarray, bounds: np.ndarray, window: int, anchor: int) -> Runs:
    """Runs over the symbols of several documents; document i has those from ``bounds[i]`` to ``bounds[i + 1]``."""
    windows = len(symbols) - window + 1
    if windows <= 0:
        return Runs(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int64)))
    hashes = mixed(rolling_hashes(symbols, anchor))
    smallest = sliding_minimum((hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), window - anchor + 1)
    place = (smallest & PLACE).astype(np.int64)
    place[np.arange(windows) + window > np.repeat(bounds[1:], np.diff(bounds))[:windows]] = -1  # crosses an end
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count = np.diff(np.append(start, windows))
    inside = place[start] >= 0
    start, count = start[inside], count[inside]
    return Runs(start, count, hashes[place[start]], place[start])


def batch_runs(batch: pa.RecordBatch, symbols: Callable, window: int, anchor: int) -> tuple:
    """Symbols of a batch of texts, where each text begins, and the runs with the row of each."""
    found, bounds = symbols(batch.column("text"))
    runs = find_runs(found, bounds, window, anchor)
    return found, bounds, runs, np.searchsorted(bounds, runs.start, side="right") - 1


def key_batches(batches: Iterator[pa.RecordBatch], symbols: Callable, window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SLICE // 16):
        _, _, runs, row = batch_runs(batch, symbols, window, anchor)
        yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(row)), pa.array(runs.key.view(np.int64))], ["doc", "key"])


def repeated_keys(texts: DataFrame, symbols: Callable, window: int, anchor: int, common: int | None = None) -> DataFrame:
    """``texts(doc, crc, text)`` with ``keys``: the anchors of each that occur more than once in the corpus.

    With ``common``, those that occur more often than that are in ``common_keys`` too.

    ``symbols`` turns a column of texts into numbers.  Keys are counted with
    partial sums and written, so that the join has plain input on both sides
    and Spark can split it for very common keys.
    """
    keys = texts.select("doc", "text").mapInArrow(
        partial(key_batches, symbols=symbols, window=window, anchor=anchor), "doc long, key long")
    folder = fresh_dir(texts.sparkSession, "repeated-keys")
    is_common = [] if common is None else [(F.col("count") > common).alias("common")]
    keys.groupBy("key").count().where("count > 1").select("key", *is_common).write.parquet(folder)
    repeated = texts.sparkSession.read.parquet(folder)
    lists = [F.collect_set("key").alias("keys"), *(F.collect_set(F.when(F.col("common"), F.col("key"))).alias("common_keys") for _ in is_common)]
    found = keys.join(repeated, "key").groupBy("doc").agg(*lists)
    return texts.join(found, "doc")


def listed(runs: Runs, row: np.ndarray, keys: pa.ListArray) -> np.ndarray:
    """Which runs have an anchor that is in the list of their document."""
    lists = np.repeat(np.arange(len(keys)), np.diff(keys.offsets.to_numpy()))
    tag = lambda rows, hashes: mixed(hashes + rows.astype(np.uint64) * MULTIPLIER)
    return np.isin(tag(row, runs.key), tag(lists, keys.flatten().to_numpy().view(np.uint64)))


def chosen(runs: Runs, row: np.ndarray, keys: pa.ListArray) -> tuple[Runs, np.ndarray]:
    """The runs whose anchor is in the list of their document, and their rows."""
    keep = listed(runs, row, keys)
    return Runs(*(x[keep] for x in runs)), row[keep]


def parted(runs: Runs, row: np.ndarray, common: np.ndarray, hashes: np.ndarray) -> tuple[Runs, np.ndarray]:
    """The ``common`` runs as single windows, keyed by their own hash.

    A common anchor has many different runs around it; so they spread over all
    tasks.  Equal windows have equal anchors, hence all or none of them are parted.
    """
    size = np.where(common, runs.count, 1)
    of_run = np.repeat(np.arange(len(row)), size)
    start = runs.start[of_run] + np.arange(len(of_run)) - np.repeat(np.cumsum(size) - size, size)
    single = common[of_run]
    key = np.where(single, mixed(hashes[start]), runs.key[of_run])
    return Runs(start, np.where(single, 1, runs.count[of_run]), key, runs.anchor[of_run]), row[of_run]


def spans(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of set flags with one owner."""
    index = np.flatnonzero(flags)
    parted = (np.diff(index) > 1) | (owner[index][1:] != owner[index][:-1])
    return index[np.append(True, parted)[:len(index)]], index[np.append(parted, True)[:len(index)]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in any of the spans."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def with_removals(texts: DataFrame, removals: DataFrame) -> DataFrame:
    """``texts`` with ``cuts``: the removed spans of all texts with that id, null without any."""
    cuts = removals.groupBy("doc").agg(F.collect_list(F.struct("crc", "begin", "end")).alias("cuts"))
    return texts.join(cuts, "doc", "left")


def cuts_by_text(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray | None, np.ndarray | None]]:
    """Each text with the starts and ends of its own cuts, None without any."""
    cuts = batch.column("cuts")
    crc, begin, end = (field.to_numpy() for field in cuts.values.flatten())
    at = cuts.offsets.to_numpy()
    for text, own, a, b in zip(batch.column("text").to_pylist(), batch.column("crc").to_pylist(), at, at[1:]):
        mine = a + np.flatnonzero(crc[a:b] == own) if b > a else ()
        yield (text, begin[mine], end[mine]) if len(mine) else (text, None, None)


def text_bytes(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column, and where each begins, with the end of the last."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def sent_rows(batch: pa.RecordBatch, runs: Runs, row: np.ndarray, bounds: np.ndarray, content: np.ndarray,
              window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The runs to send with their content, and ``(key, doc, crc, begin, end)`` of these and of all known repeats.

    ``content`` is a hash of each run's windows.  Of equal runs in a batch only
    the first must be compared with other tasks' runs; the later ones are known
    to repeat, so a passage that very many documents share is sent once a
    batch.  Known repeats come last and are dealt out by keys of their own.
    """
    doc, crc = batch.column("doc").to_numpy()[row], batch.column("crc").to_numpy()[row]
    begin = runs.start - bounds[row]
    order = np.lexsort((begin, crc, doc))
    _, first, which = np.unique(content[order], return_index=True, return_inverse=True)
    leader = np.empty(len(row), np.int64)
    leader[order] = order[first[which]]
    leads = leader == np.arange(len(row))
    # A row of the table that is there twice isn't a copy of itself.
    copy = (doc != doc[leader]) | (crc != crc[leader]) | (begin != begin[leader])
    sent = np.concatenate([np.flatnonzero(leads), np.flatnonzero(copy)])
    key = np.where(leads[sent], runs.key[sent], mixed(content[sent] + sent.astype(np.uint64))).view(np.int64)
    return sent[leads[sent]], [key, doc[sent], crc[sent], begin[sent], (begin + runs.count + window - 1)[sent]]


def compare(found: DataFrame, comparer: Callable) -> DataFrame:
    """Removed spans ``(doc, crc, begin, end)`` from sent rows, each key's in the order of the corpus."""
    return (found.repartition("key").sortWithinPartitions("key", "doc", "crc", "begin")
            .mapInArrow(comparer, "doc long, crc long, begin long, end long"))
