"""Remove byte strings of a given length that occurred earlier in the corpus, by sorting suffixes.

Only stretches of text around a repeated anchor (see ``runs``) can hold such
strings.  The stretches with the same anchor form a collection, lined up at the
anchor.  Its suffixes are sorted column by column from the right: each round
puts one more byte in front of every stretch, and one pass over the order of
the last round gives the new order and the common prefix of each two
neighbours.  Neighbours with a common prefix of the full length hold the same
string.  Spark's sorted shuffle files bring the collections one after another,
so a task works through them in sequence and holds few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumbung.llm.runs import (SLICE, batch_runs, chosen, compare, covered, cuts_by_text, mixed, repeated_keys,
                              rolling_hashes, sent_rows, spans, text_bytes, with_removals)
from lumbung.llm.texts import given_id, keyed_texts, slices, whole_groups

LENGTH = 100
ANCHOR = 16
SPAN_NAMES = ["doc", "crc", "begin", "end"]


def byte_symbols(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(column)
    return data.astype(np.uint64), bounds


def stretch_batches(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The bytes of all runs whose anchor is repeated, and the place of the anchor in them."""
    for batch in slices(batches, most=SLICE):
        symbols, bounds, runs, row = batch_runs(batch, byte_symbols, length, anchor)
        runs, row = chosen(runs, row, batch.column("keys"))
        if not len(row):
            continue
        hashes = rolling_hashes(symbols, length)
        content = mixed(hashes[runs.start] + mixed(hashes[runs.start + runs.count - 1] + runs.count.astype(np.uint64)))
        leaders, sent = sent_rows(batch, runs, row, bounds, content, length)
        raw = symbols.astype(np.uint8).tobytes()
        stretches = [raw[a:a + n + length - 1] for a, n in zip(runs.start[leaders].tolist(), runs.count[leaders].tolist())]
        shifts = (runs.anchor - runs.start)[leaders]
        # A stretch has its own length, so one number is left to send: the place of its anchor, or where a known repeat ends.
        *sent, ends = sent
        place = np.append(shifts, ends[len(leaders):])
        stretches = pa.array(stretches + [None] * (len(ends) - len(leaders)), pa.binary())
        yield pa.RecordBatch.from_arrays([*map(pa.array, [*sent, place]), stretches],
                                         ["key", "doc", "crc", "begin", "place", "stretch"])


def without_copies(batches: Iterator[pa.RecordBatch], copies: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The distinct stretches of each key; the spans of whole copies of an earlier one go to ``copies``."""
    key, last, seen = None, None, set()
    for batch in batches:
        new = []
        for at, (this, doc, crc, begin, place, stretch) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
            if this != key:
                key, last, seen = this, None, set()
            if (doc, crc, begin) == last:
                continue  # the same row of the table again
            last = doc, crc, begin
            if stretch is None:
                copies.append((doc, crc, begin, place))
            elif stretch in seen:
                copies.append((doc, crc, begin, begin + len(stretch)))
            else:
                seen.add(stretch)
                new.append(at)
        yield batch.take(pa.array(new, pa.int64()))


def later_strings(table: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the strings in a table of distinct stretches that occur in an earlier one with the same key."""
    key, shift = table.column("key").to_numpy(), table.column("place").to_numpy()
    alone = np.append(True, key[1:] != key[:-1]) & np.append(key[1:] != key[:-1], True)
    table, key, shift = table.filter(pa.array(~alone)), key[~alone], shift[~alone]
    rows = len(key)
    stretches = table.column("stretch").to_pylist()
    sizes = np.array([len(s) for s in stretches], np.int64)
    left = shift.max(initial=0) - shift  # columns before the stretch, so that anchors stand in one column
    width = int((left + sizes).max(initial=0))
    letters = np.zeros((width, rows), np.uint8)
    column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - left, sizes)
    letters[column, np.repeat(np.arange(rows), sizes)] = np.frombuffer(b"".join(stretches), np.uint8)

    group = np.cumsum(np.append(True, key[1:] != key[:-1])[:rows]) * 256
    order = np.arange(rows)
    common = np.zeros(rows, np.int64)  # the common prefix of each suffix with the one before
    later = np.zeros((rows, width), bool)
    for at in range(width - 1, -1, -1) if rows else ():
        first = group[order] + letters[at, order]
        place = np.argsort(first, kind="stable")
        first, order = first[place], order[place]
        # Between two that now follow each other with the same byte, the least common prefix of the last round holds.
        least = np.minimum.reduceat(np.append(common, 0), place + 1)[:-1]
        common = np.append(0, np.where(first[1:] == first[:-1], least + 1, 0))
        starts = (left[order] <= at) & (at + length <= (left + sizes)[order])
        if starts.any():
            classes = np.flatnonzero(common < length)
            earliest = np.minimum.reduceat(np.where(starts, order, rows), classes)
            earliest = np.repeat(earliest, np.diff(np.append(classes, rows)))
            later[order, at] = starts & (order > earliest)
    row = np.repeat(np.arange(rows), width)
    a, b = spans(later.reshape(-1), row)
    begin = table.column("begin").to_numpy()[row[a]] - left[row[a]]
    ids = table.select(["doc", "crc"]).take(pa.array(row[a])).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [pa.array(ids.column(n).to_numpy()) for n in ("doc", "crc")]
        + [pa.array(begin + a % max(1, width)), pa.array(begin + b % max(1, width) + length)], SPAN_NAMES)


def compare_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    copies: list[tuple] = []
    for table in whole_groups(without_copies(batches, copies), "key"):
        yield later_strings(table, length)
        yield span_batch(copies)
        copies.clear()
    yield span_batch(copies)


def span_batch(spans: list[tuple]) -> pa.RecordBatch:
    columns = zip(*spans) if spans else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], SPAN_NAMES)


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, begins, ends in cuts_by_text(batch):
            data = text.encode()
            if begins is None:
                rows.append((len(data), 0, 0, data))
                continue
            gone = covered(begins, ends, len(data))
            pieces = np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)
            rows.append((len(data), int(gone.sum()), int(pieces), np.frombuffer(data, np.uint8)[~gone].tobytes()))
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: the UTF-8 bytes left of each text, as binary.

    A byte goes if a string of ``length`` bytes around it also starts earlier:
    in a document with a smaller ``doc_id`` (null first), or further ahead in
    its own.  ``n_spans`` counts the removed stretches.  Rows that repeat an id
    and its text are one document and get the same result each; a null text is
    empty; other columns are ignored.
    """
    texts = keyed_texts(docs)
    found = repeated_keys(texts, byte_symbols, length, anchor).mapInArrow(
        partial(stretch_batches, length=length, anchor=anchor),
        "key long, doc long, crc long, begin long, place long, stretch binary")
    return (with_removals(texts, compare(found, partial(compare_batches, length=length)))
            .mapInArrow(cut_batches, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(given_id(), "n_bytes", "n_removed", "n_spans", "kept"))
