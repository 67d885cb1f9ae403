"""Remove passages of words that occurred earlier in the corpus.

Every window of 20 words has a Rabin-Karp hash.  A window that also starts
earlier is a repeat, and its words are removed; overlapping repeats merge into
one interval.  Windows whose anchor (see ``runs``) is unique count as single
without being sent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.runs import (MULTIPLIER, SLICE, batch_runs, chosen, compare, covered, cuts_by_text, listed, mixed, parted,
                              repeated_keys, rolling_hashes, sent_rows, text_bytes, with_removals)
from lumbung.llm.texts import given_id, keyed_texts, slices

WINDOW = 20
ANCHOR = 5
COMMON = 10_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_hashes(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and the number of words before each text."""
    data, texts = text_bytes(column)
    space = SPACE[data]
    begins = ~space
    inside = np.append(True, space)[:-1]
    inside[texts[:-1][texts[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & inside)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    powers = np.cumprod(np.full(int(place.max()) + 1, MULTIPLIER))
    letters = np.where(space, np.uint64(0), data.astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(letters, starts)), np.searchsorted(starts, texts)


def run_batches(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The hashes of all windows whose anchor is repeated."""
    for batch in slices(batches, most=SLICE):
        words, bounds, runs, row = batch_runs(batch, word_hashes, window, anchor)
        runs, row = chosen(runs, row, batch.column("keys"))
        if not len(row):
            continue
        hashes = rolling_hashes(words, window)
        runs, row = parted(runs, row, listed(runs, row, batch.column("common_keys")), hashes)
        before = np.cumsum(runs.count) - runs.count
        of_run = np.repeat(runs.start - before, runs.count) + np.arange(runs.count.sum())
        content = np.add.reduceat(mixed(hashes[of_run]), before)
        leaders, sent = sent_rows(batch, runs, row, bounds, content, window)
        raw = hashes.tobytes()
        content = [raw[8 * a:8 * (a + n)] for a, n in zip(runs.start[leaders].tolist(), runs.count[leaders].tolist())]
        content = pa.array(content + [None] * (len(sent[0]) - len(leaders)), pa.binary())
        yield pa.RecordBatch.from_arrays([*map(pa.array, sent), content], ["key", "doc", "crc", "begin", "end", "hashes"])


def later_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that occurred before among those with the same anchor.

    Most runs with an anchor are equal; single windows are compared only from
    the second different run on.
    """
    single = lambda run: [run[i:i + 8] for i in range(0, len(run), 8)]
    key, last, runs, windows = None, None, set(), set()
    for batch in batches:
        found = []
        for this, doc, crc, begin, end, run in zip(*(column.to_pylist() for column in batch.columns)):
            if this != key:
                key, last, runs, windows = this, None, set(), set()
            if (doc, crc, begin) == last:
                continue  # the same row of the table again
            last = doc, crc, begin
            if run is None or run in runs:
                found.append((doc, crc, begin, end))
                continue
            if runs:
                if not windows:
                    windows.update(*map(single, runs))
                new = single(run)
                found += [(doc, crc, at, at + window) for at, h in enumerate(new, begin) if h in windows]
                windows.update(new)
            runs.add(run)
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "crc", "begin", "end"])


def without_words(text: str, gone: np.ndarray) -> str:
    """The text without the words that are ``gone`` and the white space after them."""
    starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
    turns = np.flatnonzero(np.diff(gone, prepend=True, append=True)).tolist()  # where kept words begin and end, in turn
    pieces = [text[starts[begin]:starts[end]] for begin, end in zip(turns[::2], turns[1::2])]
    return text[:starts[0]] + "".join(pieces)


def cut_batches(batches: Iterator[pa.RecordBatch], names: list[str], layout: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, begins, ends in cuts_by_text(batch):
            words, removed = text.encode().split(), 0
            size = len(words)
            if begins is not None:
                gone = covered(begins, ends, size)
                words, removed = compress(words, (~gone).tolist()), int(gone.sum())
            if layout:
                rows.append((size, removed, without_words(text, gone) if removed else text))
            else:
                rows.append((size, removed, b" ".join(words).decode()))
        words, removed, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, names), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            [*names, "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, also: Sequence[str] = (),
                             layout: bool = False, common: int = COMMON) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: the words left of each text, with a space between.

    With ``layout`` they keep the white space that they had after them.

    Earlier means a smaller ``doc_id`` (null first), or the same document and
    an earlier place.  Rows that repeat an id and its text are one document and
    get the same result each, with their own columns that ``also`` names; a null
    text has no words and is empty.  Windows around an anchor that occurs more
    than ``common`` times are compared one by one in many tasks, others together.
    """
    texts, rows, names = keyed_texts(docs), keyed_texts(docs, *(name for name in also if name != "text")), ["doc", *also]
    measures = {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept": F.lit(None).cast("string")}
    sizes = {"window": window, "anchor": anchor}
    found = repeated_keys(texts, word_hashes, **sizes, common=common).mapInArrow(
        partial(run_batches, **sizes),
        "key long, doc long, crc long, begin long, end long, hashes binary")
    return (with_removals(rows, compare(found, partial(later_windows, window=window)))
            .mapInArrow(partial(cut_batches, names=names, layout=layout), rows.select(names).withColumns(measures).schema)
            .select(given_id(), *measures, *also))
