"""Pack documents into training sequences of a fixed length: first-fit decreasing in random groups.

Documents are cut every ``length`` tokens, so only the last piece of each needs
a place.  Documents fall into random groups of bounded size, packed each on its
own: pieces go from the largest to the smallest into the first sequence with
room, found by a tournament tree over the free room of all sequences.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.texts import slices, whole_texts

SEQUENCE = 2048
GROUP_DOCS = 2000
WORDS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# White space as the vocabulary's rules know it; Python's own class has a few control characters more.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")
END = "<|endoftext|>"


@lru_cache(maxsize=2)
def byte_bpe(ranks: bytes) -> tiktoken.Encoding:
    """The encoder; the id after the last rank ends a text."""
    by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=by_bytes, special_tokens={END: len(by_bytes)})


def token_ids(text: str, ranks: bytes) -> np.ndarray:
    """The ids of a text as unsigned 32-bit integers.

    Of several white spaces before a word the last one belongs to the word.  A
    pattern that looks ahead for it takes too long, or too much memory, where
    white space is very long, so texts are parted at these places instead.
    """
    cuts = [end - 1 for end in (run.end() for run in SPACES.finditer(text)) if end < len(text) and not text.startswith(END, end)]
    parts = [text[begin:end] for begin, end in zip([0, *cuts], [*cuts, len(text)])]
    ids = [byte_bpe(ranks).encode_to_numpy(part, allowed_special="all") for part in parts]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def count_batches(batches: Iterator[pa.RecordBatch], ranks: bytes, end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    """``(doc_id, text)`` -> tokens of each document, its end included, and the CRC-32 of each piece's ids."""
    for batch in slices(batches):
        sizes, sums = [], []
        for text in batch.column("text").to_pylist():
            ids = np.append(token_ids(text, ranks), end_id).astype("<u4")
            sizes.append(len(ids))
            sums.append([zlib.crc32(ids[at:at + length]) for at in range(0, len(ids), length)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
            ["doc_id", "doc_tokens", "crcs"])


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size, all between 1 and ``room``."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * leaves)  # a node holds the most room of any bin below it; the root is 1
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            node += free[node] < size
        bins[item], offsets[item] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_group(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Place every piece of the documents of one group."""
    group = group.sort_values(["doc_id", "doc_tokens"], kind="stable", na_position="first").reset_index(drop=True)
    tokens = group["doc_tokens"].to_numpy()
    full = tokens // length  # pieces that fill a sequence
    rest = np.flatnonzero(tokens % length)
    bins, offsets = first_fit_decreasing(tokens[rest] % length, length)
    pieces = full + (tokens % length > 0)
    row = np.repeat(np.arange(len(group)), pieces)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    last = nth == full[row]
    sequence, offset = np.cumsum(~last) + len(rest) - 1, np.zeros(len(row), np.int64)
    sequence[last], offset[last] = bins, offsets
    return pd.DataFrame({
        "doc_id": group["doc_id"].to_numpy()[row], "start": nth * length,
        "length": np.where(last, tokens[row] % length, length), "ids_crc32": np.concatenate(group["crcs"].to_numpy()),
        "doc_tokens": tokens[row], "sequence_id": (int(group["pack_group"].iloc[0]) << 32) + sequence, "offset": offset})


def pack(docs: DataFrame, ranks: bytes, end_id: int = 1, length: int = SEQUENCE, group_docs: int = GROUP_DOCS) -> DataFrame:
    """One row for each piece of each document: where it starts there, and its sequence and offset.

    ``ranks`` is the content of a rank file, ``end_id`` follows each document.
    A null or empty text is its end id alone; repeated rows are documents of
    their own; other columns are ignored.  The number of groups follows the
    number of rows, which are counted first.
    """
    groups = max(1, round(docs.count() / group_docs))
    counted = whole_texts(docs).mapInArrow(
        partial(count_batches, ranks=ranks, end_id=end_id, length=length), "doc_id long, doc_tokens long, crcs array<long>")
    return (counted.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(
                lambda group: pack_group(group, length),
                "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"))
