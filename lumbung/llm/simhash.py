"""Near-duplicate documents by SimHash, with pivot distance tables.

A document's fingerprint has a bit set where most of its shingles' hashes have
it set.  Fingerprints are linked that differ in at most a few bits.  For every
distinct fingerprint the Hamming distances to a fixed set of reference
fingerprints are computed once.  By the triangle inequality two fingerprints
are at least as far apart as any two such distances differ, so most pairs are
discarded by comparing small tables, and only the rest are verified.

Candidates come from agreement on parts of the fingerprint: cut into blocks,
two linked fingerprints agree on all but as many blocks as bits may differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.texts import NULL_ID, given_id, keyed_texts, slices, whole_groups
from lumbung.operators.graph import component_roots
from lumbung.sources.tables import fresh_dir, work_dir

SEED = 42
GROUP = 4096
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot", i) for i in range(16)], np.uint64)


def fingerprint(text: str, shingle: int) -> int:
    """SimHash over word shingles, repeats included, as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(part, SEED) for part in parts], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        set_bits += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [fingerprint(text, shingle) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, pa.int64())], ["doc", "print"])


def pivot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distances of each fingerprint to the reference fingerprints, a byte each."""
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        table = np.bitwise_count(prints[:, None] ^ PIVOTS[None])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(map(bytes, table), pa.binary())], ["print", "distances"])


def block_keys(bits: int, agreeing: int) -> F.Column:
    """Hashes of all choices of ``agreeing`` blocks, of ``bits`` + ``agreeing``; linked fingerprints share one."""
    edges = np.linspace(0, 64, bits + agreeing + 1).astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [sum(chosen) - (1 << 64) * (sum(chosen) >> 63) for chosen in combinations(masks, agreeing)]
    return F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)))


def group_links(prints: np.ndarray, table: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Enough of the links within a group to connect all that are linked: fewer than it has members."""
    label = np.arange(len(prints))
    for i in range(len(prints) - 1):
        rest = np.flatnonzero(label[i + 1:] != label[i]) + i + 1
        rest = rest[np.abs(table[rest] - table[i]).max(1, initial=0) <= bits]
        rest = rest[np.bitwise_count(prints[rest] ^ prints[i]) <= bits]
        for j in rest.tolist():
            if label[j] != label[i]:
                yield i, j
                label[label == label[j]] = label[i]


def link_batches(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints sorted by group."""
    for table in whole_groups(batches, "group"):
        groups, prints = table.column("group").to_numpy(), table.column("print").to_numpy()
        distances = np.frombuffer(b"".join(table.column("distances").to_pylist()), np.int8).reshape(-1, len(PIVOTS))
        edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
        found = [(a + i, a + j) for a, b in zip(edges.tolist(), edges[1:].tolist()) if b - a > 1
                 for i, j in group_links(prints[a:b].view(np.uint64), distances[a:b], bits)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])


def links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``prints(print)`` with few enough differing bits.

    With more fingerprints the candidates must agree on more blocks, which
    keeps groups small.  A group that is large all the same is dealt out in
    parts, and every two parts meet in a group of their own.
    """
    count = prints.count()
    agreeing = 2 + (count > 2**22) + (count > 2**28)
    table = prints.select("print").mapInArrow(pivot_batches, "print long, distances binary")
    blocks = table.withColumn("block", F.explode(block_keys(bits, agreeing)))
    # Written, so that Spark knows how few these are before it plans the join, and needn't shuffle all blocks for it.
    folder = fresh_dir(prints.sparkSession, "large-blocks")
    (blocks.groupBy("block").count().where(F.col("count") > GROUP)
     .select("block", F.ceil(F.col("count") / GROUP).alias("parts")).write.parquet(folder))
    large = prints.sparkSession.read.parquet(folder)
    grouped = (blocks.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
               .withColumn("part", F.pmod(F.xxhash64("print"), "parts"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select(F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("group"),
                       "print", "distances"))
    return (grouped.repartition("group").sortWithinPartitions("group")
            .mapInArrow(partial(link_batches, bits=bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are in one component if a chain of fingerprints with at most
    ``bits`` differing bits connects them; its id is the smallest ``doc_id``
    in it, null if none of its documents has an id.  All texts without words
    have fingerprint 0.  Repeated rows fall in one component; other columns
    are ignored.
    """
    work_dir(docs.sparkSession)
    prints = keyed_texts(docs).select("doc", "text").mapInArrow(
        partial(fingerprint_batches, shingle=shingle), "doc long, print long").checkpoint()
    distinct = prints.groupBy("print").agg(F.min(F.when(F.col("doc") != NULL_ID, F.col("doc"))).alias("least"))
    roots = component_roots(links(distinct, bits))
    members = (distinct.join(roots, distinct["print"] == roots["node"], "left")
               .select("print", "least", F.coalesce("root", "print").alias("component")))
    ids = members.groupBy("component").agg(F.min("least").alias("component_id"))
    components = members.join(ids, "component").select("print", "component_id")
    return prints.join(components, "print").select(
        given_id(), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
