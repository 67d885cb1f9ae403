"""A manifest of a table: a tree of hashes that proves each row, and shows which rows have changed since.

Every row is a leaf.  The leaves of a tree (one for each source) hang, 16 by
16, on parents that hash their children's digests, up to one subroot; the
subroots hang on a root in the same way.  A parent keeps a copy of its hash
state before each child, so the digest it would have with another child comes
from that state, the other digest and the siblings to the right alone.

A tree may have any number of leaves.  Two levels are built at a time, in
blocks of 256 neighbours, each a small group of its own; the next blocks then
hold one node for each of these.  The way down goes through the same blocks:
what lies above one is given to it once, and all its nodes share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.texts import pick
from lumbung.sources.tables import fresh_dir

FAN = 16
LEVELS = 2
BLOCK = FAN ** LEVELS
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NODE = "tree string, at long, total long, digest string"
WAY = "tree string, block long, lefts array<string>, rights array<string>, subroot string, root string"
PROOF = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
         "folded_root string, verified boolean")


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or as a dash if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


class Step(NamedTuple):
    """A node's place below its parent, with the parent's hash state before that place."""

    before: object
    left: str
    right: str


class Way(NamedTuple):
    """From a node up to the root: its places, and the digests of all siblings there, in order."""

    steps: tuple[Step, ...]
    siblings: str


def runs(digests: list[str]) -> list[list[str]]:
    return [digests[at:at + FAN] for at in range(0, len(digests), FAN)]


def levels(digests: list[str], total: int) -> list[list[str]]:
    """The nodes of a block, then their parents, then theirs; none above the only node of a tree.

    ``total`` counts the tree's nodes beside and within the block.
    """
    grown = [digests]
    while total > 1 and len(grown) <= LEVELS:
        grown.append([hashlib.sha256("".join(run).encode()).hexdigest() for run in runs(grown[-1])])
        total = -(-total // FAN)
    return grown


def ways_up(grown: list[list[str]], above: Way) -> list[Way]:
    """The way from each of the lowest nodes of a block to the root, given that from the block's top."""
    ways = [above]
    for level in reversed(grown[:-1]):
        below = []
        for way, run in zip(ways, runs(level)):
            state = hashlib.sha256()
            for slot, digest in enumerate(run):
                left, right = "".join(run[:slot]), "".join(run[slot + 1:])
                below.append(Way((Step(state.copy(), left, right), *way.steps), left + right + way.siblings))
                state.update(digest.encode())
        ways = below
    return ways


def folded(digest: str, way: Way) -> str:
    """The root that follows if the node at the lower end of ``way`` has this digest."""
    for step in way.steps:
        state = step.before.copy()
        state.update((digest + step.right).encode())
        digest = state.hexdigest()
    return digest


def block_top(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    tree, block, total = (nodes.column(name)[0].as_py() for name in ("tree", "block", "total"))
    top, = levels(nodes.column("digest").to_pylist(), total)[-1]
    return pa.table({"tree": [tree], "at": [block], "total": [-(-total // BLOCK)], "digest": [top]})


def with_ways(above: pa.Table, nodes: pa.Table, results: Callable[[pa.Table, list[Way], dict], pa.Table]) -> pa.Table:
    """``results`` of the nodes of a block, in order, and their ways; ``above`` has one row, the way from its top."""
    nodes, top = nodes.sort_by("at"), above.to_pylist()[0]
    steps = tuple(Step(hashlib.sha256(left.encode()), left, right) for left, right in zip(top["lefts"], top["rights"]))
    grown = levels(nodes.column("digest").to_pylist(), nodes.column("total")[0].as_py())
    return results(nodes, ways_up(grown, Way(steps, "".join(step.left + step.right for step in steps))), top)


def node_ways(nodes: pa.Table, ways: list[Way], top: dict) -> pa.Table:
    """The ways of nodes that are tops of lower blocks."""
    lists = pa.list_(pa.string())
    return pa.table({
        "tree": nodes.column("tree"), "block": nodes.column("at"),
        "lefts": pa.array([[step.left for step in way.steps] for way in ways], lists),
        "rights": pa.array([[step.right for step in way.steps] for way in ways], lists),
        "subroot": [top["subroot"]] * len(ways), "root": [top["root"]] * len(ways)})


def leaf_proofs(leaves: pa.Table, ways: list[Way], top: dict) -> pa.Table:
    given, found = leaves.column("digest").to_pylist(), leaves.column("found").to_pylist()
    roots = [folded(now or leaf, way) for leaf, now, way in zip(given, found, ways)]
    return pa.table({
        "doc_id": leaves.column("doc_id"), "leaf": given, "subroot": [top["subroot"]] * len(ways), "root": [top["root"]] * len(ways),
        "proof_sha256": [hashlib.sha256(way.siblings.encode()).hexdigest() for way in ways],
        "folded_root": roots, "verified": [root == top["root"] for root in roots]})


def in_places(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``leaves`` with their place ``at`` in their tree, its number of leaves ``total``, and their ``block``.

    Sorted ranges are written first, so that the places counted within each
    and the leaves counted before it stay true to each other.  Equal rows may
    be parted, so no tree and no value has to fit in one range.
    """
    spark = leaves.sparkSession
    (leaves.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "row")
     .sortWithinPartitions("tree", *order).withColumn("line", F.monotonically_increasing_id())
     .withColumn("part", F.spark_partition_id()).drop("row").write.parquet(f"{folder}/ranges"))
    ranges = spark.read.parquet(f"{folder}/ranges")
    whole = Window.partitionBy("tree")  # a row for each range of a tree
    starts = ranges.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("lines")).select(
        "tree", "part", "first", F.sum("lines").over(whole).alias("total"),
        (F.sum("lines").over(whole.orderBy("part")) - F.col("lines")).alias("before"))
    placed = ranges.join(starts, ["tree", "part"]).withColumn("at", F.col("line") - F.col("first") + F.col("before"))
    placed.withColumn("block", F.expr(f"at div {BLOCK}")).drop("line", "part", "first", "before").write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places")


def storeys(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of all trees, then the tops of their blocks, and so on until each tree has one node; all are written."""
    grown, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        path = f"{folder}/storey-{len(grown)}"
        grown[-1].select("tree", "at", "total", "digest", "block").groupBy("tree", "block").applyInArrow(block_top, NODE).write.parquet(path)
        grown.append(nodes.sparkSession.read.parquet(path).withColumn("block", F.expr(f"at div {BLOCK}")))
        most = -(-most // BLOCK)
    return grown


def descend(tops: DataFrame, grown: list[DataFrame], results: Callable, schema: str) -> DataFrame:
    """``results`` of the lowest storey, given the ways from the top of each tree."""
    ways = tops
    for height in range(max(0, len(grown) - 2), -1, -1):
        last = height == 0
        ways = ways.groupBy("tree", "block").cogroup(grown[height].groupBy("tree", "block")).applyInArrow(
            partial(with_ways, results=results if last else node_ways), schema if last else WAY)
    return ways


def prove(docs: DataFrame, columns: list[str], tree: str = "source", found: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified`` of each row.

    A leaf is the digest of ``columns``.  ``found`` is the digest of the row as
    it is now, or null where nobody doubts it; it is folded up to
    ``folded_root``, and ``verified`` says whether that is the root.
    ``proof_sha256`` is the digest of all siblings on the way up.

    Rows stand in the order of ``doc_id``, those without one first, and equal
    ids in the order of their leaves; repeated rows are leaves of their own.
    Rows without a ``tree`` have one together, the first.  An empty table gives
    no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "manifest")
    leaves = pick(docs, *dict.fromkeys([*columns, tree, "doc_id"])).select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        row_digest([F.col(name) for name in columns]).alias("digest"),
        (F.lit(None) if found is None else found).cast("string").alias("found"))
    trees = storeys(in_places(leaves, ["doc_id", "digest"], f"{folder}/leaves"), f"{folder}/leaves")
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    crown = storeys(in_places(subroots, ["name"], f"{folder}/subroots"), f"{folder}/subroots")
    none = F.array().cast("array<string>")
    root = crown[-1].select("tree", "block", none.alias("lefts"), none.alias("rights"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    names = crown[0].select(F.col("at").alias("block"), F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    tops = descend(root, crown, node_ways, WAY).drop("tree", "subroot").join(names, "block").withColumn("block", F.lit(0).cast("long"))
    return descend(tops.select("tree", "block", "lefts", "rights", "subroot", "root"), trees, leaf_proofs, PROOF)
