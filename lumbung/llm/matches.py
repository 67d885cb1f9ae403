"""Exact search for the vectors with the highest inner products, by cells around pivots.

A further coordinate makes all vectors equally long, so that the highest inner
product is the least distance.  Queries and vectors are then grouped by the
nearest of a few pivots.  The distances of each cell's vectors nearest to its
pivot bound how far the matches of a group of queries can be, and only vectors
within that bound are copied to the group and compared with it.  The bounds
hold for any data; vectors that lie far apart in all directions leave them
little to rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.texts import pick
from lumbung.sources.tables import fresh_dir

GROUP_QUERIES = 4000
PART_VECTORS = 20_000
FEWEST_PIVOTS, MOST_PIVOTS = 8, 1024
AT_ONCE = 1 << 22  # scores held at a time
EXACT = 2.0 ** 53  # up to here doubles hold every whole number


def coordinates(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; missing coordinates are 0."""
    at = lists.offsets.to_numpy()
    sizes = np.diff(at)
    out = np.zeros((len(lists), width))
    column = np.arange(at[-1] - at[0]) - np.repeat(at[:-1] - at[0], sizes)
    out[np.repeat(np.arange(len(lists)), sizes), column] = lists.values.to_numpy(zero_copy_only=False)[at[0]:at[-1]]
    return out


def rows_of(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(len(packed), width)


def nearest_pivot(points: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each point and the distance; ``last`` is the further coordinate of the points."""
    squares = ((points ** 2).sum(1) + last ** 2)[:, None] + (pivots ** 2).sum(1) - 2 * (points @ pivots[:, :-1].T + last[:, None] * pivots[:, -1])
    cell = squares.argmin(1)
    return cell, np.sqrt(np.maximum(squares[np.arange(len(cell)), cell], 0))


def to_cells(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, square: float) -> Iterator[pa.RecordBatch]:
    """Each vector with its cell, and each query also with its group."""
    for batch in batches:
        points = coordinates(batch.column("embedding"), pivots.shape[1] - 1)
        last = np.sqrt(np.maximum(square - (points ** 2).sum(1), 0))
        cell, far = nearest_pivot(points, last, pivots)
        group, away = nearest_pivot(points, np.zeros(len(points)), pivots)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("vec_id"), batch.column("asks"), pa.array([p.tobytes() for p in points], pa.binary()),
             *map(pa.array, (cell, far, group, away))], ["row", "vec_id", "asks", "point", "cell", "far", "group", "away"])


def copy_to_groups(batches: Iterator[pa.RecordBatch], least: np.ndarray, most: np.ndarray, blocks: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """A copy of each vector for every block of queries that may need it, in the part where it is compared."""
    for batch in batches:
        cell, far = batch.column("cell").to_numpy(), batch.column("far").to_numpy()
        which, group = np.nonzero((least[:, cell] <= far).T & (far[:, None] <= most[:, cell].T))
        times = blocks[group]
        which, group = np.repeat(which, times), np.repeat(group, times)
        block = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        part = batch.column("row").to_numpy()[which] % parts
        chosen = batch.select(["row", "vec_id", "point"])
        for at in range(0, len(which), 10_000):
            piece = slice(at, at + 10_000)
            rows = chosen.take(pa.array(which[piece]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (group[piece], block[piece], part[piece])), *rows.columns],
                                             ["group", "block", "part", "row", "vec_id", "point"])


def best_here(queries: pa.Table, vectors: pa.Table, k: int, width: int) -> pa.Table:
    """The best ``k`` of these vectors for each of these queries."""
    vectors = vectors.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    asked, points = rows_of(queries.column("point"), width), rows_of(vectors.column("point"), width)
    if len(asked) and len(points) and np.abs(asked).max() * np.abs(points).max() * width >= EXACT:
        asked, points = asked.astype(np.int64), points.astype(np.int64)
    own = {row: at for at, row in enumerate(vectors.column("row").to_pylist())}
    nothing = -np.inf if asked.dtype == np.float64 else np.iinfo(np.int64).min
    found = []
    step = max(1, AT_ONCE // max(1, len(points)))
    for at in range(0, len(asked), step):
        scores = asked[at:at + step] @ points.T
        for line, row in enumerate(queries.column("row")[at:at + step].to_pylist()):
            if row in own:
                scores[line, own[row]] = nothing
        lines = np.arange(len(scores))
        for _ in range(min(k, len(points))):
            best = scores.argmax(1)  # the first of equals, which has the smallest id
            real = scores[lines, best] > nothing
            found.append((at + lines[real], best[real], scores[lines, best][real].astype(np.int64)))
            scores[lines, best] = nothing
    query, vector, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return pa.table({"row": queries.column("row").take(pa.array(query)), "query_id": queries.column("vec_id").take(pa.array(query)),
                     "vec_id": vectors.column("vec_id").take(pa.array(vector)), "other": vectors.column("row").take(pa.array(vector)),
                     "score": pa.array(score)})


def ranges_needed(near: list, groups: list, pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each group of queries and each cell, the least and most distance from the pivot that a match may have."""
    apart = np.sqrt(np.maximum(((pivots[:, None] - pivots) ** 2).sum(2), 0))
    radius, reach = np.zeros(len(pivots)), np.zeros(len(pivots))
    cells, distances = np.array([row["cell"] for row in near], int), np.array([row["far"] for row in near])
    for row in groups:
        radius[row["group"]] = row["radius"]
        # As many vectors as are asked for, and the query itself, are no farther than this.
        upper = np.sort(row["radius"] + apart[row["group"]][cells] + distances)
        reach[row["group"]] = upper[k] if len(upper) > k else np.inf
    slack = 1e-6 * (1 + apart.max(initial=0) + distances.max(initial=0))  # for rounding
    margin = (radius + reach)[:, None] + slack
    return apart - margin, apart + margin


def best_matches(vectors: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` other vectors with the highest inner products for each query.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components are whole
    numbers; ``asks`` says of ``vec_id`` whether the row is a query.  Ties go to
    the smaller id, those without an id last.  Vectors that are null or hold a
    null or a number that is not finite take no part; shorter ones end in
    zeros.  Each row is a vector of its own, so a repeated row is a match of
    its copy.  With fewer than ``k`` others all are returned, and an empty
    table gives no rows.  Products must fit in 64 bits.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "matches")
    whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = pick(vectors, "vec_id", "embedding").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(whole)
    given = given.select("vec_id", "embedding", F.coalesce(asks, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    count, queries, most, width = given.agg(F.count("*"), F.count_if("asks"), F.max(square), F.max(F.size("embedding"))).first()
    width, most = max(1, width or 0), most or 0.0
    wanted = min(MOST_PIVOTS, max(FEWEST_PIVOTS, -(-queries // GROUP_QUERIES)))
    drawn = given.orderBy(F.xxhash64("vec_id", "row")).limit(wanted).select("embedding").collect()
    pivots = np.zeros((max(1, len(drawn)), width + 1))
    for pivot, row in zip(pivots, drawn):
        pivot[:len(row[0])] = row[0]
    pivots[:, -1] = np.sqrt(np.maximum(most - (pivots ** 2).sum(1), 0))
    pivots = np.unique(pivots, axis=0)

    schema = "row long, vec_id long, asks boolean, point binary, cell long, far double, group long, away double"
    given.mapInArrow(partial(to_cells, pivots=pivots, square=most), schema).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    nth = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    near = cells.select("cell", "far").withColumn("nth", nth).where(F.col("nth") <= k + 1).collect()  # k + 1 for each pivot
    groups = cells.where("asks").groupBy("group").agg(F.max("away").alias("radius"), F.count("*").alias("queries")).collect()
    blocks = np.zeros(len(pivots), int)
    for row in groups:
        blocks[row["group"]] = -(-row["queries"] // GROUP_QUERIES)
    least, furthest = ranges_needed(near, groups, pivots, k)
    parts = max(1, -(-count // PART_VECTORS))

    copies = cells.mapInArrow(partial(copy_to_groups, least=least, most=furthest, blocks=blocks, parts=parts),
                              "group long, block long, part long, row long, vec_id long, point binary")
    in_group = F.element_at(F.array(*(F.lit(int(n)) for n in np.maximum(blocks, 1))), (F.col("group") + 1).cast("int"))
    asked = cells.where("asks").select("group", F.pmod(F.xxhash64("row"), in_group).alias("block"),
                                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "row", "vec_id", "point")
    keys = ["group", "block", "part"]
    found = asked.groupBy(keys).cogroup(copies.groupBy(keys)).applyInArrow(
        partial(best_here, k=k, width=width), "row long, query_id long, vec_id long, other long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
