"""Surrogate keys, keep-first de-duplication and key lookups.

These are the three table operations every dimension and fact build leans on.
All of them avoid a single-partition step and survive a key that holds a large
share of the rows:

* ``dense_key`` numbers rows 1..N by (bucket, key) where the bucket is a pure
  function of the key (an MD5 prefix): the rows are written once, then
  counted per bucket and numbered within each.  A global ``row_number()``
  window would run in one task.
* ``keep_first`` picks one whole row per key with an aggregate over a struct,
  which Spark combines map-side, so a hot key never lands in one task whole.
* ``lookup`` attaches a dimension key with a left join, optionally treating
  NULL as equal to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.sources.tables import stored

# Number of numbering buckets.  A bucket is a pure function of the key, so it
# does not depend on partitioning, task retries or shuffle order.
BUCKETS = 1 << 16
_SEP = "\x1f"    # separates key parts in the text a bucket is hashed from
_NULL = "\x00"   # stands for a NULL key part in that text


def _sort_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def key_text(cols: Sequence[str]) -> Column:
    """Canonical text of a (possibly composite) key: parts joined by U+001F, NULL as U+0000."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(_NULL)) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws(_SEP, *parts)


def text_bucket(cols: Sequence[str], buckets: int = BUCKETS) -> Column:
    """Bucket of any key: the first 32 bits of the MD5 of its canonical text, mod ``buckets``.

    A hash rather than ``id mod buckets`` keeps buckets even for ids issued
    with a stride (sharded id generators), and spreads one large order's
    lines when the key includes the line ids.
    """
    head = F.conv(F.substring(F.md5(key_text(cols)), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")


def dense_key(df: DataFrame, key: str, order: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Add ``key`` = 1..N, numbering rows by (bucket, ``order`` ascending, NULLs last).

    ``bucket`` defaults to ``text_bucket`` of all order columns.  Because
    the bucket is a function of the row alone, the per-bucket counts and the
    per-bucket positions agree however often either side is recomputed (a
    lost executor, a re-planned stage).  ``order`` should identify a row;
    with ties the numbering stays dense and unique, but tied rows may swap
    numbers between runs.

    Cost: ``df`` is evaluated once and written; the written rows are counted
    per bucket, and shuffled by bucket to be numbered (each task sorts its
    buckets), with a broadcast of at most ``BUCKETS`` offsets.  Buckets of distinct keys are near-uniform, so no
    task gets more than its share; no single-partition step touches the rows.
    """
    if bucket is None:
        bucket = text_bucket(order)
    b = stored(df.withColumn("_bucket", bucket), "unnumbered")
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most BUCKETS + 1 rows: a single-task window here is bounded by that constant.
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    ranked = b.withColumn("_rn", F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*_sort_cols(order))))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(key, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))


def next_keys(df: DataFrame, key: str, order: Sequence[str], existing: DataFrame) -> DataFrame:
    """``df`` with ``key`` filled where it is NULL, by dense numbers above the largest in ``existing``."""
    df = stored(df, "partly-numbered")
    top = existing.agg(F.max(key)).first()[0] or 0  # one scalar
    new = dense_key(df.where(F.col(key).isNull()).drop(key), key, order).withColumn(key, F.col(key) + F.lit(int(top)))
    return df.where(F.col(key).isNotNull()).unionByName(new)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``payload`` from the row that sorts first by ``order``.

    NULL key parts group together.  ``order`` columns sort NULLs first, so give
    them non-NULL values (or a rank) where that matters.  The result has
    ``keys`` followed by ``payload``.
    """
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], key: str,
           alias: str, null_safe: bool = False, broadcast: bool = False) -> DataFrame:
    """Left-join ``dim`` to ``df`` and add ``dim[key]`` as ``alias``.

    ``on`` pairs a ``df`` column with a ``dim`` column.  With ``null_safe`` a
    NULL matches a NULL.  ``dim`` must be unique on its ``on`` columns, so the
    join never multiplies rows.  ``broadcast`` is only for dimensions whose size
    has a known bound; otherwise Spark's adaptive planner picks the join.
    """
    right_cols = [F.col(d).alias(f"_lk{i}") for i, (_, d) in enumerate(on)]
    right = dim.select(*right_cols, F.col(key).alias(alias))
    if broadcast:
        right = F.broadcast(right)
    cond = None
    for i, (c, _) in enumerate(on):
        left, r = df[c], right[f"_lk{i}"]
        part = left.eqNullSafe(r) if null_safe else left == r
        cond = part if cond is None else cond & part
    out = df.join(right, cond, "left")
    return out.drop(*[f"_lk{i}" for i in range(len(on))])
