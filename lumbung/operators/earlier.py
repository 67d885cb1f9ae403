"""What had happened before each row: totals over the earlier events of its key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def microseconds(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})")


def with_earlier(rows: DataFrame, events: DataFrame, key: str, time: str, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """``rows`` with a column per entry of ``totals``: its aggregate over all ``events`` of the same ``key`` before ``time``.

    Before is strict: events of the same instant don't count, nor do those
    without a key or time.  A row without earlier events gets NULL.  The
    aggregates must be of a kind that can be taken of its own results, such as
    a sum, a maximum or a minimum, over the column of ``events`` that has the
    entry's name.

    A key's events are summed up by the hour, and only these sums are run
    through in one place.  Each hour of a key then starts from its sum of all
    hours before, so a key that holds a large share of all rows is spread over
    as many tasks as it has hours.
    """
    start = F.col("_at") - F.pmod("_at", F.lit(HOUR))
    place = lambda df, *more: df.select(F.col(key).alias("_key"), microseconds(time).alias("_at"), *more).withColumn("_hour", start)
    known = place(events.where(F.col(key).isNotNull() & F.col(time).isNotNull()), *totals)
    asked = place(rows, F.struct(*rows.columns).alias("_row"))

    hours = (known.unionByName(asked.select("_key", "_hour"), allowMissingColumns=True)
             .groupBy("_key", "_hour").agg(*(of(name).alias(name) for name, of in totals.items())))
    past = Window.partitionBy("_key").orderBy("_hour").rangeBetween(Window.unboundedPreceding, -1)
    carried = (hours.select("_key", "_hour", *(of(name).over(past).alias(name) for name, of in totals.items()))
               .withColumn("_at", F.col("_hour") - 1))

    before = Window.partitionBy("_key", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    together = known.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    return (together.select("_row", *(of(name).over(before).alias(name) for name, of in totals.items()))
            .where("_row IS NOT NULL").select("_row.*", *totals))
