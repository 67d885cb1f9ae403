"""Exact medians of groups of any size.

Collecting a group's values in one task fails for a group that grows with the
data.  Here rows are first counted in ranges of values, the range that holds
the middle is found from these counts, and only its different values are
looked at one by one.  Values with a fixed number of decimals have few of
either, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str, span: Column) -> DataFrame:
    """``keys`` (never NULL) and ``median``: the middle value, or the mean of the middle two, as a double.

    ``value`` is a number without NULLs; ``span`` is a function of it that never falls as it
    rises, such as its whole part.
    """
    counts = rows.groupBy(*keys, span.alias("_span"), value).agg(F.count("*").alias("_rows"))
    by_span = counts.groupBy(*keys, "_span").agg(F.sum("_rows").alias("_in_span"))
    group = Window.partitionBy(*keys)
    up_to = F.sum("_in_span").over(group.orderBy("_span"))
    total = F.sum("_in_span").over(group)
    # Of n rows in order, the middle ones are the number (n + 1) div 2 and the number n div 2 + 1.
    middle = (by_span.select(*keys, "_span", (up_to - F.col("_in_span")).alias("_before"), up_to.alias("_up_to"), total.alias("_all"))
              .withColumns({"_low": F.expr("(_all + 1) div 2"), "_high": F.expr("_all div 2 + 1")})
              .where("_before < _high AND _up_to >= _low").drop("_up_to", "_all"))
    last = F.col("_before") + F.sum("_rows").over(Window.partitionBy(*keys, "_span").orderBy(value))
    near = counts.join(middle, [*keys, "_span"]).withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_rows") + 1)
    holds = lambda rank: F.col(rank).between(F.col("_first"), F.col("_last"))
    number = F.col(value).cast("double")
    return near.groupBy(*keys).agg(((F.max(F.when(holds("_low"), number)) + F.max(F.when(holds("_high"), number))) / 2).alias("median"))
