"""Profile of the source tables, to read before building or tuning a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources.tables import Sources

DIGEST = 64  # hexadecimal digits of SHA-256


def column_values(table: DataFrame, name: str) -> DataFrame:
    """``(table_name, column_name, value, length)`` for every value of every column.

    Values are text; a text at least as long as a digest is replaced by its digest.
    """
    def entry(field):
        text = F.col(field.name).cast("string")
        is_text = isinstance(field.dataType, StringType)
        value = F.when(F.length(text) >= DIGEST, F.sha2(text, 256)).otherwise(text) if is_text else text
        return F.struct(F.lit(field.name).alias("column_name"), value.alias("value"),
                        (F.length(text) if is_text else F.lit(None)).cast("long").alias("length"))
    return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*map(entry, table.schema))))


def profile_sources(src: Sources) -> DataFrame:
    """Per source column: rows, NULLs, different values, rows with the commonest value, and characters of the longest text.

    Equal values are counted together before they are sent anywhere, so neither
    a column with few values nor one with a very common value burdens one task.
    """
    values = reduce(DataFrame.union, (column_values(src[name], name) for name in SOURCE_SCHEMAS))
    column = ["table_name", "column_name"]
    counts = values.groupBy(*column, "value").agg(F.count("*").alias("rows"), F.max("length").alias("length"))
    filled = F.when(F.col("value").isNotNull(), F.col("rows"))
    found = counts.groupBy(*column).agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_values"), F.max(filled).alias("commonest_rows"), F.max("length").alias("max_length"))
    names = src.spark.createDataFrame([(name, field) for name in SOURCE_SCHEMAS for field in src[name].columns],
                                      "table_name string, column_name string")
    return names.join(found, column, "left").na.fill(0, ["row_count", "null_count", "distinct_values", "commonest_rows"])
