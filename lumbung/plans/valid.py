"""Publishing only the rows that satisfy the warehouse schema, in its declared types.

A row that breaks a rule is set aside together with the names of all rules it
broke.  Dimensions are judged first; a fact row that refers to a dimension row
set aside is set aside as well, and the summary covers published facts only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung import schemas as S
from lumbung.plans import quality as Q
from lumbung.plans import summary as SM
from lumbung.plans import warehouse as W
from lumbung.sources.sinks import Warehouse, write_counted
from lumbung.sources.tables import Sources

RULES = "broken_rules"
COUNTS = "table_name string, built_rows bigint, published_rows bigint, quarantined_rows bigint"


def repeated_keys(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keys that more than one row has; one with a NULL part identifies nothing and repeats none."""
    known = reduce(Column.__and__, (F.col(name).isNotNull() for name in key))
    return rows.where(known).groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1").select(*key)


def missing_parents(rows: DataFrame, column: str, parents: DataFrame, parent_column: str) -> DataFrame:
    """Values of a reference that no published parent row has.

    Each value counts once, so a very common one costs no more than a rare one.
    """
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    return values.join(parents.select(F.col(parent_column).alias(column)), column, "left_anti")


def judged(table: str, rows: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the names of the rules that each one breaks.

    What breaks a key or a reference is found first, as a list of values that
    is short unless much is wrong, and the rows are then joined with that.
    """
    names = rows.columns
    broken = {f"not_null:{name}": F.col(name).isNull() for name in S.required_columns(table)}
    broken |= {f"width:{c.name}": Q.too_wide(F.col(c.name), c.published, c.width) for c in Q.width_rules(table)}
    if table == "fact_reviews":
        broken["range:rating"] = ~F.col("rating").between(1, 5)
    lists = [("unique:" + ",".join(key), list(key), repeated_keys(rows, key)) for name, key in S.WAREHOUSE_KEYS if name == table]
    lists += [(f"fk:{column}->{parent}.{parent_column}", [column], missing_parents(rows, column, published[parent], parent_column))
              for child, column, parent, parent_column in S.WAREHOUSE_REFERENCES if child == table]
    for number, (rule, key, values) in enumerate(lists):
        rows = rows.join(values.withColumn(f"_found{number}", F.lit(True)), key, "left")
        broken[rule] = F.col(f"_found{number}").isNotNull()
    return rows.select(*names, F.array_compact(F.array(*(F.when(found, rule) for rule, found in broken.items()))).alias(RULES))


def publish_valid_rows(wh: Warehouse, run_id: str, table: str, rows: DataFrame,
                       published: dict[str, DataFrame]) -> tuple[str, int, int, int]:
    """Write the valid rows of a table in their declared types, and the others as they are with their rules."""
    path = f"{wh.run_dir(run_id)}/judged/{table}"
    built = write_counted(judged(table, rows, published), path)
    verdicts = wh.spark.read.parquet(path)
    valid = verdicts.where(F.size(RULES) == 0)
    kept = write_counted(W.declared(table, valid), wh.published_path(run_id, table))
    aside = write_counted(verdicts.where(F.size(RULES) > 0), wh.quarantine_path(run_id, table))
    return table, built, kept, aside


def publish_valid_warehouse(spark: SparkSession, src: Sources, root: str) -> DataFrame:
    """Build the warehouse and publish its valid rows; returns built, published and quarantined rows by table.

    Each call is a run of its own that replaces the published and quarantined
    rows of the one before, all tables at once.  ``Warehouse.quarantined``
    reads what was set aside.
    """
    wh, run_id = Warehouse(spark, root), W.new_run_id()
    built = W.build_star(spark, W.SourcePlans(src), wh, run_id)
    published: dict[str, DataFrame] = {}
    counts = []

    def publish(names: list[str], tables: dict[str, DataFrame]) -> None:
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            counts.extend(pool.map(lambda name: publish_valid_rows(wh, run_id, name, tables[name], published), names))
        published.update({name: spark.read.parquet(wh.published_path(run_id, name)) for name in names})

    publish(W.DIMENSIONS, built)
    publish(W.FACTS, built)
    summary = SM.daily_fraud_summary(*(published[name] for name in [*W.FACTS, "dim_location", "dim_customer"]))
    publish(["agg_daily_fraud_summary"], {"agg_daily_fraud_summary": summary})
    wh.publish(run_id)
    return spark.createDataFrame(counts, COUNTS)
