"""The warehouse refresh: sources -> calendar and dimensions -> facts -> summary -> checks -> publish.

A run writes each table into its own run folder and reads it back before the
next step uses it, which fixes the surrogate keys once (facts look them up in
the written dimensions) and cuts the lineage, so a lost executor recomputes at
most one step.  A table whose folder is complete is not rebuilt when a stopped
run is resumed, and every write replaces its folder, so a restart never
duplicates rows.  Only after every check has run is the run published, in one
atomic step (see ``lumbung.sources.sinks.Warehouse``); until then readers keep
seeing the previous run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung import schemas as S
from lumbung.plans import dimensions as D
from lumbung.plans import facts as FT
from lumbung.plans import quality as Q
from lumbung.plans import summary as SM
from lumbung.plans.extracts import (customers_extract, devices_extract, extract_refunds,
                                    extract_transactions, reviews_extract)
from lumbung.plans.staged import StagedPlans
from lumbung.sources.sinks import Warehouse, overwrite_table, write_counted
from lumbung.sources.tables import Sources


class QualityError(RuntimeError):
    """Raised before publishing when a strict run finds rule violations."""


DIMENSIONS = ["dim_date", "dim_customer", "dim_product", "dim_location", "dim_payment_method",
              "dim_device"]
FACTS = ["fact_transactions", "fact_reviews", "fact_refunds"]
# Facts are written sorted by date within each file, so Parquet min/max
# statistics let date-range queries skip row groups.
_SORT = {"fact_transactions": ["date_key"], "fact_reviews": ["date_key"],
         "fact_refunds": ["date_key"]}


def _step(wh: Warehouse, run_id: str, table: str, build) -> DataFrame:
    """Write ``build()`` into the run folder unless a completed copy is there; read it back."""
    path = wh.table_path(run_id, table)
    if not wh.is_done(run_id, table):
        write_counted(build(), path, sort_within=_SORT.get(table))
    return wh.spark.read.parquet(path)


def steps(wh: Warehouse, run_id: str, builds: dict, workers: int = 8) -> dict[str, DataFrame]:
    """Run independent steps as concurrent Spark jobs (one thread each submits its job).

    Steps of one group never read each other's output, so running them
    together only fills the cluster better; a failure in any step fails the
    group after the others finish, and completed steps stay complete for a
    resumed run.
    """
    with ThreadPoolExecutor(max_workers=min(workers, len(builds))) as pool:
        futures = {name: pool.submit(_step, wh, run_id, name, build)
                   for name, build in builds.items()}
        return {name: f.result() for name, f in futures.items()}


class SourcePlans:
    """How each dimension and fact follows from the source tables."""

    def __init__(self, src: Sources):
        self.src = src

    def dimensions(self) -> dict[str, Callable[[], DataFrame]]:
        return {name: partial(getattr(D, name), self.src) for name in DIMENSIONS[1:]}

    def facts(self, built: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
        dims = FT.Dimensions(self.src, **built)
        return {name: partial(getattr(FT, name), self.src, dims) for name in FACTS}


def build_star(spark: SparkSession, plans: SourcePlans | StagedPlans, wh: Warehouse, run_id: str,
               calendar: tuple[dt.date, dt.date] = D.DEFAULT_CALENDAR) -> dict[str, DataFrame]:
    """Build (or resume) the calendar, dimensions and facts of one run; facts look keys up in the written dimensions."""
    t = steps(wh, run_id, {"dim_date": lambda: D.dim_date(spark, *calendar)} | plans.dimensions())
    return t | steps(wh, run_id, plans.facts({name: t[name] for name in DIMENSIONS[1:]}))


def build_tables(spark: SparkSession, plans: SourcePlans | StagedPlans, wh: Warehouse, run_id: str,
                 calendar: tuple[dt.date, dt.date] = D.DEFAULT_CALENDAR) -> dict[str, DataFrame]:
    """Build (or resume) the ten tables of one run, the summary last; returns them as read back."""
    t = build_star(spark, plans, wh, run_id, calendar)
    return t | steps(wh, run_id, {"agg_daily_fraud_summary": lambda: SM.daily_fraud_summary(
        *(t[name] for name in FACTS), t["dim_location"], t["dim_customer"])})


def new_run_id() -> str:
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def declared(table: str, rows: DataFrame) -> DataFrame:
    """Rows that fit in the types that the warehouse declares."""
    return rows.select(*(F.col(c.name).cast("string" if c.width else c.published).alias(c.name) for c in S.WAREHOUSE[table]))


CHECKS = ["not_null", "unique", "foreign_keys", "ranges", "widths"]


def check_builds(tables: dict[str, DataFrame], src: Sources) -> dict:
    """The five constraint checks of a run, each a separate job."""
    sources = {name: src[name] for name in S.SOURCE_SCHEMAS}
    return {
        "_check_not_null": lambda: Q.check_not_null(tables),
        "_check_unique": lambda: Q.check_unique(tables),
        "_check_foreign_keys": lambda: Q.check_foreign_keys(tables, sources),
        "_check_ranges": lambda: Q.check_ranges(tables["fact_reviews"], src.product_reviews,
                                                src.order_items),
        "_check_widths": lambda: Q.check_widths(tables),
    }


def run_checks(tables: dict[str, DataFrame], src: Sources) -> DataFrame:
    """All constraint checks as one report of (table_name, rule, violations)."""
    parts = [build() for build in check_builds(tables, src).values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_refresh(spark: SparkSession, src: Sources, root: str, run_id: str | None = None,
                      strict: bool = False,
                      calendar: tuple[dt.date, dt.date] = D.DEFAULT_CALENDAR) -> DataFrame:
    """Build, check and publish the ten warehouse tables; returns rows per published table.

    Every call starts a new run with a folder of its own, so neither a rejected
    run nor one over another source is ever published by a later call.  Only
    naming a stopped run by its ``run_id`` resumes it; the caller vouches that
    the source is the same (``Warehouse.unpublished_runs`` lists them).  With ``strict`` any
    violation raises ``QualityError`` before publishing, and the run can never
    be published later; without any, the declared column types are published.
    Otherwise violations are recorded in the run's check report and the run is
    published as built.  The report of row counts and metrics is written with
    the run.
    """
    wh = Warehouse(spark, root)
    run_id = run_id or new_run_id()
    if wh.is_rejected(run_id):
        raise QualityError(f"run {run_id} was rejected; start a new one")
    tables = build_tables(spark, SourcePlans(src), wh, run_id, calendar)
    checks = steps(wh, run_id, check_builds(tables, src))
    report = checks["_check_not_null"]
    for name in list(checks)[1:]:
        report = report.unionByName(checks[name])
    bad = Q.failed_rules(report)
    if strict and not bad.isEmpty():
        wh.reject(run_id)
        raise QualityError(f"run {run_id} not published: "
                           + "; ".join(f"{r.table_name} {r.rule}={r.violations}"
                                       for r in bad.collect()))
    if strict:
        for name in S.WAREHOUSE_TABLES:
            write_counted(declared(name, tables[name]), wh.published_path(run_id, name), sort_within=_SORT.get(name))
    steps(wh, run_id, {
        "_report_row_counts": lambda: Q.quality_row_counts(
            spark, {n: tables[n] for n in S.WAREHOUSE_TABLES}),
        "_report_metrics": lambda: Q.quality_metrics(
            tables["fact_transactions"], tables["fact_reviews"], tables["fact_refunds"]),
    })
    wh.publish(run_id)
    counts = spark.read.parquet(wh.table_path(run_id, "_report_row_counts"))
    return counts.select("table_name", "row_count")


def check_report(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The constraint-check report of a run (the published one by default)."""
    wh = Warehouse(spark, root)
    parts = [wh.read(f"_check_{c}", run_id) for c in CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(spark: SparkSession, src: Sources, target: str,
                   calendar: tuple[dt.date, dt.date] = D.DEFAULT_CALENDAR) -> DataFrame:
    """Full-refresh load of the calendar, five dimensions and three facts into ``target/<table>``.

    Each target is replaced (an empty table is still written with its
    schema); dimensions are written first and the facts look keys up in the
    written dimensions.  Returns ``(table_name, rows_written)``.
    """
    root = target.rstrip("/")

    def load(name: str, build) -> tuple[str, int]:
        return name, overwrite_table(build(), f"{root}/{name}")

    def load_all(builds: dict) -> list[tuple[str, int]]:
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            return list(pool.map(lambda kv: load(*kv), builds.items()))

    plans = SourcePlans(src)
    rows = load_all({"dim_date": lambda: D.dim_date(spark, *calendar)} | plans.dimensions())
    rows += load_all(plans.facts({n: spark.read.parquet(f"{root}/{n}") for n in DIMENSIONS[1:]}))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


EXTRACTS = {
    "transactions": extract_transactions,
    "customers": customers_extract,
    "reviews": reviews_extract,
    "refunds": extract_refunds,
    "devices": devices_extract,
}


def stage_extracts(spark: SparkSession, src: Sources, stage_root: str) -> DataFrame:
    """Write the five source extracts as staged Parquet tables (replacing earlier stages).

    Returns ``(extract_name, row_count)`` with the rows written to each.
    """
    root = stage_root.rstrip("/")

    def stage(item) -> tuple[str, int]:
        name, build = item
        return name, overwrite_table(build(src), f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=len(EXTRACTS)) as pool:
        rows = list(pool.map(stage, EXTRACTS.items()))
    return spark.createDataFrame(rows, "extract_name string, row_count bigint")


def published_row_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return wh.read("_report_row_counts").select("table_name", "row_count").where(
        F.col("table_name").isin(S.WAREHOUSE_TABLES))


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the published run's ten tables as temporary views for ``spark.sql``.

    The views point at the run that is published now; call again after the
    next publish to move them to the new run.
    """
    wh = Warehouse(spark, root)
    run_id = wh.current_run()
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {root}")
    for table in S.WAREHOUSE_TABLES:
        wh.read(table, run_id).createOrReplaceTempView(table)
    return list(S.WAREHOUSE_TABLES)


def register_tables(spark: SparkSession, root: str, database: str) -> list[str]:
    """Register the published run's tables in the catalog, each with its comment; data stays where it is.

    Tables published in their declared types are declared with them, bounded
    text included.  Call again after the next publish.
    """
    wh = Warehouse(spark, root)
    run_id = wh.published_run()
    for table in S.WAREHOUSE_TABLES:
        path = wh.readable_path(run_id, table)
        schema = S.declared_schema(table) if path == wh.published_path(run_id, table) else spark.read.parquet(path).schema
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet", schema=schema, description=S.TABLE_COMMENTS[table])
    return list(S.WAREHOUSE_TABLES)
