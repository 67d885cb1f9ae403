"""Command line: ``python -m lumbung <command> ...`` (or the same through ``spark-submit``).

    refresh SOURCE WAREHOUSE [--strict] [--run-id ID]
        Build, check and publish the warehouse; prints rows per published table.
    job NAME SOURCE OUTPUT
        Run one job over SOURCE and write its result as Parquet to OUTPUT.
    list
        List the job names.

The Spark session comes from the environment (spark-submit settings or
spark-defaults); on a cluster set spark.checkpoint.dir to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lumbung import jobs
from lumbung.plans import warehouse
from lumbung.session import JOB_CONF
from lumbung.sources.tables import Sources


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters) == ["spark", "folder"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lumbung")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("source")
    r.add_argument("warehouse")
    r.add_argument("--strict", action="store_true")
    r.add_argument("--run-id")
    j = sub.add_parser("job")
    j.add_argument("name", choices=job_names())
    j.add_argument("source")
    j.add_argument("output")
    sub.add_parser("list")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    builder = SparkSession.builder.appName(f"lumbung-{args.command}")
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if args.command == "refresh":
        counts = warehouse.warehouse_refresh(spark, Sources(spark, args.source), args.warehouse,
                                             run_id=args.run_id, strict=args.strict)
        for row in counts.orderBy("table_name").collect():
            print(f"{row.table_name}\t{row.row_count}")
    else:
        getattr(jobs, args.name)(spark, args.source).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
