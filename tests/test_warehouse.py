"""Running the warehouse: publish, rerun, strict mode, resume, full-refresh load, staging."""

from __future__ import annotations

import os
import tempfile

import pytest

from lumbung import jobs
from lumbung import schemas as S
from lumbung.plans import warehouse as W
from lumbung.sources.sinks import Warehouse
from lumbung.sources.tables import Sources


def counts(df, key="table_name", value="row_count"):
    return {r[key]: r[value] for r in df.collect()}


def test_refresh_publishes_ten_tables_and_reruns_identically(spark, sf0001):
    root = tempfile.mkdtemp(prefix="wh-")
    src = Sources(spark, sf0001)
    first = counts(W.warehouse_refresh(spark, src, root))
    assert set(first) == set(S.WAREHOUSE_TABLES)
    assert first["fact_transactions"] == jobs.fact_transactions(spark, sf0001).count()
    assert first["agg_daily_fraud_summary"] == jobs.agg_daily_fraud_summary(spark, sf0001).count()
    wh = Warehouse(spark, root)
    run1 = wh.current_run()
    second = counts(W.warehouse_refresh(spark, src, root))
    run2 = wh.current_run()
    assert second == first and run2 != run1
    for table in S.WAREHOUSE_TABLES:
        a, b = wh.read(table, run1), wh.read(table, run2)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_strict_run_with_violations_publishes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="wh-")
    src = Sources(spark, sf0001)
    W.warehouse_refresh(spark, src, root)
    before = Warehouse(spark, root).current_run()
    with pytest.raises(W.QualityError):
        W.warehouse_refresh(spark, src, root, run_id="strict-run", strict=True)
    assert Warehouse(spark, root).current_run() == before
    with pytest.raises(W.QualityError):
        W.warehouse_refresh(spark, src, root, run_id="strict-run")
    with pytest.raises(ValueError):
        Warehouse(spark, root).publish("strict-run")


def test_rejected_run_is_not_published_by_the_next_one(spark, sf0001):
    root = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(W.QualityError):
        W.warehouse_refresh(spark, Sources(spark, sf0001), root, strict=True)
    few = Sources(spark, sf0001)
    few = few.with_tables(customers=few.customers.where("customer_id <= 20"))
    assert counts(W.warehouse_refresh(spark, few, root))["dim_customer"] == few.customers.count()


def test_stopped_run_resumes_without_rebuilding(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="wh-")
    src = Sources(spark, sf0001)
    real_step = W._step

    def stop_at_facts(wh, run_id, table, build):
        if table == "fact_transactions":
            raise KeyboardInterrupt("stopped")
        return real_step(wh, run_id, table, build)

    monkeypatch.setattr(W, "_step", stop_at_facts)
    with pytest.raises(KeyboardInterrupt):
        W.warehouse_refresh(spark, src, root)
    monkeypatch.setattr(W, "_step", real_step)
    wh = Warehouse(spark, root)
    assert wh.current_run() is None
    (run_id,) = wh.unpublished_runs()
    dim = os.path.join(wh.table_path(run_id, "dim_customer"), "_SUCCESS")
    stamp = os.path.getmtime(dim)
    got = counts(W.warehouse_refresh(spark, src, root, run_id=run_id))
    assert wh.current_run() == run_id and os.path.getmtime(dim) == stamp
    assert got["dim_customer"] == jobs.dim_customer(spark, sf0001).count()


def test_load_replaces_targets(spark, sf0001):
    target = tempfile.mkdtemp(prefix="load-")
    src = Sources(spark, sf0001)
    first = counts(W.load_warehouse(spark, src, target), value="rows_written")
    second = counts(W.load_warehouse(spark, src, target), value="rows_written")
    assert first == second and len(first) == 9
    for table, n in first.items():
        assert spark.read.parquet(f"{target}/{table}").count() == n


def test_stage_extracts(spark, sf0001):
    stage = tempfile.mkdtemp(prefix="stage-")
    src = Sources(spark, sf0001)
    got = counts(W.stage_extracts(spark, src, stage), key="extract_name")
    again = counts(W.stage_extracts(spark, src, stage), key="extract_name")
    assert got == again
    assert got["transactions"] == jobs.extract_transactions(spark, sf0001).count()
    assert got["refunds"] == jobs.extract_refunds(spark, sf0001).count()
    staged = spark.read.parquet(f"{stage}/reviews")
    assert staged.exceptAll(src.product_reviews).count() == 0


def test_published_tables_as_views(spark, sf0001):
    root = tempfile.mkdtemp(prefix="wh-")
    W.warehouse_refresh(spark, Sources(spark, sf0001), root)
    W.register_views(spark, root)
    n = spark.sql("SELECT COUNT(*) FROM fact_transactions f JOIN dim_date d ON d.date_id = f.date_key"
                  ).first()[0]
    assert 0 < n <= jobs.fact_transactions(spark, sf0001).count()
    report = W.check_report(spark, root)
    assert report.where("rule = 'unique:transaction_id'").first()["violations"] == 0
