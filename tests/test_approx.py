"""Sketch-based queries against exact counts computed in plain Python."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from lumbung import jobs


def orders_pdf(folder):
    return pd.read_parquet(f"{folder}/shop_orders.parquet")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_customers_per_device(spark, folder):
    o = orders_pdf(folder).dropna(subset=["device_fingerprint", "customer_id"])
    exact = o.groupby("device_fingerprint")["customer_id"].nunique().to_dict()
    got = {r["device_fingerprint"]: r for r in jobs.approx_customers_per_device(spark, folder).collect()}
    assert set(got) == set(exact)
    for fp, n in exact.items():
        est = got[fp]["approx_customers"]
        if n < 10:
            assert est == n, fp
        else:
            assert abs(est - n) <= 0.05 * n, fp
    assert sum(r["orders"] for r in got.values()) == len(o)


def test_amount_quantiles(spark, folder):
    o = orders_pdf(folder)
    o["city"] = o["shipping_city"]
    got = {r["city"]: r for r in jobs.approx_order_amount_quantiles(spark, folder).collect()}
    groups = {k: sorted(float(x) for x in g["net_amount"]) for k, g in o.groupby("city", dropna=False)}
    groups = {(None if isinstance(k, float) and pd.isna(k) else k): v for k, v in groups.items()}
    assert set(got) == set(groups)
    for city, values in groups.items():
        n = len(values)
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = got[city][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - tol <= q * n <= hi + tol, (city, q)
        assert got[city]["orders"] == n


def test_heavy_fingerprints(spark, folder):
    fps = orders_pdf(folder)["device_fingerprint"].dropna()
    n = len(fps)
    counts = collections.Counter(fps)
    got = {r["device_fingerprint"]: r["approx_orders"] for r in
           jobs.approx_heavy_fingerprints(spark, folder).collect()}
    for fp, c in counts.items():
        if c >= 0.005 * n:
            assert fp in got
        if c < 0.0025 * n:
            assert fp not in got
    for fp, est in got.items():
        assert abs(est - counts[fp]) <= 0.001 * n
