"""Connected components against a union-find over the same links."""

from __future__ import annotations

import collections
import random

import pandas as pd
import pyspark.sql.functions as F

from lumbung import jobs
from lumbung.operators.graph import connected_components


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = collections.defaultdict(list)
    for node, token in edges:
        by_token[token].append(node)
        find(node)
    for nodes in by_token.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    return {node: min(g) for g in groups.values() for node in g}


def test_long_shuffled_chain_reaches_fixed_point(spark):
    # Customers in one path of 5,000 through made-up tokens, numbered at random.
    ids = random.Random(5).sample(range(5000), 5000)
    edges = [(n, f"t{i}") for i, n in enumerate(ids)] + [(n, f"t{i - 1}") for i, n in enumerate(ids) if i]
    df = spark.createDataFrame(edges, "node long, token string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == dict.fromkeys(ids, 0)


def test_random_graph_matches_union_find(spark):
    pick = random.Random(6)
    edges = [(pick.randrange(600), f"t{pick.randrange(450)}") for _ in range(700)]
    df = spark.createDataFrame(edges, "node long, token string")
    assert {r["node"]: r["component"] for r in connected_components(df).collect()} == union_find_components(edges)


def test_fraud_rings_match_union_find(spark, sf001):
    d = sf001
    o = pd.read_parquet(f"{d}/shop_orders.parquet")
    cd = pd.read_parquet(f"{d}/customer_devices.parquet")
    c = pd.read_parquet(f"{d}/customers.parquet")
    r = pd.read_parquet(f"{d}/refund_records.parquet")
    edges = []
    for df, col, kind in ((o, "device_fingerprint", "d"), (cd, "device_fingerprint", "d"),
                          (c, "bank_account", "a"), (r, "refund_to_account", "a")):
        sub = df.dropna(subset=[col, "customer_id"])
        edges += [(int(n), f"{kind}:{t}") for n, t in zip(sub["customer_id"], sub[col])]
    comp = union_find_components(edges)
    sizes = collections.Counter(comp.values())
    flagged = o[o["is_flagged"].fillna(False).astype(bool)].groupby("customer_id").size().to_dict()
    want = {}
    for node, root in comp.items():
        if sizes[root] >= 2:
            members = [m for m, rt in comp.items() if rt == root]
            want[node] = (root, sizes[root], sum(flagged.get(m, 0) for m in members))
    got = {r["customer_id"]: (r["component_id"], r["component_size"], r["flagged_orders"])
           for r in jobs.fraud_ring_components(spark, d).collect()}
    assert got == want
