"""Similar sets: all are found, and common elements don't bring the others together."""

from __future__ import annotations

import random
from itertools import combinations

from lumbung.operators import similar


def test_sets_of_common_phrases_rarely_meet(spark):
    pick = random.Random(5)
    phrases = [f"phrase {i}" for i in range(80)]
    sets = [set(pick.sample(phrases, 20)) for _ in range(300)]
    sets += [one - {min(one)} | {"another"} for one in sets[:40]]  # 19 of 21 phrases in common
    rows = spark.createDataFrame([(i, sorted(one)) for i, one in enumerate(sets)], "id long, phrases array<string>")
    alike = {(a, b) for a, b in combinations(range(len(sets)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    found = similar.similar_sets(rows, 0.8).collect()
    assert {(r["id"], r["other"]) for r in found} == alike | {(b, a) for a, b in alike} and len(found) == 2 * len(alike) >= 80
    # Every phrase is in a quarter of the sets, so nearly all pairs share one, but hardly any has a band in common.
    bands = [set(row["bands"]) for row in similar.hash_bands(rows).collect()]
    assert len(alike) <= sum(not a.isdisjoint(b) for a, b in combinations(bands, 2)) < 2 * len(alike)
