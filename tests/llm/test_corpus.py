"""Operators over a whole table, against brute-force versions: manifest, collocations and exact search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumbung.llm import manifest, matches, phrases


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree_of(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and the siblings of each leaf on the way there, by joining runs of 16 until one is left."""
    nodes, siblings, members = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        parts = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for part in parts:
            for node in part:
                for leaf in members[node]:
                    siblings[leaf] += [nodes[other] for other in part if other != node]
        members = [[leaf for node in part for leaf in members[node]] for part in parts]
        nodes = [digest("".join(nodes[node] for node in part)) for part in parts]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [[1], [1, 1], [5, 16, 17], [300, 256, 1, 4200]])
def test_manifest_matches_trees_built_at_once(spark, sizes):
    rows = [(i * 7 % 9000 - 40, None if number == 2 else f"s{number}", f"Text {i} é" if i % 11 else None)
            for number, size in enumerate(sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, source string, text string, tree string, at long")
    lowered = manifest.row_digest([F.col("doc_id"), F.col("source"), F.lower("text")])
    got = manifest.prove(docs.repartition(7), ["doc_id", "source", "text"], found=F.when(F.col("doc_id") % 3 == 0, lowered)).collect()

    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append(row)
    tops, expected = [], {}
    for source in sorted(trees, key=lambda name: (name is not None, name or "")):
        members = sorted(trees[source], key=lambda row: (row[0], leaf_of(row)))
        tops.append((members, *tree_of([leaf_of(row) for row in members])))
    root, above = tree_of([top for _, top, _ in tops])
    for (members, top, siblings), higher in zip(tops, above):
        for row, own in zip(members, siblings):
            expected[leaf_of(row)] = (row[0], top, root, digest("".join(own + higher)), row[0] % 3 != 0 or row[2] is None)
    assert len(got) == len(rows)
    assert {row["leaf"]: (row["doc_id"], row["subroot"], row["root"], row["proof_sha256"], row["verified"]) for row in got} == expected
    assert all((row["folded_root"] == root) == row["verified"] for row in got)


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, text string"
    assert manifest.prove(spark.createDataFrame([], schema), ["text"]).collect() == []
    same = spark.createDataFrame([(None, None, None)] * 40 + [(1, "", "a" * 500_000)], schema)
    got = manifest.prove(same, ["doc_id", "source", "text"]).collect()
    assert len(got) == 41 and all(row["verified"] for row in got)
    assert len({row["leaf"] for row in got}) == 2 and len({row["root"] for row in got}) == 1


def plain_collocations(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1) if size or i < len(words))
    out = []
    for lang, times in counts.items():
        n, found = times[()], []
        often = {phrase for phrase, count in times.items() if len(phrase) > 1 and count >= least}
        for phrase in often:
            a = times[phrase]
            inner = lambda longer: any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(longer) > len(phrase) and times[longer] >= a and inner(longer) for longer in often):
                continue
            score, cut = min((1000 * a * n // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((score, a, " ".join(phrase), times[phrase[:cut]], times[phrase[cut:]]))
        found.sort(key=lambda row: (-row[0], -row[1], row[2].encode()))
        out += [(lang, rank, phrase, a, left, right, n, score) for rank, (score, a, phrase, left, right) in enumerate(found[:most], 1)]
    return out


@pytest.fixture(scope="module")
def talk() -> list[tuple]:
    pick = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "é", "日本", "a-b", "x y", "to", "be", "or", "not"]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "!", "\r\n"]
    rows = [("".join(pick.choice(words) + pick.choice(marks) for _ in range(pick.randint(0, 60))) + pick.choice(["", "New York City"]),
             pick.choice(["en", "de", "und", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", "fr"), (" . ", "fr"), ("one", "es"), ("in the long run " * 3000, "es"), rows[0], rows[0]]


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_collocations_match_plain_counts_whatever_the_sample(spark, talk, sample, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 1000)
    docs = spark.createDataFrame([(*row, 5, "m") for row in talk], "text string, lang string, times long, phrase string").repartition(3)
    got = [tuple(row) for row in phrases.collocations(docs, least=8, most=40, sample=sample).collect()]
    assert sorted(got) == sorted(plain_collocations(talk, 8, 40))


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_best_matches_equal_a_full_comparison(spark, spread, monkeypatch):
    for name, value in {"GROUP_QUERIES": 7, "PART_VECTORS": 150}.items():
        monkeypatch.setattr(matches, name, value)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8)) * 60
    points = np.floor(centres[draw.integers(0, 12, 700)] + draw.normal(size=(700, 8)) * 60 * spread)
    points[100:300] = points[0]  # one vector that many share
    rows = [(int(i), point.tolist()) for i, point in enumerate(points)]
    odd = [(700, None), (705, [1.0, None]), (710, [float("nan")]), (715, [float("inf")] * 8), (720, [50.0]), (725, []), (None, [200.0] * 8)]
    table = spark.createDataFrame([(*row, "c") for row in rows + odd], "vec_id long, embedding array<double>, cell string").repartition(6)
    got = matches.best_matches(table, F.col("vec_id") % 5 == 0).collect()
    kept = [*rows, *(row for row in odd if row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1]))]
    ids = [row[0] for row in kept]
    matrix = np.array([row[1] + [0.0] * (8 - len(row[1])) for row in kept])
    expected = []
    for at, query in enumerate(ids):
        if query is not None and query % 5 == 0:
            scores = (matrix @ matrix[at]).astype(int)
            order = sorted((i for i in range(len(ids)) if i != at), key=lambda i: (-scores[i], ids[i] is None, ids[i] or 0))
            expected += [(query, rank, ids[i], scores[i]) for rank, i in enumerate(order[:5], 1)]
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(expected)


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert matches.best_matches(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    two = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0])], schema)
    assert [tuple(row) for row in matches.best_matches(two, F.lit(True)).collect()] == [(5, 1, 5, 5)] * 2
    big = spark.createDataFrame([(1, [2.0 ** 30, 1.0]), (2, [2.0 ** 30, 3.0])], schema)
    assert matches.best_matches(big, F.col("vec_id") == 1).first()["score"] == 2 ** 60 + 3
