"""Near duplicates, fingerprints and quality rules against plain programs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from lumbung.llm import digests, simhash, successors
from lumbung.llm.line_cleaning import judge


def plain_fingerprint(text, shingle):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def components(prints, bits):
    """The smallest document reachable from each, by search over all pairs."""
    smallest = {}
    for doc in sorted(prints):
        waiting = [doc] if doc not in smallest else []
        while waiting:
            one = waiting.pop()
            if one not in smallest:
                smallest[one] = doc
                waiting += [d for d in prints if d not in smallest and (prints[d] ^ prints[one]).bit_count() <= bits]
    return smallest


def test_near_duplicates(docs, no_docs, rows):
    prints = {10**9 if doc is None else doc: plain_fingerprint(text or "", 4) for doc, text in rows}
    want = components(prints, 4)
    got = {10**9 if r.doc_id is None else r.doc_id: (r.fingerprint, 10**9 if r.component_id is None else r.component_id)
           for r in simhash.near_duplicates(docs).collect()}
    assert got == {doc: (f"{prints[doc]:016x}", want[doc]) for doc in prints}
    assert len(set(want.values())) < len(want) - 5
    assert simhash.near_duplicates(no_docs).count() == 0


def test_rows_without_ids_link_no_groups(spark):
    """Two groups, each with a row that has no id, stay apart."""
    one, two = "one two three four five six", "seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(None, one), (5, one), (None, two), (9, two), (None, "alone")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(None, 5), (5, 5), (None, 9), (9, 9), (None, None)}


def test_dense_groups_keep_all_links(spark, monkeypatch):
    # Fingerprints in a few dense balls, so that groups are large and are split.
    monkeypatch.setattr(simhash, "GROUP", 50)
    pick = random.Random(2)
    centres = [pick.getrandbits(64) for _ in range(4)]
    prints = {}
    for doc in range(900):
        value = pick.choice(centres)
        for bit in pick.sample(range(64), pick.randint(0, 7)):
            value ^= 1 << bit
        prints.setdefault(value, doc)
    by_doc = {doc: value for value, doc in prints.items()}
    table = spark.createDataFrame([(v - (v >> 63 << 64), d) for v, d in prints.items()], "print long, doc long")
    found = [(prints[r.a % 2**64], prints[r.b % 2**64]) for r in simhash.links(table, 4).collect()]
    assert all((by_doc[a] ^ by_doc[b]).bit_count() <= 4 for a, b in found)
    parent = {doc: doc for doc in by_doc}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a, b in found:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    assert {doc: root(doc) for doc in by_doc} == components(by_doc, 4)


def test_successors(docs, no_docs, in_order):
    found = [row for part in successors.in_order(docs).toArrow().to_batches() for row in [part]]
    got = {(doc, text): following for doc, text, following in successors.successive(found)}
    texts = [text for _, text in in_order]
    assert [got[-2**63 if doc is None else doc, text] for doc, text in in_order] == texts[1:] + texts[:1]
    assert successors.in_order(no_docs).count() == 0


def test_many_ranges_of_ids(spark, monkeypatch):
    monkeypatch.setattr(successors, "RANGE_DOCS", 10)
    ids = sorted(random.Random(1).sample(range(10**12), 300) + [*range(50)])
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")

    def pairs(batches):
        rows = [{"doc": doc, "following": following} for doc, _, following in successors.successive(batches)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc", pa.int64()), ("following", pa.string())]))

    follows = successors.in_order(docs).mapInArrow(pairs, "doc long, following string").collect()
    assert {r.doc: r.following for r in follows} == {i: f"t{j}" for i, j in zip(ids, ids[1:] + ids[:1])}


def test_window_entropies():
    data = np.frombuffer(random.Random(3).randbytes(300).translate(bytes(b % 11 for b in range(256))), np.uint8)
    for size in (1, 5, 16, 17, 300):
        want = [sum(n * (n - 1) // 2 for n in Counter(data[a:min(a + 16, size)].tolist()).values()) for a in range(max(1, size - 15))]
        assert digests.equal_pairs(data[:size]).tolist() == want


def test_fingerprint_likeness(docs, no_docs, rows):
    ranks = digests.entropy_ranks(docs)
    assert sorted(ranks) == list(range(121)) and sorted(digests.entropy_ranks(no_docs)) == list(range(121))
    table, texts = np.array(ranks), dict(rows)
    prints = {r.doc_id: r.fingerprint for r in digests.fingerprints(docs, ranks).collect()}
    assert prints == {doc: digests.as_text(digests.fingerprint(text or "", table)) for doc, text in texts.items()}
    longer = [text for text in texts.values() if len(text or "") > 400]
    chains = [digests.fingerprint(text, table) for text in longer]
    edited = [digests.fingerprint(text[:len(text) * 3 // 4] + other[:len(text) // 4], table)
              for text, other in zip(longer, longer[7:] + longer[:7])]
    assert all(digests.likeness(a, a) == 1 for a in chains)
    assert np.median([digests.likeness(a, b) for a, b in zip(chains, edited)]) > 0.6
    nothing = digests.fingerprint("", table)
    assert digests.likeness(nothing, nothing) == 1 and digests.likeness(nothing, chains[0]) == 0


def test_short_texts_differ_in_any_byte():
    ranks = np.arange(121)
    for size in range(1, 20):
        text = "abcdefghijklmnopqrst"[:size]
        own = digests.fingerprint(text, ranks)
        for at in range(size if size < 16 else 0):
            assert digests.likeness(own, digests.fingerprint(text[:at] + "#" + text[at + 1:], ranks)) < 0.5
        assert digests.likeness(own, digests.fingerprint(text, ranks)) == 1


def test_quality_measures(docs, no_docs, rows):
    want = {}
    for doc, text in rows:
        words, lines = (text or "").encode().split(), [line for line in (text or "").split("\n") if line.encode().split()]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        want[doc] = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
                     len(lines) - len(set(lines)), len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    found = judge(docs).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == want
    assert not any(r.kept and r.base_failed for r in found)
    assert judge(no_docs).count() == 0


def test_line_rules(spark):
    # Invented web pages.
    prose = ["The river rises in the hills and runs to the sea.", "Two towns lie on its banks, and a third one near them.",
             "Boats carried salt and timber until the railway came."]
    junk = ["Home | News | Sport | Contact", "BUY NOW!! BEST PRICE!! CALL US!! TODAY!!", "*** ### $$$ ***", "Accept all cookies"]
    docs = spark.createDataFrame([(1, "\n".join(prose)), (2, "\n".join(prose + junk[:1])), (3, "\n".join(junk * 2 + prose[:1]))],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.kept, r.cleaned) for r in judge(docs).collect()}
    assert found[1] == found[2] == (True, "\n".join(prose))
    assert found[3] == (False, prose[0])
