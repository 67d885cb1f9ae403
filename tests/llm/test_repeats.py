"""Repeated passages and strings against a plain search over all windows."""

from __future__ import annotations

import pytest

from lumbung.llm.passages import remove_repeated_passages
from lumbung.llm.suffixes import remove_repeated_strings


def repeats(texts, length):
    """For each sequence of a list in order, whether each item lies in a window that started earlier."""
    seen, removed = set(), []
    for items in texts:
        gone = [False] * len(items)
        for at in range(len(items) - length + 1):
            window = items[at:at + length]
            if window in seen:
                gone[at:at + length] = [True] * length
            seen.add(window)
        removed.append(gone)
    return removed


@pytest.mark.parametrize("common", [1, 3, 10_000])
def test_repeated_passages(docs, in_order, common):
    words = [tuple(text.encode().split()) for _, text in in_order]
    want = {doc: (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
            for (doc, _), w, gone in zip(in_order, words, repeats(words, 20))}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, common=common).collect()}
    assert got == want
    assert sum(removed for _, removed, _ in got.values()) > 2000


def test_repeated_strings(docs, in_order):
    data = [text.encode() for _, text in in_order]
    want = {}
    for (doc, _), text, gone in zip(in_order, data, repeats(data, 100)):
        pieces = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[doc] = len(text), sum(gone), pieces, bytes(b for b, g in zip(text, gone) if not g)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert got == want
    assert sum(removed for _, removed, *_ in got.values()) > 10_000


def test_repeated_rows_are_one_document(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (1, "other")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [
        (1, 1, 0), (1, 100, 0), (1, 100, 0), (2, 100, 100)]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeated_strings(docs).collect()) == [
        (1, 5, 0), (1, 289, 0), (1, 289, 0), (2, 289, 289)]


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    assert remove_repeated_strings(no_docs).count() == 0
