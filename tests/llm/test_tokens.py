"""Token counts, byte-pair encoding and packing against the tokenizer library and plain programs."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lumbung.llm import bpe, packing, unigram


def test_word_bpe_round_trip(docs, no_docs, rows, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path) as file:
        spec = file.read()
    library = Tokenizer.from_file(path)
    want = {}
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc] = ids, library.decode(ids, skip_special_tokens=False)
    coded = bpe.decode(bpe.encode(docs, spec), spec)
    assert {r.doc_id: (r.ids, r.decoded) for r in coded.collect()} == want
    assert bpe.decode(bpe.encode(no_docs, spec), spec).count() == 0


def test_latin_letters_need_no_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path) as file:
        words = bpe.word_bpe(file.read())
    texts = [f"a{chr(i)}b {chr(i)}Z1 {chr(i)}" for i in range(0x260)]
    assert words.encode(texts) == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_unigram_counts(docs, no_docs, rows):
    letters = "abcdefghiklmnorstu▁"
    scores = {letter: -6.0 for letter in letters} | {a + b: -7.5 - (ord(a) * 7 + ord(b)) % 5 for a in letters for b in letters}
    scores |= {"▁ab": -3.0, "zzz": -2.0, "abc": -4.0}

    def tokens(word):
        lowest = min(scores.values()) - 10
        best = [(0.0, 0)]
        for at in range(1, len(word) + 1):
            size = len(word[at - 1].encode())
            choices = [(best[at - 1][0] + size * lowest, best[at - 1][1] + size)]
            choices += [(scores[word[a:at]] + best[a][0], best[a][1] + 1) for a in range(at - 1, -1, -1) if word[a:at] in scores]
            top = max(score for score, _ in choices)
            best.append([c for c in choices if c[0] == top][-1])
        return best[-1][1]

    want = {}
    for doc, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        want[doc] = len(words), sum(tokens("▁" + w) for w in words)
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in unigram.count_tokens(docs, scores).collect()} == want
    assert unigram.count_tokens(no_docs, scores).count() == 0


def test_piece_scores_are_probabilities(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        scores = unigram.piece_scores(file.read())
    assert math.isclose(sum(map(math.exp, scores.values())), 1)


def check_packing(pieces, ids, room):
    """Every id lies in one piece, and the pieces fill each sequence without gap or overlap."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert by_doc.keys() == ids.keys()
    for doc, found in by_doc.items():
        at = 0
        for p in sorted(found, key=lambda p: p.start):
            part = np.array(ids[doc][at:at + p.length], "<u4")
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids[doc]), zlib.crc32(part.tobytes()))
            at += p.length
        assert at == len(ids[doc])
    for found in by_sequence.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at and length > 0
            at += length
        assert at <= room
    return len(by_sequence)


def test_packing(docs, no_docs, rows, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    ids = {doc: library.encode(text or "", add_special_tokens=False).ids + [1] for doc, text in rows}
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    for room, group in ((2048, 2000), (512, 20)):
        used = check_packing(packing.pack(docs, ranks, length=room, group_docs=group).collect(), ids, room)
        groups = max(1, round(len(rows) / group))
        assert used <= sum(map(len, ids.values())) / room * 1.1 + groups
    assert packing.pack(no_docs, ranks).count() == 0


def test_ids_around_any_white_space_equal_the_library(tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    pick = random.Random(8)
    parts = ["a", "Bc", "'s", "12", "!?", "é", "日", "<|endoftext|>", *" \n\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u2003\u2028\u3000\u200b"]
    texts = ["".join(pick.choices(parts, weights=[1] * 8 + [2] * 16, k=pick.randint(1, 12))) for _ in range(5000)]
    texts += ["x" + space * 300_000 + end for space in " \n" for end in ("y", "")] + ["a\n\n\x1c"]
    for text in texts:
        assert packing.token_ids(text, ranks).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:40])
    assert len(packing.token_ids("x" + " " * 2_000_000 + "y", ranks)) > 2


def test_first_fit_decreasing():
    sizes = np.random.default_rng(4).integers(1, 101, 300)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    free = []
    for item in np.argsort(-sizes, kind="stable"):
        fit = next((i for i, room in enumerate(free) if room >= sizes[item]), len(free))
        if fit == len(free):
            free.append(100)
        assert (bins[item], offsets[item]) == (fit, 100 - free[fit])
        free[fit] -= sizes[item]
