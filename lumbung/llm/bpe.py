"""Byte-pair encoding with word ends, by speculation: propose tokens greedily, verify them, repair few.

A greedy longest match proposes the tokens of each new word.  A proposal is the
true encoding exactly when every token is the encoding of its own text and
every two neighbours would stay apart, that is, when no merge joins parts of
both while those parts exist.  The neighbours of all new words are tested
together in numpy; only words that fail are merged step by step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lumbung.llm.texts import slices, whole_texts

NEVER = 2**62
CACHED_WORDS = 300_000
# In texts of these characters lower case is the whole normalisation, and the word pattern is the file's own.
LATIN = re.compile("[\\0-\u024f]*")
LATIN_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}


BYTE_LETTERS = byte_letters()


class WordBpe:
    """Encoder and decoder for a tokenizer file of the ``tokenizers`` library (BPE with a word-end suffix)."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self.library = Tokenizer.from_str(spec)
        self.end = parsed["model"]["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = parsed["model"]["vocab"]
        self.longest = max(map(len, self.ids))
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_text = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        names = self.ids | self.special
        self.names = np.full(max(names.values()) + 1, "", object)
        self.names[list(names.values())] = list(names)

        merges = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        pairs = np.array([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.merge = {(a, b): rank for rank, (a, b, _) in enumerate(pairs.tolist())}
        self.made = pairs[:, 2].tolist()
        # Row -1 stands for "no such part": a token that was not merged has no parts.
        size = len(self.names) + 1
        self.first, self.last, self.made_at = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        self.first[pairs[:, 2]], self.last[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.made_at[pairs[:, 2]] = np.arange(len(pairs))
        keys = pairs[:, 0] * size + pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], NEVER)
        self.size = size
        self.words: dict[str, list[int]] = {}
        self.whole: dict[int, bool] = {}

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, NEVER where there is none."""
        keys = np.where((a < 0) | (b < 0), -1, a * self.size + b)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, np.append(self.order, 0)[at], NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the tokens a, b next to each other are never joined across their border.

        The parts of ``a`` at the border are its last part, that one's last
        part and so on; each exists until the merge that takes it in.  Of two
        equal merges the left one comes first, hence < on one side only.
        """
        apart = np.ones(len(a), bool)
        x, x_until = a, np.full(len(a), NEVER)
        while (x >= 0).any():
            y, y_until = b, np.full(len(b), NEVER)
            while (y >= 0).any():
                rank = self.rank(x, y)
                apart &= (rank >= x_until) | (rank > y_until) | (rank == NEVER)
                y, y_until = self.first[y], self.made_at[y]
            x, x_until = self.last[x], self.made_at[x]
        return apart

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; empty where no token fits."""
        found, at, size, known = [], 0, len(word), self.ids
        while at < size:
            if (last := word[at:] + self.end) in known:
                found.append(known[last])
                break
            stop = min(size - 1, at + self.longest)
            while stop > at and word[at:stop] not in known:
                stop -= 1
            if stop == at:
                return []
            found.append(known[word[at:stop]])
            at = stop
        return found

    def merged(self, symbols: list[str]) -> list[int]:
        """The exact encoding: join the pair of lowest rank everywhere, from the left, until none is left."""
        parts = [self.ids[s] for s in symbols if s in self.ids]
        known = self.merge.get
        ranks = [known(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks:
            rank = min(ranks)
            if rank == NEVER:
                break
            if ranks.count(rank) == 1:
                at = ranks.index(rank)
                parts[at:at + 2] = [self.made[rank]]
                del ranks[at]  # only the pairs on both sides are new
                if at:
                    ranks[at - 1] = known((parts[at - 1], parts[at]), NEVER)
                if at < len(ranks):
                    ranks[at] = known((parts[at], parts[at + 1]), NEVER)
                continue
            joined, at = [], 0
            while at < len(parts):
                here = at < len(ranks) and ranks[at] == rank
                joined.append(self.made[rank] if here else parts[at])
                at += 1 + here
            parts = joined
            ranks = [known(pair, NEVER) for pair in zip(parts, parts[1:])]
        return parts

    def symbols(self, text: str) -> list[str]:
        """Single characters, the last one with the word end if the text has it."""
        inner = text.removesuffix(self.end)
        return [*inner] if inner == text else [*inner[:-1], inner[-1:] + self.end]

    def is_whole(self, token: int) -> bool:
        """Whether a token's own text is encoded as that token."""
        if token not in self.whole:
            self.whole[token] = self.merged(self.symbols(self.names[token])) == [token]
        return self.whole[token]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode distinct words, given in the byte alphabet of the file."""
        proposed = [self.propose(word) for word in words]
        lengths = np.array([len(p) for p in proposed], np.int64)
        tokens = np.array([t for p in proposed for t in p], np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        right = lengths > 0
        if len(tokens):
            distinct, which = np.unique(tokens, return_inverse=True)
            whole = np.array([self.is_whole(t) for t in distinct.tolist()])
            right[owner[~whole[which]]] = False
            inside = owner[1:] == owner[:-1]
            pairs, pair_of = np.unique(tokens[:-1][inside] * self.size + tokens[1:][inside], return_inverse=True)
            apart = self.stay_apart(pairs // self.size, pairs % self.size)
            right[owner[1:][inside][~apart[pair_of]]] = False
        return [p if ok else self.merged(self.symbols(word + self.end)) for word, p, ok in zip(words, proposed, right.tolist())]

    def split(self, text: str) -> list[str]:
        """The normalised words of a text."""
        if LATIN.fullmatch(text):
            return LATIN_WORDS.findall(text.lower())
        normal = self.library.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def learn(self, words: set[str]) -> None:
        """Add the encodings of words not seen yet."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list(words - self.words.keys())
        letters = [w if w.isascii() and w.isprintable() else "".join(map(BYTE_LETTERS.get, w.encode())) for w in new]
        self.words.update(zip(new, self.encode_words(letters)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Words lie between special tokens, which stand for themselves wherever a text spells them."""
        prepared = []
        for text in texts:
            parts, at = [], 0
            for found in self.special_text.finditer(text):
                parts += [self.split(text[at:found.start()]), self.special[found[0]]]
                at = found.end()
            prepared.append([*parts, self.split(text[at:])])
        self.learn({w for parts in prepared for p in parts if isinstance(p, list) for w in p})
        words, encoded = self.words, []
        for parts in prepared:
            ids: list[int] = []
            for part in parts:
                if isinstance(part, int):
                    ids.append(part)
                else:
                    for word in part:
                        ids += words[word]
            encoded.append(ids)
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """Without a decoder in the file, a decoded text is its tokens with a space between."""
        return " ".join(self.names[ids])


@lru_cache(maxsize=2)
def word_bpe(spec: str) -> WordBpe:
    return WordBpe(spec)


def encode_batches(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """``(doc_id, text)`` -> ``(doc_id, ids)``."""
    for batch in slices(batches):
        ids = word_bpe(spec).encode(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """``(doc_id, ids)`` -> ``(doc_id, ids, decoded)``."""
    for batch in batches:
        lists = batch.column("ids")
        at, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
        texts = pa.array([word_bpe(spec).decode(ids[a:b]) for a, b in zip(at, at[1:])], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """``(doc_id, ids)`` of every document; ``spec`` is the text of a tokenizer file.

    One row for each row of ``docs``: repeated rows are encoded each, a null or
    empty text has no ids, other columns are ignored.
    """
    return whole_texts(docs).mapInArrow(partial(encode_batches, spec=spec), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """``(doc_id, ids)`` -> ``(doc_id, ids, decoded)``; null ids decode as none."""
    filled = encoded.selectExpr("doc_id", "coalesce(ids, array()) ids")
    return filled.mapInArrow(partial(decode_batches, spec=spec), "doc_id long, ids array<int>, decoded string")
