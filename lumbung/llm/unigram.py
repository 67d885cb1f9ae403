"""Count tokens under a unigram model, sharing the work between words with the same beginning.

A word's best split into pieces is found by dynamic programming over its
characters.  The state after a character depends on the characters before it
only, so the distinct words of many texts are put in one trie, and each node's
score is computed once for all words that pass through it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from lumbung.llm.texts import slices, whole_texts

WORD_START = "▁"
TRIE_NODES = 800_000
LETTERS = 0x110000


def piece_scores(model: bytes) -> dict[str, float]:
    """Log-probability of each text piece of a sentencepiece model.

    Pieces are numbered from the most to the least frequent; by Zipf's law the
    n-th has a probability in proportion to 1 / n.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    known = [pieces.id_to_piece(i) for i in range(len(pieces))
             if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = sum(1 / n for n in range(1, len(known) + 1))
    return {piece: -math.log(n * total) for n, piece in enumerate(known, 1)}


class TokenTrie:
    """Words in a trie; a node holds the best score of its text and the tokens of that split."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # How long a piece can be that ends in two given letters; most pairs end short pieces only.
        self.longest: dict[str, int] = {}
        for piece in scores:
            self.longest[piece[-2:]] = max(self.longest.get(piece[-2:], 1), len(piece))
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.clear()

    def clear(self) -> None:
        self.next: dict[int, int] = {}  # by node and letter
        self.best = [0.0]
        self.tokens = [0]
        self.ends: dict[bytes, int] = {}

    def add(self, word: str) -> int:
        """Insert a word; the tokens of its best split. Of equal splits the one with the longest last piece wins."""
        path, node = [0], 0
        for at, letter in enumerate(word, 1):
            edge = node * LETTERS + ord(letter)
            following = self.next.get(edge)
            if following is None:
                # A character without a piece of its own falls back to its UTF-8 bytes.
                size = len(letter.encode())
                best, tokens = self.best[node] + size * self.byte_score, self.tokens[node] + size
                longest = self.longest.get(word[max(0, at - 2):at], 1)
                for start in range(at - 1, max(0, at - longest) - 1, -1):
                    score = self.scores.get(word[start:at])
                    if score is not None and (score := score + self.best[path[start]]) >= best:
                        best, tokens = score, self.tokens[path[start]] + 1
                following = self.next[edge] = len(self.best)
                self.best.append(best)
                self.tokens.append(tokens)
            node = following
            path.append(node)
        return self.tokens[node]

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        if len(self.best) > TRIE_NODES:
            self.clear()
        split = [text.encode().split() for text in texts]
        for word in {w for words in split for w in words} - self.ends.keys():
            self.ends[word] = self.add(WORD_START + word.decode())
        return [(len(words), sum(map(self.ends.__getitem__, words))) for words in split]


def count_batches(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    trie = TokenTrie(scores)
    for batch in slices(batches):
        words, tokens = zip(*trie.count(batch.column("text").to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
            ["doc_id", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every document, for pieces with the given log-probabilities.

    Words are parted by ASCII white space and begin with ``WORD_START``.  A null
    or empty text has none; repeated rows are counted each; other columns are ignored.
    """
    return whole_texts(docs).mapInArrow(partial(count_batches, scores=scores), "doc_id long, n_words long, n_tokens long")
