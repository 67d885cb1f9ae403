"""Small made-up corpora for the text operators."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, key long, start long"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Texts with shared passages, copies, odd white space and edge cases, in no order of ids."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefghiklmnorstuéßñ", k=pick.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    shared = [prose(60), prose(25), prose(19), prose(20)]
    texts = [" ".join([prose(pick.randint(0, 60)), pick.choice(shared), prose(pick.randint(0, 60)), pick.choice(shared)])
             for _ in range(60)]
    texts += [texts[3], texts[3], texts[5] + " x", "y " + texts[5], texts[7].replace(" ", "\n\t"), shared[0]]
    texts += [None, "", " ", "\n\n", "a", "ab " * 300, "z" * 500, "no break   \x1c\x00 日本 😀😀 İΣ", prose(5000),
              "<|endoftext|> A  <|endoftext|>b", "tail  \n\n  ", "x" + " " * 300 + "y"]
    ids = pick.sample(range(-5, 5000), len(texts))
    return [*zip(ids, texts), (None, texts[9])]


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 7, None) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def in_order(rows) -> list[tuple[int | None, str]]:
    """The documents as the corpus orders them: a missing id first."""
    return sorted(((i, t or "") for i, t in rows), key=lambda row: (row[0] is not None, row[0] or 0))
