"""Phrases that occur together more often than chance: a sample proposes them, full counts decide.

A phrase of several words can only be frequent if both phrases that lack one
of its end words are.  So a set of phrases believed to be frequent has a
border: phrases outside it whose shorter parts are all within.  The sample
yields a first set.  A pass over all texts counts the set and its border; a
frequent phrase on the border shows that the set was too small and joins it.
Another pass counts all longer phrases around such ones that may be frequent.  When no border phrase is frequent, every
frequent phrase has been counted exactly, whatever the sample was like.

Tasks know the set as a bit table of fixed size, sent in compressed form.
Phrases that share a bit with one of the set are counted along with it and
dropped by their counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.columns import int_div
from lumbung.llm.texts import pick, slices
from lumbung.sources.tables import fresh_dir

LONGEST = 5
BITS = 1 << 27  # of the table that tells tasks which phrases are in the set: 16 MB
SAMPLE = 0.1
SLACK = 0.7  # the sample's limit lies below its share, so that few frequent phrases are missed
WORDS_AT_ONCE = 1 << 18
COUNTS = "lang string, phrase string, mark long, times long"
SCHEMA = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("mark", pa.int64()), ("times", pa.int64())])

# What each byte does, in lower case: 0 is part of a word, 1 parts words, 2 parts pieces.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Different words, and for each word of the texts its place among them, its text and its piece."""
    texts = texts.cast(pa.large_binary())
    _, offsets, chars = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(chars or b"", np.uint8)[at[0]:at[-1]]
    firsts = at[:-1] - at[0]
    kinds = KINDS[data]
    inside = np.append(kinds == 0, False)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = firsts[firsts < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    ends = inside[:-1] & (~inside[1:] | begins[1:])
    stops = np.flatnonzero(ends) + 1
    text = np.searchsorted(firsts, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(kinds == 2), starts) + text
    letters = LOWER[data][inside[:-1]]
    bounds = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), text, piece


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit marks of phrases, from those of all words but the last and of the last one."""
    marks = left * np.uint64(0x9E3779B97F4A7C15) + right
    marks ^= marks >> np.uint64(32)
    marks *= np.uint64(0xD6E8FEB86659FD93)
    return marks ^ (marks >> np.uint64(32))


def within(marks: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = marks & np.uint64(BITS - 1)
    return (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def count_batches(batches: Iterator[pa.RecordBatch], known: bytes, before: bytes | None, ahead: bool) -> Iterator[pa.RecordBatch]:
    """Counts of phrases in the set ``known``, with their words, and on its border, by their marks alone.

    What a pass with the set ``before`` has counted is left out.  The first
    pass, which has none, also counts all words of a language as the phrase "".
    Later ones may look ``ahead``: they take phrases that they count for the
    first time as frequent, and so count longer ones in the same pass.
    """
    now = np.frombuffer(zlib.decompress(known), np.uint8)
    old = np.frombuffer(zlib.decompress(before), np.uint8) if before else now
    for batch in slices(batches):
        different, codes, text, piece = words_of(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        word_marks = np.array([xxhash.xxh64_intdigest(word) for word in different.to_pylist()], np.uint64)
        lang_marks = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], np.uint64)
        if before is None:
            amounts = np.bincount(text, minlength=len(langs))
            yield pa.RecordBatch.from_pydict(
                {"lang": langs, "phrase": [""] * len(langs), "mark": [None] * len(langs), "times": amounts}, schema=SCHEMA)
        for first in range(0, len(codes), WORDS_AT_ONCE):
            # Phrases that begin here; the last of them reach a few words further.
            begin, until = min(WORDS_AT_ONCE, len(codes) - first), first + WORDS_AT_ONCE + LONGEST - 1
            code, part = codes[first:until], piece[first:until]
            word = joined(lang_marks[text[first:until]], word_marks[code])
            # Phrases whose shorter parts are in the set, may be in it, and were in the set before.
            marks, sure, may, did = word, np.ones(len(word), bool), np.ones(len(word), bool), np.full(len(word), before is not None)
            look = ahead and before is not None
            for length in range(1, LONGEST + 1):
                if length > 1:
                    ends = len(word) - length + 1
                    if ends <= 0:
                        break
                    one_piece = part[:ends] == part[length - 1:]
                    sure, may, did = (inner[:ends] & inner[1:ends + 1] & one_piece for inner in (
                        sure & in_now, may & (in_now | ~did) if look else sure & in_now, did & in_old))
                    marks = joined(marks[:ends], word[length - 1:])
                in_now = np.zeros(len(marks), bool)
                in_now[may] = within(marks[may], now)
                in_old = np.zeros(len(marks), bool)
                if before is not None:
                    in_old[did] = within(marks[did], old)
                starts = np.arange(len(marks)) < begin
                named = np.flatnonzero(sure & in_now & ~(did & in_old) & starts)
                _, where, times = np.unique(marks[named], return_index=True, return_counts=True)
                places = named[where]
                parts = [different.take(pa.array(code[places + i])).to_pylist() for i in range(length)]
                if len(places):
                    yield pa.RecordBatch.from_pydict({
                        "lang": [langs[i] for i in text[first + places]], "phrase": [b" ".join(words).decode() for words in zip(*parts)],
                        "mark": [None] * len(places), "times": times}, schema=SCHEMA)
                border, times = np.unique(marks[may & ~(sure & in_now) & ~did & starts], return_counts=True)
                if len(border):
                    none = pa.nulls(len(border), pa.string())
                    yield pa.RecordBatch.from_arrays([none, none, pa.array(border.view(np.int64)), pa.array(times)], schema=SCHEMA)


def with_bits(table: bytes, marks: DataFrame) -> bytes:
    """The packed bit table with the bits of ``mark`` set; as many rows as the table has blocks reach the driver at most."""
    bit = F.col("mark").bitwiseAND(F.lit(BITS - 1)) + 1  # Spark numbers bits and blocks from 1
    blocks = (marks.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("place"))
              .groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")).collect())
    bits = np.frombuffer(zlib.decompress(table), np.uint8).copy()
    for bucket, block in blocks:
        at = (bucket - 1) * len(block)
        bits[at:at + len(block)] |= np.frombuffer(block, np.uint8)
    return zlib.compress(bits.tobytes(), 1)


def frequent_phrases(texts: DataFrame, least: int, proposed: bytes, folder: str, ahead: bool) -> tuple[DataFrame, bytes]:
    """``(lang, phrase, times)`` of all phrases of up to five words that occur ``least`` times, and their bit table.

    The phrase "" counts all words.  ``proposed`` is the bit table of a first
    guess; if it is a good one, passes that look ``ahead`` have little to add and are fewer.
    """
    spark, known, before, passes, closed = texts.sparkSession, proposed, None, 0, False
    while not closed:
        counts = texts.mapInArrow(partial(count_batches, known=known, before=before, ahead=ahead), COUNTS)
        (counts.groupBy("lang", "phrase", "mark").agg(F.sum("times").alias("times"))
         .where(F.col("mark").isNull() | (F.col("times") >= least)).write.parquet(f"{folder}/pass-{passes}"))
        failed = spark.read.parquet(f"{folder}/pass-{passes}").where("mark is not null")
        known, before, passes, closed = with_bits(known, failed), known, passes + 1, failed.isEmpty()
    # What a pass has counted no later one counts again, so these are whole counts.
    counted = spark.read.parquet(*(f"{folder}/pass-{i}" for i in range(passes))).where("phrase is not null")
    return counted.where((F.col("times") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "times"), known


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """The ``most`` best phrases of two to five words of each language, with their counts and scores.

    Letters A to Z count as small ones.  A phrase scores 1000 times its own
    count ``a`` times that of all words ``n``, divided by the counts ``l`` and
    ``r`` of its two parts, at the cut that gives least.  It is left out if a
    longer phrase around it occurs as often.  Ties go to the more frequent,
    then to the first phrase.  Texts without a language count as "und", null
    texts as empty; repeated rows count each time; an empty table gives no
    rows.  Other columns are ignored.
    """
    folder = fresh_dir(docs.sparkSession, "phrases")
    texts = pick(docs, "text", "lang").select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    texts.sample(sample, seed=1).write.parquet(f"{folder}/sample")
    drawn = docs.sparkSession.read.schema("text string, lang string").parquet(f"{folder}/sample")
    _, proposed = frequent_phrases(drawn, max(2, round(least * sample * SLACK)), zlib.compress(bytes(BITS // 8), 1), f"{folder}/proposed", ahead=False)
    counted, _ = frequent_phrases(texts, least, proposed, f"{folder}/counted", ahead=True)
    return scored(counted, most)


def scored(counted: DataFrame, most: int) -> DataFrame:
    words = F.split("phrase", " ")
    totals = counted.where("phrase = ''").select("lang", F.col("times").alias("n"))
    phrases = counted.where("phrase <> ''").withColumn("size", F.size(words))
    cuts = (phrases.where("size > 1").select("lang", "phrase", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumns({"first": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "),
                          "rest": F.array_join(F.slice(words, F.col("cut") + 1, F.lit(LONGEST)), " ")}))
    part = lambda column, count: phrases.select("lang", F.col("phrase").alias(column), F.col("times").alias(count))
    whole = lambda column: F.col(column).cast("decimal(38,0)")
    score = int_div((whole("a") * whole("n")).cast("decimal(38,0)") * 1000, (whole("l") * whole("r")).cast("decimal(38,0)")).cast("long")
    best = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
            .withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
            .select("lang", "phrase", "best.*"))
    # If any longer phrase around one is as frequent, so is one that is longer by a word.
    shorter = F.array(F.array_join(F.slice(words, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " "))
    covered = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), F.col("times").alias("a"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (best.join(covered, ["lang", "phrase", "a"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
