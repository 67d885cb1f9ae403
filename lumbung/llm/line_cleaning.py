"""Judge and clean web texts line by line, with Spark's own functions only.

A line fails if it is shouting, stuttering, spattered with symbols, a row of navigation
links, boilerplate, or a repeat of an earlier line.  Failing lines are removed,
and a document that loses too large a part of its text is rejected, as is one
that is very short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.texts import pick

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of the words
MOST_LOST = 50  # percent of the characters in words
REPEAT = 5  # words in a window

# Parts of lines that belong to a site, not to its text.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|"
               r"accept (?:all )?cookies|enable javascript|sign (?:in|up)|log ?in|subscribe (?:now|to our)|"
               r"click here|read more|share (?:this|on)|skip to content|lorem ipsum)\b")


def without(text: Column | str, letters: str) -> Column:
    return F.translate(text, letters, "")


def words_of(text: Column | str) -> Column:
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")


def fails(line: Column) -> Column:
    """Whether a line that has a word breaks a rule."""
    letters = F.length(without(line, SPACE))
    marks = F.length(line) - F.length(without(line, SYMBOLS))
    capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
    shouts = F.length(line) - F.length(without(line, "!"))
    bars = F.length(line) - F.length(without(line, "|"))
    words = F.size(F.split(F.trim(line), " +"))
    stutters = F.regexp_count(line, F.lit(r"(?<!\S)(\S+) (?=\1(?!\S))"))
    return ((marks * 10 > letters) | ((capitals * 2 > letters) & (words >= 4)) | (shouts * 3 > words) & (words >= 4)
            | (bars >= 3) | (stutters * 4 > words) | ((words <= 12) & line.rlike(BOILERPLATE)))


def with_repeats(docs: DataFrame) -> DataFrame:
    """``n_repeat_words``: the words in windows of ``REPEAT`` words that a text has twice or more.

    Sorted by hash, equal windows are neighbours; sorted by place, each of them
    adds its words up to the next one.  Each step is a column of its own, so
    that it is computed once and not for every element of the step after it.
    """
    hashed = docs.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    windows = hashed.withColumn("windows", F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - (REPEAT - 1), F.lit(0))),
        lambda first, at: F.xxhash64(first, *(F.get("hashes", at + i) for i in range(1, REPEAT))))).drop("hashes")
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))))).drop("windows")
    same = lambda item, at: F.coalesce(F.get("ordered", at)["window"] == item["window"], F.lit(False))
    places = ordered.withColumn("places", F.sort_array(F.transform(
        F.filter("ordered", lambda item, at: same(item, at - 1) | same(item, at + 1)), lambda item: item["at"]))).drop("ordered")
    added = F.transform("places", lambda place, at: F.least(F.lit(REPEAT), F.coalesce(F.get("places", at + 1) - place, F.lit(REPEAT))))
    total = F.aggregate(added, F.lit(0), lambda total, words: total + words)
    return places.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("places")


def judge(docs: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Measures of each text, the verdict ``kept``, and ``cleaned``: its text without the failing lines.

    A text without any is left as it is, blank lines included.  One row for
    each row of ``docs``, repeated ones too, with its own columns that ``also``
    names.  A null or empty text measures 0 and is rejected; other columns are
    ignored.  Write the result before filtering by the verdict: Spark would move
    the filter below the columns it is made of, and compute those again for
    every word.
    """
    texts = pick(docs, "doc_id", "text", *also).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *also)
    lines = F.filter(F.split("text", "\n"), lambda line: without(line, SPACE) != "")
    split = texts.withColumns({"words": words_of("text"), "lines": lines})
    measured = with_repeats(split).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(without("text", SPACE)).cast("long"),
        "n_symbols": (F.length("text") - F.length(without("text", SYMBOLS))).cast("long"),
        "different": F.array_distinct("lines"),
    })
    good = measured.withColumn("good", F.filter("different", lambda line: ~fails(line)))
    cleaned = good.withColumns({
        "n_dup_lines": (F.size("lines") - F.size("different")).cast("long"),
        "cleaned": F.when(F.size("good") == F.size("lines"), F.col("text")).otherwise(F.array_join("good", "\n")),
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
    })
    enough = 100 * F.length(without("cleaned", SPACE)) >= (100 - MOST_LOST) * F.col("word_chars")
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                          (~F.col("base_failed") & enough).alias("kept"), "cleaned", *also)
