"""Clean a corpus and pack it for training: each stage works on all that the one before kept.

A null text counts as empty, ids may be missing or repeated, and other columns
of a row go through every stage unchanged, whatever their names.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import line_cleaning, packing, passages, secrets, simhash
from lumbung.llm.queries import documents, tokenizer_file
from lumbung.sources.tables import fresh_dir, stored


def named(name: str) -> Column:
    return F.col(f"`{name}`")


def carried(docs: DataFrame, doc_id: str | Column = "doc_id") -> DataFrame:
    """``doc_id``, ``text``, and all other columns of a row in one, ``row``, so that no name can clash with an operator's."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return docs.select(key.alias("doc_id"), "text", F.struct(*(named(name) for name in docs.columns if name != "text")).alias("row"))


def restored(rows: DataFrame, text: str | Column, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with a new text and its length."""
    text = F.col(text) if isinstance(text, str) else text
    new = {"text": text, "n_chars": F.length(text)}
    return rows.select(*(new.get(field.name, F.col(f"row.`{field.name}`")).cast(field.dataType).alias(field.name) for field in docs.schema))


def row_key(docs: DataFrame) -> Column:
    """Equal only for rows that are equal; ids may be missing or repeated."""
    return F.xxhash64(F.struct(*(F.struct(named(name).isNull(), named(name)) for name in docs.columns)))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them.

    Repeated rows are judged each; null and empty texts are rejected.
    """
    judged = line_cleaning.judge(carried(docs), also=["row"]).select("kept", "cleaned", "row")
    return restored(stored(judged, "judged").where("kept"), "cleaned", docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; one without an id only if none has any.

    Of repeated rows one stays, of different rows with that id the one whose hash is smallest.
    """
    rows = carried(docs, row_key(docs))
    groups = simhash.near_duplicates(rows).select("doc_id", "component_id")
    order = F.struct(F.col("id").isNull(), "id", "doc_id")
    first = (groups.join(rows.select("doc_id", F.col("row.doc_id").alias("id")).distinct(), "doc_id").groupBy("component_id")
             .agg(F.min(order)["doc_id"].alias("doc_id")).select("doc_id"))
    return restored(rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "text", docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occurred before; those of which nothing is left go.

    Repeated rows are one document.  Each text without an id is a document of
    its own, and comes before those with one.
    """
    own_id = F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(-2**63)))
    left = passages.remove_repeated_passages(carried(docs, own_id), also=["row"], layout=True)
    return restored(left.where("n_removed < n_words"), "kept", docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark; each row is scanned for itself."""
    rows = carried(docs).withColumn("text", F.coalesce("text", F.lit("")))
    redacted = secrets.redact(rows, also=["text", "row"])
    return restored(redacted, F.coalesce("redacted", "text"), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the pieces of the documents lie in training sequences; each row is packed for itself."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secret scans", secret_scans),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again as the next one's input."""
    docs, folder = documents(spark, sf_dir), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
