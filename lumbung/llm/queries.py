"""The text operators applied to the ``documents`` table of a folder, with digests of what they return.

Texts and token lists are large, so these jobs return counts and checksums of
them; call the operators themselves for the texts, ids and spans.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import (bpe, digests, line_cleaning, manifest, matches, packing, passages, personal_data, phrases, secrets,
                         simhash, successors, suffixes, unigram)
from lumbung.llm.texts import NULL_ID, pick, whole_texts
from lumbung.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that ``TOKENIZER_DIR`` names; its content is sent to the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def span_text(spans: str | F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_counts(kinds: list[str]) -> list[F.Column]:
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return [count(kind).alias(f"n_{kind}") for kind in kinds]


def base_digest(kinds: list[str]) -> F.Column:
    return F.sha2(span_text(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return unigram.count_tokens(documents(spark, folder), unigram.piece_scores(tokenizer_file("piece_bpe_32k.model")))


def coded_digests(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    for batch in bpe.decode_batches(bpe.encode_batches(batches, spec), spec):
        lists, texts = batch.column("ids"), batch.column("decoded").to_pylist()
        at, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4")
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(at).astype(np.int64)),
            pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(at, at[1:])]),
            pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts])],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and checksums of its ids and of the text decoded from them."""
    spec = tokenizer_file("word_bpe_49k.json").decode()
    return whole_texts(documents(spark, folder)).mapInArrow(
        partial(coded_digests, spec=spec), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a checksum of the plain ones, and all spans."""
    base = ["assign", "access", "hex"]
    return secrets.find_secrets(documents(spark, folder)).select(
        "doc_id", *span_counts(base), base_digest(base), span_text("spans").alias("spans"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages that occurred before, and a checksum of the rest."""
    return passages.remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the plain kinds, and all spans."""
    return personal_data.find_personal_data(documents(spark, folder)).select(
        "doc_id", *span_counts(personal_data.KINDS), base_digest(personal_data.KINDS), span_text("spans").alias("spans"))


def string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document lie in 100-byte strings that occurred before, and a checksum of the rest."""
    return suffixes.remove_repeated_strings(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(documents(spark, folder))


def edited_batches(batches: Iterator[pa.RecordBatch], ranks: list[int]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of documents in order, and of each with its last quarter replaced by the next one's beginning."""
    table, rows, size = np.array(ranks), [], 0
    known: tuple[str, np.ndarray] = ("", digests.fingerprint("", table))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    for doc, text, following in successors.successive(batches):
        own = known[1] if known[0] == text else digests.fingerprint(text, table)
        known = following, digests.fingerprint(following, table)
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        other = digests.fingerprint(edited, table)
        rows.append((None if doc == NULL_ID else doc, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                     digests.as_text(own), digests.as_text(other), digests.likeness(own, other),
                     digests.likeness(own, known[1])))
        size += len(rows[-1][3])
        if size > 4 << 20:
            yield as_batch()
            rows, size = [], 0
    if rows:
        yield as_batch()


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every document's fingerprint is to that of an edited copy and to that of the next document."""
    docs = documents(spark, folder)
    return successors.in_order(docs).mapInArrow(
        partial(edited_batches, ranks=digests.entropy_ranks(docs)),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether it is kept after cleaning it line by line."""
    return line_cleaning.judge(documents(spark, folder)).drop("cleaned")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, subroot and root of every document, and whether it still holds after a fifth of the texts were lower-cased."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", manifest.UPPER, manifest.LOWER)
    found = F.when(changed, manifest.row_digest([lowered if name == "text" else F.col(name) for name in columns]))
    return manifest.prove(documents(spark, folder), columns, found=found)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of each language, among phrases that occur 100 times."""
    return phrases.collocations(documents(spark, folder))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by exact products of their components in steps of 1/256."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double")))
    return matches.best_matches(pick(vectors, "vec_id", "embedding").withColumn("embedding", steps), F.col("vec_id") % 50 == 0)
