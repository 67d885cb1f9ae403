"""The cleaning pipeline over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from lumbung.llm.queries import documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdefghilmnorstu", k=pick.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: "\n".join(" ".join(pick.choices(words, k=12)).capitalize() + "." for _ in range(n))
    clean = [prose(30) for _ in range(20)]
    shared = " ".join(pick.choices(words, k=50))
    # The secret is made up.
    texts = clean + [clean[4], clean[5] + " more", "too short", prose(15) + "\n" + shared, prose(15) + "\n" + shared,
                     prose(20) + '\npassword = "hunter2hunter2"', None]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")

    docs, kept = documents(spark, str(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert kept["quality rules"].keys() == set(range(26)) - {22}
    assert kept["near duplicates"].keys() == set(range(26)) - {20, 21, 22}
    assert [i for i, text in kept["repeated passages"].items() if text != texts[i]] == [24]
    assert shared.split()[25] not in kept["repeated passages"][24].split()[-3:]
    assert kept["secret scans"][25].endswith("[SECRET]\"") and "hunter2" not in kept["secret scans"][25]
    assert {i: kept["secret scans"][i] for i in range(20)} == dict(enumerate(clean))

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["secret scans"].keys()


def test_lines_that_fail_go_and_other_columns_stay(spark):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghilmnorstu", k=pick.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: "\n\n".join(" ".join(pick.choices(words, k=12)).capitalize() + "." for _ in range(n))
    page = prose(20)
    names = ["row", "row_key", "given_id", "kept", "n_words", "redacted", "words", "doc", "crc", "component_id", "a.b"]
    schema = COLUMNS + "".join(f", `{name}` string" for name in names)
    row = lambda i, text: (i, text, "en", "web", len(text or ""), *(f"{name} {i}" for name in names))
    menu = "Home | News | Sport | Contact\nAccept all cookies\n"
    docs = spark.createDataFrame([row(1, menu + page), row(2, other := prose(20)), row(3, None)], schema)
    empty = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, empty = stage(spark, docs, "").checkpoint(), stage(spark, empty, "").checkpoint()
        assert docs.schema == empty.schema and docs.columns == [field.split()[0].strip("`") for field in schema.split(", ")]
    assert sorted(map(tuple, docs.collect())) == [row(1, page.replace("\n\n", "\n")), row(2, other)]
    assert empty.isEmpty() and dict(corpus_pipeline.STAGES)["packing"](spark, empty, "").isEmpty()


def test_missing_and_repeated_ids(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghilmnorstu", k=pick.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: "\n".join(" ".join(pick.choices(words, k=12)).capitalize() + "." for _ in range(n))
    a, b, c, d, e = (prose(20) for _ in range(5))
    # The secret is made up.
    secret = e + '\npassword = "hunter2hunter2"'
    bad = "too short"
    texts = [(None, a), (None, b), (None, b), (1, c), (1, c), (2, d), (2, secret), (3, bad), (3, prose(20)), (None, bad), (7, a)]
    table = lambda rows: spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    result = lambda name, rows: sorted(((r.doc_id, r.text) for r in stages[name](spark, table(rows), "").collect()), key=str)

    good = [row for row in texts if row[1] != bad]
    assert result("quality rules", texts) == sorted(good, key=str)
    single = [(None, b), (1, c), (2, d), (2, secret), texts[8], (7, a)]
    assert result("near duplicates", good) == sorted(single, key=str)
    again = [*single, (1, c), (None, b), (9, (new := prose(10)) + "\n" + d)]
    assert result("repeated passages", again) == sorted([*again[:-1], (9, new + "\n")], key=str)
    assert result("secret scans", again) == sorted(
        [(i, text.replace('password = "hunter2hunter2', "[SECRET]")) for i, text in again], key=str)
