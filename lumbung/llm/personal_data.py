"""Find personal data with format rules and boosted trees, with Spark's own functions only.

Exact formats (mail addresses, IP addresses, card and phone numbers) are
reported as they are.  Looser generators propose every number of seven or more
digits and everything around an ``@``; the two kinds overlap.  Gradient-boosted trees learn
from the proposals that an exact format confirms what personal data looks like
and where it stands.  The others are unlabelled, not wrong: the trees don't see
what defines a format (a plus, a country code, a check digit), and the threshold
is the one that recovers most confirmed proposals held out.  So they find, for
example, phone numbers without a country code.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.texts import given_id, keyed_texts
from lumbung.sources.tables import work_dir

KINDS = ["email", "ip", "card", "phone"]
PROPOSED = ["address", "number"]
CONTEXT = 24
RECALL = 0.9
BLOCK = 64


class Format(NamedTuple):
    """A pattern, and a letter that every match has."""

    pattern: str
    letter: str = ""


# Possessive quantifiers, and a start only where a run of letters starts or the last match ended (\\G),
# match the same text as plain ones but take linear time and no stack on long runs.  A card number starts where no
# earlier digits run on, so that shorter numbers needn't match.
FORMATS = {
    "email": Format(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": Format(r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", "."),
    "card": Format(r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"),
    "phone": Format(r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    "address": Format(r"(?<![^\s@<>()\[\],;:\"])[^\s@<>()\[\],;:\"]++@[^\s@<>()\[\],;:\"]{3,}+", "@"),
    "number": Format(r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])"),
}
# Words before a value that tell what it is, in the languages of the corpus.
TELLING = r"(?i)(?:mail|phone|tel|call|fax|mobil|card|tarjeta|carte|karte|kart|account|konto|cuenta|compte|address|contact|ip)\W*\w*\W*$"
FEATURES = ["size", "digits", "letters", "groups", "dots", "telling", "apart"]


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, kind: str) -> Column:
    """All matches of a format: kind, start, end, value and the text before.

    The matches and what lies between them make up the text, so the lengths of
    both, added up, are the places.  Matches are gathered in blocks, since
    adding to a long array copies it.
    """
    pattern, letter = FORMATS[kind]
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(values.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(values)).alias("gap"))
    spans = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"
    none = F.array().cast(spans)
    state = lambda at, found: F.struct(at.alias("at"), found.alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return state(end, F.concat(done["found"], F.array(span)))

    def placed(pairs: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            part = F.aggregate(F.slice(pairs, first, BLOCK), state(done["at"], none), step)
            return once(part, lambda part: state(part["at"], F.concat(done["found"], F.array(part["found"]))))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK))
        start = state(F.lit(0).cast("long"), F.array().cast(f"array<{spans}>"))
        return F.flatten(F.aggregate(firsts, start, block, lambda done: done["found"]))

    found = once(pairs, placed)
    return F.when(F.contains(text, F.lit(letter)), found).otherwise(none) if letter else found


def n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def is_valid(span: Column) -> Column:
    """The rules that a pattern doesn't state."""
    kind, value = span["kind"], span["value"]
    return (F.when(kind == "ip", value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"))
            .when(kind == "card", n_digits(value).between(13, 19) & luhn(value))
            .when(kind == "phone", n_digits(value).between(9, 15)).otherwise(True))


def luhn(value: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))


def is_ruled_out(value: Column) -> Column:
    """Numbers as long as a card's with a wrong check digit, and four parts with dots that are no IP address."""
    dotted = value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$")
    return dotted | ((n_digits(value) >= 13) & ~F.coalesce(luhn(value), F.lit(False)))


def with_features(proposals: DataFrame) -> DataFrame:
    """Format and context of each proposal, as a vector; a country code after a plus is left out."""
    before = F.col("before")
    value = F.when(before.endswith("+"), F.regexp_replace("value", r"^[0-9]{1,3}[ ().-]+", "")).otherwise(F.col("value"))
    size = F.length(value)
    measures = {
        "size": size, "digits": n_digits(value) / size, "letters": F.length(F.regexp_replace(value, r"\P{L}", "")) / size,
        "groups": F.size(F.split(value, r"[ ().-]+")), "dots": size - F.length(F.translate(value, ".", "")),
        "telling": before.rlike(TELLING), "apart": before.rlike(r"(?:^|\s)[+(]*$"),
    }
    rows = proposals.withColumns({name: measures[name].cast("double") for name in FEATURES})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).drop(*FEATURES)


def labelled_proposals(found: DataFrame) -> DataFrame:
    """Every proposal, with label 1 if it overlaps a confirmed span of its text."""
    marked = lambda spans, known: F.transform(spans, lambda s: s.withField("known", F.lit(known)))
    places = (found.where(F.size("proposals") > 0).dropDuplicates(["doc", "crc"])
              .select("doc", "crc", F.explode(F.concat(marked("spans", True), marked("proposals", False))).alias("p"))
              .select("doc", "crc", "p.*", F.when(F.col("p.known"), F.col("p.start")).otherwise(F.col("p.end")).alias("place")))
    # The furthest end of the spans that start before the proposal ends.
    begun = Window.partitionBy("doc", "crc").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(F.col("known"), F.col("end"))).over(begun)
    return (places.withColumn("label", F.coalesce(reach > F.col("start"), F.lit(False)).cast("double"))
            .where(~F.col("known")).drop("known", "place"))


def learned_spans(found: DataFrame, recall: float) -> DataFrame | None:
    """Proposals apart from all confirmed spans that the trees select; None if there is nothing to learn from."""
    # The trees pass over the proposals many times.
    rows = with_features(labelled_proposals(found)).withColumn("fold", F.pmod(F.xxhash64("doc", "crc", "kind", "start"), F.lit(5))).checkpoint()
    fit, held = rows.where("fold > 0").select("features", "label"), rows.where("fold = 0").select("features", "label")
    sizes = dict(fit.groupBy("label").count().collect())
    if len(sizes) < 2:
        return None
    # Both classes weigh the same, and a leaf needs some rows, so that the trees can't learn single proposals by heart.
    weighted = fit.withColumn("weight", F.when(F.col("label") == 1, 1 / sizes[1.0]).otherwise(1 / sizes[0.0]) * sum(sizes.values()))
    model = GBTClassifier(maxIter=10, maxDepth=4, minInstancesPerNode=10, weightCol="weight", seed=7).fit(weighted)
    chance = vector_to_array("probability")[1]
    counts = (model.transform(held.where("label = 1")).groupBy(F.floor(chance * 100).alias("percent")).count()
              .orderBy(F.desc("percent")).collect())
    recovered, threshold = 0, 1.0
    for percent, confirmed in counts:
        if recovered < recall * sum(n for _, n in counts):
            recovered, threshold = recovered + confirmed, percent / 100
    return (model.transform(rows.where((F.col("label") == 0) & ~is_ruled_out(F.col("value"))))
            .where((chance >= threshold) & (chance > 0.5)).select("doc", "crc", "kind", "start", "end"))


def find_personal_data(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """``(doc_id, spans)``: kind, start and end of all personal data, in code points, by kind and start.

    The trees learn from four fifths of all proposals; the threshold is the
    highest that recovers ``recall`` of the confirmed ones in the last fifth.
    One row for each row of ``docs``; a null or empty text has no spans; other
    columns are ignored.
    """
    work_dir(docs.sparkSession)
    every = lambda kinds: F.concat(*(matches(F.col("text"), kind) for kind in kinds))
    found = keyed_texts(docs).select("doc", "crc", F.filter(every(KINDS), is_valid).alias("spans"),
                                     every(PROPOSED).alias("proposals")).checkpoint()
    kinds = F.array(*map(F.lit, [*KINDS, *PROPOSED]))
    ordered = lambda spans: F.transform(
        F.sort_array(F.transform(spans, lambda s: F.struct(
            F.array_position(kinds, s["kind"]).alias("nth"), s["start"].alias("start"), s["end"].alias("end")))),
        lambda s: F.struct(F.element_at(kinds, s["nth"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    learned = learned_spans(found, recall)
    if learned is None:
        return found.select(given_id(), ordered(base).alias("spans"))
    more = learned.groupBy("doc", "crc").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    return found.join(more, ["doc", "crc"], "left").select(
        given_id(), ordered(F.concat(base, F.coalesce("more", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"))))
        .alias("spans"))
