"""Find credentials in texts, and link the parts of credentials that come in several parts.

Some secrets show by themselves: a value assigned to a name like ``password``,
an access key id, a long hexadecimal string.  Others are just random-looking
strings; alone they are too weak to report.  Cloud and database credentials
come as an identifier, a secret and often an endpoint close together, so a
weak string is reported only where its scope also holds an identifier or an
endpoint.  These parts are reported wherever their scope holds a secret of
either kind.  An endpoint can hold its own secret, as connection strings and
signed links do.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from math import inf
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.texts import pick, slices, whole_texts

SCOPE = 300
KINDS = ("assign", "access", "hex", "weak_secret", "identifier", "endpoint")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Weak candidates. A secret is one run of at least 20 characters that mixes capitals, small letters and digits at random:
# names and paths are mostly words, or have many separators.
# Files in Base64 are no secrets, however long or short: they follow "base64," or begin like a PNG, JPEG, GIF, RIFF, PDF, ZIP,
# GZIP, SVG, XML, WOFF or TrueType file.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])(?<!base64,)(?!iVBORw0KGgo|/9j/|R0lGOD|UklGR|JVBERi0|UEsDB|H4sI|PHN2Zy|PD94bWw|d09GR|d09GM|AAEAAAA)"
                 r"[A-Za-z0-9+/_-]{20,}")
MIXED = re.compile(r"(?=.*[A-Z])(?=.*[a-z]).*[0-9]")
WORD = re.compile(r"[a-z]{4,}|[A-Z]{4,}")
SEPARATOR = re.compile(r"[/_-]")
IDENTIFIER = re.compile(r"""(?ai:(?:client|account|access_?key|tenant|user)_?(?:id|name)|login)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""")
# Full-width punctuation ends an endpoint in scripts that put no spaces between words.
ENDPOINT = re.compile(r"""(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://"""
                      r"""[^\s"'<>\u3001-\u301f\uff01-\uff0f\uff1a-\uff20]{3,}""")
# A web page is no part of a credential unless its host, port or path is that of a service.
PAGE = re.compile(r"https?://(?![^/?#]*:[0-9])(?!(?:[^/?#]*[.-])?(?:api|auth|login|sso|db|data|s3|storage|queue|cache|hooks?)[0-9]*[.-])"
                  r"(?![^?#]*/(?:api|oauth2?|v[0-9]+|hooks?|webhooks?)(?:[/?#]|$))")

# Inside an endpoint: the user information, whose password may hold an unescaped slash, and the values of a query.
USER_INFO = re.compile(r"[^/]*//(?:([^/?#]*)@|([^/?#:@]*:(?![0-9]+[/?#])[^@]*)@)")
VALUE = re.compile(r"[?&;#][^=&;#]*=([^&;#]+)")
SECRET_VALUE = re.compile(r"[A-Za-z0-9+/_.~=-]{20,}")


def looks_random(value: str) -> bool:
    return bool(MIXED.match(value)) and 2 * sum(len(word) for word in WORD.findall(value)) < len(value) > 6 * len(SEPARATOR.findall(value))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets that show by themselves; a match with too short a value is dropped, not tried again."""
    return ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
            + [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)])


def endpoint_secrets(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Any password in the user information of an endpoint, and random-looking user names and query values."""
    endpoint, found = text[start:end], []
    weak = lambda value: SECRET_VALUE.fullmatch(value) and looks_random(value)
    if user := USER_INFO.match(endpoint):
        first, last = user.span(user.lastindex)
        name, colon, password = endpoint[first:last].partition(":")
        found += [(first, first + len(name))] if weak(unquote(name)) else []
        found += [(last - len(password), last)] if password else []
    found += [m.span(1) for m in VALUE.finditer(endpoint) if weak(unquote(m[1]))]
    return [(start + a, start + b) for a, b in found]


def furthest_end(spans: list[tuple[str, int, int]]) -> Callable[[int], float]:
    """The furthest end of the spans that start at or before a place; minus infinity without any."""
    spans = sorted(spans, key=itemgetter(1))
    starts, reach = [start for _, start, _ in spans], [-inf, *accumulate((end for *_, end in spans), max)]
    return lambda place: reach[bisect_right(starts, place)]


def linked_spans(text: str, base: list[tuple[str, int, int]], scope: int) -> list[tuple[str, int, int]]:
    """Weak secrets with an identifier or endpoint within ``scope`` characters, and such parts of all secrets.

    Interval joins: a span touches a stretch if those that start before its end reach its beginning.
    """
    endpoints = [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    runs = [m.span() for m in RUN.finditer(text) if looks_random(m[0])]
    within = {endpoint: endpoint_secrets(text, *endpoint[1:]) for endpoint in endpoints}
    inner = [span for spans in within.values() for span in spans]
    if not (base or runs or inner):
        return []
    identifiers = [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
    # What lies wholly in a secret is known already; in an identifier it is no secret, nor is the path of an endpoint.
    named, known = furthest_end(base + identifiers), furthest_end(base + identifiers + endpoints)
    weak = [(start, end) for start, end in runs if known(start) < end] + [(start, end) for start, end in inner if named(start) < end]
    parts = identifiers + [e for e in endpoints if within[e] or not PAGE.match(text, e[1], e[2])]
    part_end = furthest_end(parts + [span for span in base if span[0] == "access"])
    found = [("weak_secret", start, end) for start, end in weak if part_end(end + scope) >= start - scope]
    secret_end = furthest_end(base + found)
    return found + [part for part in parts if secret_end(part[2] + scope) >= part[1] - scope]


def scan_batches(batches: Iterator[pa.RecordBatch], scope: int) -> Iterator[pa.RecordBatch]:
    kinds, starts, ends = (pa.field(n, t) for n, t in (("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())))
    for batch in slices(batches):
        found = []
        for text in batch.column("text").to_pylist():
            base = base_spans(text)
            spans = sorted(base + linked_spans(text, base, scope), key=lambda s: (s[1], KINDS.index(s[0])))
            found.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, pa.list_(pa.struct([kinds, starts, ends])))], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``(doc_id, spans)``: kind, start and end of every secret, in code points, by start and kind.

    A null or empty text has no spans; repeated rows are scanned each; other columns are ignored.
    """
    return whole_texts(docs).mapInArrow(
        partial(scan_batches, scope=scope), "doc_id long, spans array<struct<kind:string, start:long, end:long>>")


def redact_batches(batches: Iterator[pa.RecordBatch], scope: int, mark: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        redacted = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            base, pieces, at = base_spans(text), [], 0
            for _, start, end in sorted(base + linked_spans(text, base, scope), key=itemgetter(1)):
                if end > at:
                    pieces += [text[at:start], mark] if start >= at else []
                    at = end
            redacted.append("".join([*pieces, text[at:]]) if pieces else None)
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(redacted, pa.string())], [*names, "redacted"])


def redact(docs: DataFrame, scope: int = SCOPE, mark: str = "[SECRET]", also: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, redacted)``: the text with ``mark`` for each secret (one for overlapping ones), null without any.

    Each row of ``docs`` gives one, with its own columns that ``also`` names.
    """
    names = ["doc_id", *also]
    rows = pick(docs, *dict.fromkeys([*names, "text"])).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(partial(redact_batches, scope=scope, mark=mark, names=names),
                           rows.select(names).withColumn("redacted", F.lit(None).cast("string")).schema)
