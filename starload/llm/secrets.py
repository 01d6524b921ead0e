"""Secrets in documents, with credentials that are only recognisable by their parts.

Labelled passwords, access identifiers with a fixed prefix and long
hexadecimal strings are secrets by themselves. A random-looking string is
not: it may be a checksum or an id. It is reported only if an access
identifier stands near it in the same paragraph, and so is a plain account
name or a service address only beside the parts that complete it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
LABELS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Parts that count only together.
IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:user(?:name)?|login|account(?:_?name)?|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]{3,})""", re.I | re.A)
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}+(?![A-Za-z0-9+/_=-])")
#: Schemes are short, and a host name is tried at its first letter only, so that long dotted texts are read once.
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{0,30}://[^\s"'<>]{4,}|(?<![A-Za-z0-9-])(?<![A-Za-z0-9-]\.)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++:[0-9]{2,5}\b""")
PARAGRAPH = re.compile(r"\n[\x20\t\r]*\n")
#: Characters that may lie between two parts of one credential.
REACH = 300

Span = tuple[int, int, str]


def find_spans(text: str | None, reach: int = REACH) -> list[Span]:
    """(start, end, kind) of everything reported in a text, by start and kind; offsets in code points."""
    text = text or ""
    spans: list[Span] = []
    lowered = text.lower()
    if any(label in lowered for label in LABELS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    # The other secrets are runs without white space, of 20 characters at least.
    if max(map(len, text.split()), default=0) >= 20:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
        spans += link_parts(text, spans, reach)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def link_parts(text: str, sure: list[Span], reach: int = REACH) -> list[Span]:
    """Weak candidates that complete each other: an identifier and a secret, and the addresses beside them.

    Two parts belong together if they lie in one paragraph with at most
    ``reach`` characters between them. An identifier whose own value looks
    random counts as both.
    """
    touches = span_index(sure)
    secrets = [(*m.span(), "secret") for m in SECRET.finditer(text) if looks_random(m[0]) and not touches(*m.span())]
    if not secrets:
        return []
    identifiers = [(*m.span(), "identifier") for m in IDENTIFIER.finditer(text)]
    identifiers += [s for s in sure if s[2] == "access"]
    breaks = [m.start() for m in PARAGRAPH.finditer(text)]
    paired = join_intervals(identifiers, secrets, breaks, reach)
    found = {part for pair in paired for part in pair}
    if found:
        endpoints = [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
        found |= {address for address, _ in join_intervals(endpoints, sorted(found), breaks, reach)}
    return list(found.difference(sure))


def join_intervals(left: list[Span], right: list[Span], breaks: list[int], reach: int) -> Iterator[tuple[Span, Span]]:
    """Each left span with its nearest right spans before and after, if within ``reach`` and no break lies between.

    The nearest ones suffice: a further part would be linked through its own nearest partner.
    """
    right = sorted(right)
    starts = [s[0] for s in right]
    partners = [(a, b) for a in left for b in right[max(0, bisect_left(starts, a[0]) - 1) : bisect_right(starts, a[0]) + 1]]
    order = sorted(left)
    left_starts = [s[0] for s in order]
    partners += [(a, b) for b in right for a in order[max(0, bisect_left(left_starts, b[0]) - 1) : bisect_right(left_starts, b[0]) + 1]]
    for a, b in dict.fromkeys(partners):
        first, second = sorted([a, b])
        if second[0] - first[1] <= reach and bisect_left(breaks, first[0]) == bisect_left(breaks, second[0]):
            yield a, b


def looks_random(word: str) -> bool:
    """Upper and lower case and digits in turn, as in generated keys and not in names or paths."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "" for c in word]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return {"d", "u", "l"} <= set(kinds) and 3 * changes >= len(word)


def span_index(spans: list[Span]) -> Callable[[int, int], bool]:
    """Tells whether a stretch of text shares a character with any of ``spans``."""
    spans = sorted(spans)
    starts, reached = [s[0] for s in spans], [0, *accumulate((s[1] for s in spans), max)]
    return lambda start, end: reached[bisect_left(starts, end)] > start


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, end, kind), for every document.

    A null or empty text has no spans. Other columns of ``docs`` are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t.as_py(), reach)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return ids.mapInArrow(run, "doc_id long, spans array<struct<start int, end int, kind string>>")


def redact(text: str, reach: int = REACH, mark: str = "[REDACTED]") -> str:
    """The text with every reported span but addresses replaced by ``mark``; overlapping spans become one."""
    parts, at, open_end = [], 0, -1
    for start, end, kind in find_spans(text, reach):
        if kind == "endpoint":
            continue
        if start >= open_end:
            parts += [text[at:start], mark]
        at = open_end = max(end, open_end)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """The rows of ``docs`` with secrets in ``text`` replaced; all other columns stay as they are.

    A null text stays null, an empty one empty, and an empty table gives no rows.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, reach), na_action="ignore")

    return docs.withColumn(text, clean(F.col(text)))
