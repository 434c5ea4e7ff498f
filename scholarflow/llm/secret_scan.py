"""Find credentials in texts: known formats, plus strings of unusually high entropy.

Known formats are key assignments (``token = ...``), access keys (``AKIA...``) and long
lower-case hex strings. Other candidates are unbroken runs of key characters. Words, numbers and
known formats split a run, so paths and slugs fall apart and a key next to them is still judged.
A window slides over what is left; the Shannon entropy of the window follows from character
counts that change by one character in and one out per step. Stretches whose windows reach the
threshold of their character class are reported unless an allow-list pattern matches them.

Texts are scanned whole. A null or empty text has no spans. Offsets count code points, end
exclusive.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from scholarflow.sources.tables import load_table

KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_key")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED = 8
# Runs are matched whole, so a minimum length in the pattern equals dropping short runs.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
PART = re.compile(r"[A-Za-z0-9]+")
# Bits per character that a window must reach, by the characters of its stretch. Of random windows
# of a class, 1 in 100 or fewer stay below.
CLASSES = (
    ("entropy_hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.8),
    ("entropy_key", re.compile(r"[^A-Z]+|[^a-z]+"), 3.3),
    ("entropy_key", re.compile(r".+"), 3.6),
)
# Letter pairs that make up most of the words of English, German, French and Spanish. Words consist
# of them for the most part, random letters to a third.
COMMON_PAIRS = frozenset(
    """ab ac ad ag ai al am an ap ar as at au ay be bi bl bo br ca ce ch ci ck cl co cr ct cu da de di do du ea ec ed ee ef
    eg ei el em en ep er es et eu ev ex fa fe ff fi fo fr fu ga ge gh gi gr gu ha he hi ho ht ia ib ic id ie if ig il im in
    io ir is it iv ke ki la ld le li ll lo ls lt lu ly ma me mi mm mo mp mu na nc nd ne ng ni no ns nt nu nz ob oc od of og oi ol
    om on oo op or os ot ou ov ow pa pe ph pi pl po pp pr pt pu qu ra rc rd re ri rk rm rn ro rr rs rt ru ry sa sc se sh si so
    sp ss st su sy ta te th ti to tr ts tt tu tw ty tz ub ue ui ul um un up ur us ut va ve vi wa we wh wi wo ys ze zu""".split()
)
# Words of fewer letters do not split a run: keys with separators hold such parts by chance.
MIN_WORD = 4
# Short words must also be cased like words.
SHORT_WORD = 12
WORD_CASE = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)(?:[A-Z][a-z]{2,})*")

# Harmless strings that look random: placeholders, alphabets, UUIDs.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|dummy|x{6}",
    r"(?i)abcdefghij|0123456789",
    r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
)

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def high_entropy_stretches(text: str, width: int, bits: float) -> list[tuple[int, int]]:
    """Merged ranges of ``text`` covered by windows of ``width`` characters with at least
    ``bits`` of entropy per character."""
    weight = [0.0] + [c * math.log2(c) for c in range(1, width + 2)]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += weight[c + 1] - weight[c]
        if i >= width:
            old = text[i - width]
            c = counts[old]
            counts[old] = c - 1
            total -= weight[c] - weight[c - 1]
        if i >= width - 1 and math.log2(width) - total / width >= bits:
            start = i - width + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def is_word(part: str) -> bool:
    """Whether ``part`` is a number or reads like words, perhaps with a number before or after."""
    letters = part.strip("0123456789")
    if not letters:
        return True
    if len(part) > 2 * len(letters) or len(letters) < SHORT_WORD and not WORD_CASE.fullmatch(letters):
        return False
    letters = letters.lower()
    common = sum(letters[i : i + 2] in COMMON_PAIRS for i in range(len(letters) - 1))
    return 5 * common >= 3 * (len(letters) - 1)


class Ranges:
    """Answers whether a range overlaps any of the given ones, however many there are."""

    def __init__(self, spans: list[tuple[int, int]]):
        spans = sorted(spans)
        self.starts = [start for start, _ in spans]
        self.reach = list(accumulate((end for _, end in spans), max))

    def overlap(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ranges that neither overlap nor touch, in order."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def stretches_to_judge(
    text: str, start: int, end: int, allowed: list[re.Pattern]
) -> list[tuple[int, int]]:
    """Ranges of ``text[start:end]`` between words, numbers and whole parts that are allowed.

    A range goes if an allowed pattern matches within one of its parts.
    """
    run = text[start:end]
    parts = [m.span() for m in PART.finditer(run)]
    starts, ends = {a for a, _ in parts}, {b for _, b in parts}
    whole, within = [], []
    for pattern in allowed:
        for m in pattern.finditer(run):
            (whole if m.start() in starts and m.end() in ends else within).append(m.span())
    whole, within = Ranges(whole), Ranges(within)
    ranges, at = [], 0
    for a, b in parts:
        if whole.overlap(a, b) or b - a >= MIN_WORD and is_word(run[a:b]):
            ranges.append((at, a))
            at = b
    ranges.append((at, len(run)))
    found = []
    for a, b in ranges:
        a += len(run[a:b]) - len(run[a:b].lstrip("+/=_-")) if text[start + a - 1 : start + a].isalnum() else 0
        b = a + len(run[a:b].rstrip("+/_-")) if text[start + b : start + b + 1].isalnum() else b
        if b - a >= WINDOW and not within.overlap(a, b):
            found.append((start + a, start + b))
    return found


def scan(text: str, allowed: list[re.Pattern]) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text, by start and then by kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [
            ("assign", m.start(), m.end())
            for m in ASSIGNMENT.finditer(text)
            if len(m[2]) >= MIN_ASSIGNED
        ]
    spans += [("access", m.start(), m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX_STRING.finditer(text)]
    known = merged([(start, end) for _, start, end in spans])
    next_known = 0
    for m in CANDIDATE.finditer(text):
        at, pieces = m.start(), []
        while next_known < len(known) and known[next_known][1] <= at:
            next_known += 1
        while next_known < len(known) and known[next_known][0] < m.end():
            start, end = known[next_known]
            pieces.append((at, start))
            at = end
            if end > m.end():
                break
            next_known += 1
        pieces.append((at, m.end()))
        for piece in pieces:
            if piece[1] - piece[0] < WINDOW:
                continue
            for start, end in stretches_to_judge(text, *piece, allowed):
                run = text[start:end]
                kind, bits = next((k, b) for k, chars, b in CLASSES if chars.fullmatch(run))
                spans += [
                    (kind, start + a, start + b)
                    for a, b in high_entropy_stretches(run, WINDOW, bits)
                ]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Array of (kind, start, end) for each secret in ``text``; empty for null."""

    @arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        patterns = [re.compile(p) for p in allowed]
        return pa.array(
            [scan(t, patterns) if t else [] for t in texts.to_pylist()], type=SPAN_TYPE
        )

    return find(text)


def redacted(text: Column, allowed: tuple[str, ...] = ALLOWED, mark: str = "[REDACTED]") -> Column:
    """``text`` with every secret span replaced by ``mark``; null stays null."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        patterns = [re.compile(p) for p in allowed]

        def clean(t: str | None) -> str | None:
            if not t:
                return t
            parts, at = [], 0
            for _, start, end in scan(t, patterns):
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            return "".join([*parts, t[at:]])

        return pa.array([clean(t) for t in texts.to_pylist()], type=pa.string())

    return redact(text)


def joined(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known format, a digest of those spans, all spans."""
    docs = load_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
