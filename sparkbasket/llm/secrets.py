"""Secrets in text: known credential shapes, and literals assigned to names that sound sensitive.

Besides three fixed patterns, a small lexer reads source and configuration syntax into pairs of a
name and a literal (``db.password: "..."``, ``apiKey => '...'``, ``SECRET=...``): strings with escapes,
in triple quotes or backquotes, strings joined from parts, values behind a type or on the next line.
A value that is itself a name stands for that name's literal, whether it is defined before or after, so
``x = "..."; password = x`` finds the first literal.  A literal counts as a secret when its name is
sensitive enough and its characters look random enough.  Each text is read on its own, so the scan
needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbasket.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "named")

#: How strongly a part of a name points to a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
             "token": 0.9, "apikey": 0.9, "private": 0.7, "auth": 0.7, "signature": 0.6, "key": 0.6, "salt": 0.6}

#: A name and an assignment sign.
TARGET = re.compile(r"""(?<![\w.-])[.-]*+([A-Za-z_][\w.-]*+)[?!]?["'`\]]{0,2}[ \t]{0,8}(?::=|=>|={1,3}|:)[ \t]{0,8}""")
#: A string: in triple quotes, in quotes with escapes, or in backquotes.
STRING = re.compile(r'''(?s:[rbufRBUF@$]{0,2}(?:"""((?:[^\\]|\\.)*?)"""|\'\'\'((?:[^\\]|\\.)*?)\'\'\'|"((?:[^"\\\n]|\\.)*+)"|\'((?:[^\'\\\n]|\\.)*+)\'|`([^`]*+)`))''')
#: What stands between the parts of a joined string.
JOINT = re.compile(r"""[ \t]*+(?:[+.&]\s*+|\\\n[ \t]*+)?(?=[rbufRBUF@$]{0,2}["'`])""")
#: A type between a name and its value, and a value that stands indented on the next line.
TYPE = re.compile(r"[A-Za-z_][\w.<>\[\]|? ]{0,60}?[ \t]*=(?!=)[ \t]*")
NEXT_LINE = re.compile(r"(?:[|>][+-]?[ \t]*)?\n([ \t]+)(?![-#]|[\w.-]+[ \t]*[:=])")
BARE = re.compile(r"""[^\s"'`,;(){}<>\[\]]+""")
REFERENCE = re.compile(r"""["'`]?\$?\{?""")  # or a quote that is never closed
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
MIN_LITERAL, MIN_SCORE = 8, 1.8
#: A longer value is no name.
MAX_NAME = 200
#: From this weight on, a name makes a literal without a digit a secret too, if it is quoted or mixes cases or symbols.
STRONG = 0.9


def name_weight(name: str) -> float:
    """How sensitive a target name is: its most sensitive part, or two parts read together (``api_key``)."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)


def randomness(letters: Counter[str]) -> float:
    """Bits per character of a literal's own character frequencies."""
    n = letters.total()
    return -sum(k / n * math.log2(k / n) for k in letters.values())


def mixed(letters: Counter[str]) -> bool:
    """Whether characters are more than those of a plain word: both cases, or a symbol."""
    return any(c.isupper() for c in letters) and any(c.islower() for c in letters) or any(not (c.isalnum() or c in "_.") for c in letters)


def read_string(text: str, at: int) -> tuple[int, int] | None:
    """Where the string that starts at ``at`` has its content, from the first to the last of its joined parts."""
    part = STRING.match(text, at)
    if not part:
        return None
    start, end = part.span(part.lastindex)
    while (joint := JOINT.match(text, part.end())) and (part := STRING.match(text, joint.end())):
        end = part.end(part.lastindex)
    return start, end


def value_start(text: str, target: re.Match) -> int:
    """Where the value of a target begins: past a type, or on the next line if that is indented further."""
    at = target.end()
    if text[target.end(1):at].strip(" \t\"'`]?!") == ":":
        if annotated := TYPE.match(text, at):
            return annotated.end()
        if below := NEXT_LINE.match(text, at):
            line = text.rfind("\n", 0, target.start()) + 1
            if len(below[1]) > len(text[line:target.start(1)]) - len(text[line:target.start(1)].lstrip()):
                return below.end()
    return at


def named_literals(text: str) -> list[tuple[int, int]]:
    """Where literals stand that reach a sensitive name, directly or through other names.

    Of a name's definitions, the last one before its use counts, or else the first one after it.  Bare
    values that hold further pairs (``INFO: pwd=...``) end together, so each one's characters are counted
    by taking away from those of the one before.
    """
    latest: dict[str, int] = {}  # the number of each name's definition
    first: dict[str, int] = {}
    pairs: list[tuple[str, tuple[int, int], bool]] = []
    origin: list[int] = []  # the pair whose literal each pair has
    bare_end = string_end = 0
    for target in TARGET.finditer(text):
        at = value_start(text, target)
        span = read_string(text, at) if at >= string_end else None  # what a string holds is read as bare pairs
        quoted = span is not None
        if quoted:
            string_end = span[1]
        else:
            at = REFERENCE.match(text, at).end()
            if at >= bare_end:
                if not (value := BARE.match(text, at)):
                    continue
                bare_end = value.end()
            span = at, bare_end
        number = len(pairs)
        pairs.append((target[1], span, quoted))
        origin.append(number if quoted or span[1] - span[0] > MAX_NAME else latest.get(text[slice(*span)], number))
        latest[target[1]] = number
        first.setdefault(target[1], number)
    found, letters, counted = [], Counter(), (0, 0)
    for number, (name, span, quoted) in enumerate(pairs):
        if not (weight := name_weight(name)):
            continue
        seen = set()
        while number not in seen:  # follow names to a literal; a circle has none
            seen.add(number)
            _, span, quoted = pairs[number]
            if origin[number] == number and not quoted and span[1] - span[0] <= MAX_NAME:
                origin[number] = first.get(text[slice(*span)], number)
            number = origin[number]
        for passed in seen:
            origin[passed] = number
        if span[1] - span[0] < MIN_LITERAL:
            continue
        if not quoted and span[1] == counted[1] and span[0] >= counted[0]:
            letters = letters - Counter(text[counted[0]:span[0]])
        else:
            letters = Counter(text[slice(*span)])
        counted = span
        called = not quoted and text[span[1]:span[1] + 1] == "("  # a function's name is no literal
        told = any(c.isdigit() for c in letters) or weight >= STRONG and not called and (quoted or mixed(letters))
        if told and weight * randomness(letters) >= MIN_SCORE:
            found.append(span)
    return found


def joined_spans(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The stretches that spans, sorted by start, cover together."""
    stretches: list[tuple[int, int]] = []
    for start, end, _ in spans:
        if stretches and start <= stretches[-1][1]:
            stretches[-1] = stretches[-1][0], max(end, stretches[-1][1])
        else:
            stretches.append((start, end))
    return stretches


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, end exclusive, by start and then by kind as listed in ``KINDS``.

    Patterns match leftmost and without overlap within their kind; matches that are too short are
    dropped.  A named literal is listed unless the patterns cover all of it.
    """
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        known = joined_spans(sorted(spans))
        for start, end in dict.fromkeys(named_literals(text)):
            at = bisect_right(known, start, key=lambda stretch: stretch[0]) - 1
            if at < 0 or known[at][1] < end:
                spans.append((start, end, "named"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str:
    """The text with each stretch covered by spans replaced by one mark."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPANS = "array<struct<start:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, the secrets in each whole text, and ``redacted``, the text without them.

    A null text has no spans and stays null; an empty one stays empty.  Every row comes back once,
    with all its columns (a column already named ``spans`` or ``redacted`` is replaced).
    """
    rows = docs.drop("spans", "redacted")
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            spans = [secret_spans(t) if t else [] for t in texts]
            clean = [redact(t, s) if s else t for t, s in zip(texts, spans)]
            found = pa.array([[dict(zip(("start", "end", "kind"), s)) for s in x] for x in spans], pa.list_(span))
            yield pa.RecordBatch.from_arrays([*batch.columns, found, pa.array(clean, pa.string())], [*batch.schema.names, "spans", "redacted"])

    schema = rows.select("*", F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast("string").alias("redacted")).schema
    return rows.mapInArrow(scan, schema)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials, by kind, so that they can be removed before training."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.filter("spans", lambda s: s["kind"] != "named")
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
