"""Find secrets in texts by patterns and by compression novelty.

Three patterns find credential assignments, access keys and long hexadecimal
strings. Beyond them, strings of mixed letters and digits that stand shortly
after a sensitive word are judged by what they add to what is known: Zstandard
compresses each with a dictionary of common identifiers and the text around it,
and a string that stays about as long as it was is reported as ``novel``, at every
place where it stands in the text. Names and paths shrink, keys and passwords don't;
copies of the string itself are left out of the text around it.

Positions count characters (code points), ends exclusive. Spans of one pattern
never overlap; spans of different patterns may. A null text counts as empty and
has no spans; every row gives a row, repeated ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import punctuation

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import load

KINDS = ("assign", "access", "hex", "novel")
#: Words that a credential assignment starts with, and any that make a context sensitive.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CONTEXTS = (*NAMES, "passphrase", "pwd", "credential", "private key", "private_key", "access key",
            "access_key", "bearer", "authorization")
#: Names and values that often follow sensitive words without being secret.
IDENTIFIERS = ("config settings environment variable localhost username user_id client_id endpoint "
               "https://example.com/path/index.html application/json utf-8 true false null none "
               "default required optional string number integer boolean timestamp session request "
               "response header content_type version v1 v2 2023-01-01 2024-12-31 sha256 md5 base64 "
               "import return function class self this const static public file_path get_token "
               "set_password refresh_token access_token secret_name token_type expires_in").encode()

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile("|".join(CONTEXTS), re.IGNORECASE | re.ASCII)
#: A string without blanks and separators, and its beginnings that end in a digit or letter.
_STRING = r"""[^\s"'`<>|,;()]"""
_CANDIDATE, _TO_DIGIT, _TO_LETTER = (re.compile(p) for p in (f"{_STRING}+", f"{_STRING}*[0-9]", f"{_STRING}*[A-Za-z]"))
#: Fewest characters of a candidate, and from where on a quicker compression has to do.
SHORTEST, LONG = 10, 1 << 16
#: How far after a sensitive word a candidate may start, and how much text around it is known.
REACH, SURROUNDINGS = 40, 2000
#: Least share of a candidate's bytes that remain after compression.
NOVELTY = 0.9

Span = tuple[int, str, int]


def marginal_bytes(candidate: bytes, known: bytes) -> int:
    """Bytes that ``candidate`` adds to a compressed stream that has seen ``known``."""
    level = 19 if len(candidate) < LONG else 3
    primed = zstandard.ZstdCompressor(level=level, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        known, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return len(primed.compress(candidate)) - len(primed.compress(b""))


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings of mixed letters and digits that start shortly after a sensitive word.

    Each string is looked at once, however many sensitive words it holds: what is left of
    it after such a word has a digit if the last digit of the string comes later.
    """
    done, begin, end, mixed_until = 0, 0, 0, 0
    for context in _CONTEXT.finditer(text):
        # Strings before the last one looked at were no candidates, nor is any rest of them.
        start = max(context.end(), done, begin)
        while True:
            if start >= end:
                found = _CANDIDATE.search(text, start, context.end() + REACH + 1)
                if not found:
                    break
                start = begin = found.start()
                end = _CANDIDATE.match(text, start).end()
                lasts = [p.match(text, start, end) for p in (_TO_DIGIT, _TO_LETTER)]
                mixed_until = min(last.end() if last else 0 for last in lasts)
            if start > context.end() + REACH:
                break
            if start < mixed_until and end - start >= SHORTEST:
                yield start, end
                done = end
            start = end


def _novel(text: str, known: list[Span]) -> list[Span]:
    """Incompressible strings after sensitive words, apart from spans already known."""
    found, values, taken = [], set(), _taken(text, known)
    for a, b in _candidates(text):
        if any(taken[a:b]):
            continue
        value = text[a:b].encode("utf-8", "replace")
        core = text[a:b].strip(punctuation)
        if len(core) < SHORTEST:
            core = text[a:b]
        # Blanks of equal length keep copies at the edges from being left in part.
        far, blank = SURROUNDINGS + len(core), " " * len(core)
        around = (text[max(0, a - far):a].replace(core, blank)[-SURROUNDINGS:] + " "
                  + text[b:b + far].replace(core, blank)[:SURROUNDINGS])
        if core in values or marginal_bytes(
                value, IDENTIFIERS + around.encode("utf-8", "replace")) >= NOVELTY * len(value):
            found.append((a, "novel", b))
            values.add(core)
    return found + _copies(text, values, known + found) if values else found


def _taken(text: str, known: list[Span]) -> bytearray:
    """A flag for each character that a known span covers."""
    taken = bytearray(len(text))
    for start, _, end in known:
        taken[start:end] = b"\1" * (end - start)
    return taken


def _copies(text: str, values: set[str], known: list[Span]) -> list[Span]:
    """Further places of the given strings, apart from spans already known."""
    taken, found, at = _taken(text, known), [], 0
    by_start: dict[str, list[str]] = {}
    for value in sorted(values, key=lambda v: (-len(v), v)):
        by_start.setdefault(value[:SHORTEST], []).append(value)
    while at <= len(text) - SHORTEST:
        value = next((v for v in by_start.get(text[at:at + SHORTEST], ()) if text.startswith(v, at)), None)
        if value and not any(taken[at:at + len(value)]):
            found.append((at, "novel", at + len(value)))
        at += len(value) if value else 1
    return found


def scan(text: str) -> list[Span]:
    """All spans of a text, by start and then by kind."""
    found: list[Span] = [(*m.span()[:1], "hex", m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if any(name in lower for name in CONTEXTS):
        found += _novel(text, found)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def secret_spans(text: Column) -> Column:
    """An array of ``kind``, ``start`` and ``end`` for the secrets of each text."""
    def spans(texts: pa.Array) -> pa.Array:
        ends, kinds, starts, stops = [0], [], [], []
        for value in texts:
            for start, kind, stop in scan(value.as_py() or ""):
                kinds.append(kind)
                starts.append(start)
                stops.append(stop)
            ends.append(len(kinds))
        rows = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())],
            ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return F.arrow_udf(spans, "array<struct<kind:string,start:bigint,end:bigint>>").asNondeterministic()(text)


def mask(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by ``mark``; overlapping ones give one mark."""
    parts, done = [], 0
    for start, _, end in scan(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(text: Column) -> Column:
    """Each text with its secrets masked; a null stays null."""
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask(t) for t in (v.as_py() for v in texts)], pa.string())

    return F.arrow_udf(masked, "string").asNondeterministic()(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of the pattern spans, and all spans."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    base = _joined(F.filter(spans, lambda s: s["kind"] != "novel"))
    return (load(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
            .select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                    F.sha2(base, 256).alias("base_sha256"), _joined(spans).alias("spans"),
                    count("novel").alias("n_novel")))
