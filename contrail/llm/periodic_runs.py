"""Find stretches of text that repeat with a fixed period, and collapse them.

A run is a stretch of words in which words ``period`` apart are equal, at least
``REPEATS`` periods and ``SHORTEST`` words long, as long as it can be and under its
smallest period. Each of its words occurs at least ``REPEATS`` times in it. So the
text is split at every word that occurs less often in it, the parts are split in turn
at words that occur less often in their part, and so on until nothing changes. Little
of an ordinary text is left. Each remaining part is then searched lag by lag: a run
holds two neighbouring equal blocks that begin at multiples of its period, which takes
n / period comparisons for each lag. Both steps take n log n time for n words.

Words are what lies between white space (space, tab, line feed, vertical tab, form
feed, carriage return) and are compared as they are. A null or empty text has no word
and no run. Every row is handled by itself, so repeated rows get equal results and an
empty table an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import text_arrays as ta

REPEATS, SHORTEST = 3, 24
#: Words checked at once at either end of a part; doubled while none splits it.
_STEP = 64

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def frequent_parts(codes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words that each occur ``REPEATS`` times or more within their stretch.

    The search for a word to split at goes inwards from both ends, so its cost is in
    proportion to the smaller side, however often parts are split.
    """
    size = len(codes)
    # A word is frequent in a part if one of the groups of REPEATS successive equal
    # words that it belongs to lies in the part.
    first = np.full((REPEATS, size), -1)
    last = np.full((REPEATS, size), size)
    order = np.argsort(codes, kind="stable")
    groups = max(0, size - REPEATS + 1)
    begins, ends = order[:groups], order[size - groups:]
    equal = codes[begins] == codes[ends]
    for k in range(REPEATS):
        members = order[k:k + groups][equal]
        first[k, members], last[k, members] = begins[equal], ends[equal]

    def rare(part: tuple[int, int], a: int, b: int) -> np.ndarray:
        inside = (first[:, a:b] >= part[0]) & (last[:, a:b] < part[1])
        return a + np.flatnonzero(~inside.any(axis=0))

    found, open_parts = [], [(0, size, size)]
    while open_parts:
        begin, end, step = open_parts.pop()
        left, right = begin, end
        while end - begin >= SHORTEST:
            if left >= right:
                found.append((begin, end))
                break
            a, b = min(left + step, right), max(right - step, left)
            cuts = rare((begin, end), left, a)
            if not len(cuts):
                cuts = rare((begin, end), max(a, b), right)
            if len(cuts):
                edges = [begin, *(cuts + 1).tolist()], [*cuts.tolist(), end]
                open_parts += [(x, y, _STEP) for x, y in zip(*edges, strict=True) if y - x >= SHORTEST]
                break
            left, right, step = a, max(a, b), step * 2
    return sorted(found)


def runs_at_lags(codes: np.ndarray) -> np.ndarray:
    """All runs among ``codes``, as rows of start, length and period in order."""
    size = len(codes)
    # ranks[k] numbers the distinct blocks of 2^k words; blocks of twice the size are
    # numbered from pairs of these, for as long as any block occurs twice.
    ranks = []
    level = np.unique(codes, return_inverse=True)[1]
    while len(level) and level.max() + 1 < len(level):
        ranks.append(level)
        width = 1 << (len(ranks) - 1)
        if 2 * width > size:
            break
        level = np.unique(level[:-width] * np.int64(size) + level[width:], return_inverse=True)[1]

    at, lag = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, rank in enumerate(ranks):
        lags = np.arange(1 << k, min(2 << k, size // REPEATS + 1))
        blocks = size // lags - 1
        each = np.repeat(lags, blocks)
        begin = (np.arange(len(each)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * each
        tail = begin + each - (1 << k)
        same = (rank[begin] == rank[begin + each]) & (rank[tail] == rank[tail + each])
        new = same.copy()
        new[1:] &= ~same[:-1] | (each[1:] != each[:-1])
        at.append(begin[new])
        lag.append(each[new])
    at, lag = np.concatenate(at), np.concatenate(lag)

    start, end = at.copy(), at + lag
    for k in reversed(range(len(ranks))):
        width, rank = 1 << k, ranks[k]
        more = np.flatnonzero(end + width <= size)
        end[more[rank[end[more]] == rank[end[more] - lag[more]]]] += width
        more = np.flatnonzero(start >= width)
        start[more[rank[start[more] - width] == rank[start[more] - width + lag[more]]]] -= width
    long = end - start >= np.maximum(SHORTEST, REPEATS * lag)
    start, end, lag = start[long], end[long], lag[long]
    # A stretch found at several lags has the least of them as its period; lags ascend.
    _, kept = np.unique(start * np.int64(size + 1) + end, return_index=True)
    rows = np.stack((start[kept], end[kept] - start[kept], lag[kept]), axis=1)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def runs_of(words: list[bytes]) -> np.ndarray:
    """All runs among ``words``, as rows of start, length and period in order."""
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    found = [runs_at_lags(codes[a:b]) + [a, 0, 0] for a, b in frequent_parts(codes)]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def find_runs(text: Column) -> Column:
    """The number of words, the runs, and the text with each run cut to one period.

    ``runs`` are structs of start (word number from 0), length and period in words, by
    start and then period. ``collapsed`` holds the words that are left, joined by one
    space: a word goes if any run contains it after that run's first period.
    """
    def search(texts: pa.Array) -> pa.Array:
        data, offsets = ta.raw(texts)
        rows = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            words = data[a:b].tobytes().split()
            runs = runs_of(words)
            if len(runs):
                keep = np.ones(len(words), bool)
                for start, length, period in runs.tolist():
                    keep[start + period:start + length] = False
                left = [words[i] for i in np.flatnonzero(keep)]
            else:
                left = words
            rows.append((len(words), runs, b" ".join(left)))
        counts, runs, left = zip(*rows, strict=True) if rows else ((), (), ())
        table = np.concatenate([np.zeros((0, 3), np.int64), *runs])
        ends = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(3)], fields=list(_RUN))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), spans),
             pa.array(left, pa.binary()).cast(pa.string(), safe=False)], fields=list(_FOUND))

    kind = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
    return F.arrow_udf(lambda texts: ta.over_slices(texts, search), kind).asNondeterministic()(text)


def run_report(docs: DataFrame) -> DataFrame:
    """A row per document: how many runs it has, the most repeated one, and digests.

    The most repeated run has the greatest length by period; of equal ones the first
    by start, then period. It is null in all its columns if there is no run.
    ``runs_sha256`` covers a line ``start,length,period`` per run, ``collapsed_sha256``
    the text that is left.
    """
    def more_repeated(best: Column, run: Column) -> Column:
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    found = docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.reduce("runs", none, more_repeated))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
