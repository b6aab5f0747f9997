import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from contrail.llm.periodic_runs import find_runs, frequent_parts, run_report, runs_of


def runs_by_definition(words):
    """Every stretch of at least 24 words and three periods, under its least period."""
    least = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(24, 3 * period):
                least.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in least.items())


def some_words(rng):
    size, kinds = rng.choice([0, 1, 23, 24, 25, 40, 90, 150]), rng.choice([1, 2, 3, 5, 20])
    words = [b"w%d" % rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randrange(4) if size else 0):
        begin = rng.randrange(size)
        period = rng.randint(1, (size - begin) // 2 + 1)
        for i in range(begin, rng.randrange(begin, size)):
            words[i] = words[begin + (i - begin) % period]
    return words


def test_runs_equal_their_definition():
    rng, found = random.Random(5), 0
    for _ in range(1500):
        words = some_words(rng)
        runs = runs_of(words)
        assert sorted(map(tuple, runs.tolist())) == runs_by_definition(words)
        found += len(runs)
    assert found > 100


def test_parts_hold_only_frequent_words():
    rng = np.random.default_rng(3)
    for kinds in (3, 30, 90):
        codes = rng.integers(0, kinds, 600)
        parts = frequent_parts(codes)
        for a, b in parts:
            assert np.unique(codes[a:b], return_counts=True)[1].min() >= 3
        # No part was lost: one found by splitting at all rare words over and over is there too.
        open_parts, expected = [(0, len(codes))], []
        while open_parts:
            a, b = open_parts.pop()
            rare = [i for i in range(a, b) if (codes[a:b] == codes[i]).sum() < 3]
            if rare:
                open_parts += [(x, y) for x, y in zip([a, *(i + 1 for i in rare)], [*rare, b], strict=True) if y - x >= 24]
            else:
                expected.append((a, b))
        assert parts == sorted(expected)


def test_very_long_text_of_one_word():
    assert runs_of([b"a"] * 300_000).tolist() == [[0, 300_000, 1]]


def test_report_on_odd_rows(spark):
    repeated = "x " + "a b\tc\n" * 10 + "y"
    rows = [(1, repeated, 9), (1, repeated, 9), (2, None, 9), (3, "", 9), (4, "  \x1f ", 9), (None, "é " * 24, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_runs int")
    got = {row.doc_id: row for row in run_report(docs).collect()}
    assert run_report(docs).count() == len(rows)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    first = got[1]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 30, 3, 10_000)
    assert first.runs_sha256 == digest("1,30,3\n")
    assert first.collapsed_sha256 == digest("x a b c y")
    for doc_id, words in ((2, 0), (3, 0), (4, 1)):
        row = got[doc_id]
        assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli, row.n_words) == (0, *[None] * 4, words)
        assert row.runs_sha256 == digest("")
    assert got[4].collapsed_sha256 == digest(" \x1f")
    assert got[None].length == 24 and got[None].collapsed_sha256 == digest("é")
    assert run_report(docs.limit(0)).count() == 0


def test_most_repeated_run_is_exact(spark):
    words = ["p"] * 24 + ["z"] + "q r ".split() * 24 + ["y"] + ["s"] * 24
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    row = run_report(docs).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 24, 1, 24_000)
    runs = docs.select(F.size(find_runs(F.col("text"))["runs"]).alias("n")).first().n
    assert runs == 3
