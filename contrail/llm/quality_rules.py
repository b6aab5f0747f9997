"""Quality rules learned as a decision list.

``text_stats`` measures each text. ``learn_rules`` builds an ordered list of
threshold rules from labelled statistics by sequential covering: a rule grows
one threshold at a time while it separates the labels better, is then pruned on
rows that it was not grown on, and the rows that it covers are set aside before
the next rule. ``verdict`` turns the list into one Spark conditional
expression, so the rules applied can be read and reviewed.

Nulls and edge cases: a null text has no words; a text with fewer than
``MIN_WORDS`` words, or more than half of whose words are repeated, always
fails. Labels that are null, repeated or of unknown documents are harmless:
null ones are left out. Without labels of both kinds the list is empty and only
the fixed rules decide. Other columns pass through untouched.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import text_arrays as ta
from contrail.llm.tables import free_name, load

MIN_WORDS = 50
#: At most this many labelled rows are fetched to learn from. They are chosen
#: by a hash of the document id.
LEARNING_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
          "n_digits", "n_marks", "n_lines", "n_distinct_words")
_STATS_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
_FLAGS = {}
for _name, _characters in (("symbols", b"#*$%&|<>"), ("upper", bytes(range(65, 91))),
                           ("digits", b"0123456789"), ("marks", b"!?~^_=+{}[]\\@")):
    _FLAGS[_name] = np.zeros(256, bool)
    _FLAGS[_name][list(_characters)] = True

#: What rules may test: shares that do not grow with the length of a text.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
}


class Test(NamedTuple):
    """``measure`` is at least (``above``) or at most ``limit``."""

    measure: str
    above: bool
    limit: float


class Rule(NamedTuple):
    """Texts that pass all ``tests`` are kept or not."""

    tests: tuple[Test, ...]
    keep: bool


def _repeats(words: ta.Words, texts: int) -> np.ndarray:
    """Words per text that lie in a three-word window found twice or more in it."""
    at, code = words.ngrams(3)
    code = ta.mix(code ^ ta.mix(words.text[at].astype(np.uint64)))
    _, group, size = np.unique(code, return_inverse=True, return_counts=True)
    hit = at[size[group] > 1]
    covered = np.zeros(len(words.hash), bool)
    for k in range(3):
        covered[hit + k] = True
    return np.bincount(words.text[covered], minlength=texts)


def _duplicate_lines(texts: ta.Texts, words: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier one, per text."""
    data, offsets = texts
    count = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(offsets[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.minimum(np.append(start[1:], len(data)),
                     breaks[np.minimum(np.searchsorted(breaks, start), len(breaks) - 1)]
                     if len(breaks) else len(data))
    end = np.where(end < start, len(data), end)
    text = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(end, offsets[text + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    code = ta.word_hashes(data, start, end) ^ ta.mix(text.astype(np.uint64))
    again = np.ones(len(code), bool)
    again[np.unique(code, return_index=True)[1]] = False
    return np.bincount(text, minlength=count), np.bincount(text[again], minlength=count)


def measure(texts: pa.Array) -> pa.Array:
    """The counts named in ``COUNTS`` for each text."""
    found = ta.raw(texts)
    words = ta.words(found)
    n = len(texts)
    n_lines, n_dup = _duplicate_lines(found, words)
    own = np.unique(words.hash ^ ta.mix(words.text.astype(np.uint64)), return_index=True)[1]
    columns = (
        np.diff(words.first), found.count(~ta.SPACE[found.data] & (found.data & 0xC0 != 0x80)),
        found.count(_FLAGS["symbols"][found.data]), n_dup, _repeats(words, n),
        found.count(_FLAGS["upper"][found.data]), found.count(_FLAGS["digits"][found.data]),
        found.count(_FLAGS["marks"][found.data]), n_lines,
        np.bincount(words.text[own], minlength=n))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def text_stats(text: Column) -> Column:
    """A struct of the counts in ``COUNTS`` over the whole of each text."""
    def stats(texts: pa.Array) -> pa.Array:
        return ta.over_slices(texts, measure)

    return F.arrow_udf(stats, _STATS_TYPE).asNondeterministic()(text)


def _share(counts: Column, name: str) -> Column:
    over, under = MEASURES[name]
    return counts[over] / F.greatest(counts[under], F.lit(1))


def _gain(hits: np.ndarray, all_: np.ndarray, before: float) -> np.ndarray:
    """FOIL's information gain of covering ``hits`` wanted rows among ``all_``."""
    share = hits / np.maximum(all_, 1)
    return hits * (np.log2(np.maximum(share, 1e-12)) - np.log2(max(before, 1e-12)))


def _covers(tests: tuple[Test, ...], x: dict[str, np.ndarray], rows: int) -> np.ndarray:
    inside = np.ones(rows, bool)
    for t in tests:
        inside &= x[t.measure] >= t.limit if t.above else x[t.measure] <= t.limit
    return inside


def _grow(x: dict[str, np.ndarray], wanted: np.ndarray, most: int = 4) -> tuple[Test, ...]:
    """Add the test of greatest gain until only wanted rows are covered."""
    tests: tuple[Test, ...] = ()
    inside = np.ones(len(wanted), bool)
    while len(tests) < most and not wanted[inside].all():
        before, best = wanted[inside].mean(), (1e-9, None)
        for name in x:
            values = x[name][inside]
            order = np.argsort(values, kind="stable")
            values, good = values[order], wanted[inside][order]
            ends = np.flatnonzero(np.append(values[1:] != values[:-1], True)) + 1
            hits = np.cumsum(good)[ends - 1]
            for above, h, n in ((False, hits, ends),
                                (True, good.sum() - np.append(0, hits[:-1]),
                                 len(values) - np.append(0, ends[:-1]))):
                gain = _gain(h, n, before)
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    near = k - 1 if above else k + 1
                    edge = values[ends[k] - 1]
                    if 0 <= near < len(ends):
                        edge = (edge + values[ends[near] - 1]) / 2
                    best = (gain[k], Test(name, above, float(edge)))
        if best[1] is None:
            break
        tests += (best[1],)
        inside = _covers(tests, x, len(wanted))
    return tests


def _prune(tests: tuple[Test, ...], x: dict[str, np.ndarray], wanted: np.ndarray) -> tuple[Test, ...]:
    """The leading tests that do best on other rows: (hits - misses) / covered."""
    def worth(k: int) -> float:
        inside = _covers(tests[:k], x, len(wanted))
        hits = wanted[inside].sum()
        return (2 * hits - inside.sum()) / max(inside.sum(), 1)

    return tests[:max(range(1, len(tests) + 1), key=lambda k: (worth(k), -k))]


def learn_rules(measures: dict[str, np.ndarray], good: np.ndarray, precision: float = 0.9,
                least: int = 5, most_rules: int = 20) -> list[Rule]:
    """An ordered rule list that finds the texts labelled bad.

    A rule is taken only if, on rows it was not grown on, at least
    ``precision`` of what it covers is bad, and it covers at least ``least``
    bad rows; the first rule that falls short ends the list.
    """
    rules: list[Rule] = []
    left = np.arange(len(good))
    while len(rules) < most_rules and (~good[left]).sum() >= 2 * least:
        held = left % 3 == 0
        parts = [({k: v[rows] for k, v in measures.items()}, ~good[rows])
                 for rows in (left[~held], left[held])]
        tests = _grow(*parts[0])
        if not tests or not parts[1][1].any():
            break
        tests = _prune(tests, *parts[1])
        inside = _covers(tests, parts[1][0], held.sum())
        hits = parts[1][1][inside].sum()
        if hits < max(1, least // 3) or hits < precision * inside.sum():
            break
        rules.append(Rule(tests, keep=False))
        left = left[~_covers(tests, {k: v[left] for k, v in measures.items()}, len(left))]
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS,
               **options: float) -> list[Rule]:
    """Learn rules from documents with a quality label (0 bad, 1 good)."""
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    counts = text_stats(F.col("text"))
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "quality", counts.alias("counts"))
             .select("doc_id", "quality", *(_share(F.col("counts"), m).alias(m) for m in MEASURES))
             .toPandas().sort_values("doc_id", kind="stable"))
    good = found["quality"].to_numpy() > 0
    return learn_rules({m: found[m].to_numpy(float) for m in MEASURES}, good, **options)


def base_failed(counts: Column) -> Column:
    """Too few words, or more than half of them in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | \
        (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def verdict(counts: Column, rules: list[Rule]) -> Column:
    """Whether a text is kept: the fixed rules, then the first learned rule that applies."""
    kept = F.when(base_failed(counts), False)
    for rule in rules:
        met = F.lit(True)
        for t in rule.tests:
            value = _share(counts, t.measure)
            met = met & (value >= t.limit if t.above else value <= t.limit)
        kept = kept.when(met, rule.keep)
    return kept.otherwise(True)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules learned from ``labels``, unchanged."""
    counts = free_name("counts", docs)
    return (docs.withColumn(counts, text_stats(F.col("text")))
            .where(verdict(F.col(counts), learn_from(docs, labels))).drop(counts))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the learned rules for every document."""
    docs = load(spark, folder, "documents")
    rules = learn_from(docs, load(spark, folder, "labels"))
    counts = F.col("counts")
    return (docs.select("doc_id", text_stats(F.col("text")).alias("counts"))
            .select("doc_id", *(counts[c].alias(c) for c in COUNTS[:5]),
                    base_failed(counts).alias("base_failed"), verdict(counts, rules).alias("kept")))
