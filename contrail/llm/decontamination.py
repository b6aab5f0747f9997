"""Find benchmark items that leaked into documents, small edits included.

An item has leaked into a text if some passage of it is within an edit distance
of a fifth of the item's words. Words are compared in lower case and without
punctuation.

Candidates come from locality-sensitive hashing. A random walk over a passage
(the CGK embedding) repeats or advances words by random bits of their hashes, so
that a few edits change only a few places of the walk. Sampling some places
gives a bucket key; with enough independent walks a leaked item shares a bucket
with its passage. Walks start where a text holds three words in a row that some
item of the same size has, and only if enough such runs follow: within the
allowed edits that many always remain, so nothing is lost by it. Every candidate
is verified by its exact edit distance.

Items are compared over the length of their size class, which is at most a fifth
shorter than the item, and verified in full. Items of fewer than ``MIN_WORDS``
words also resemble clean text, so only exact copies of them are leaks, marked as
``short``. Equal items are searched once and reported under each of their ids. Null
and empty texts and items match nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import text_arrays as ta
from contrail.llm.tables import free_name, load

MIN_WORDS = 8
#: Items of fewer words are common phrases: they are reported, but condemn no document.
LEAST_TELLING = 4
EDITS = 0.2
#: Independent walks, and sampled places of each. Leaks with all the edits
#: allowed are then found with a probability over 0.95.
WALKS, PLACES = 32, 5
#: Items held by each task at once. A larger benchmark is searched in blocks of
#: this many, with one scan of the documents for each block.
BLOCK_ITEMS = 50_000

_SIZES = [MIN_WORDS]
while len(_SIZES) < 32:
    _SIZES.append(max(_SIZES[-1] + 1, int(_SIZES[-1] * 1.2)))
SIZES = np.array(_SIZES)
_RUN_BITS = 22
_LEAKS = "array<struct<item_id:bigint,edits:bigint,word:bigint,short:boolean,telling:boolean>>"
_END = np.uint64(0x5851F42D4C957F2D)


class Items(NamedTuple):
    """Benchmark items: their words one after another, and their buckets.

    ``equal`` has the ids of all items with the same words as one that is searched;
    ``short`` has, by number of words, the ascending codes of short items and their places.
    """

    ids: np.ndarray
    first: np.ndarray
    words: np.ndarray
    size_class: np.ndarray
    runs: np.ndarray
    buckets: np.ndarray
    owner: np.ndarray
    equal: dict[int, list[int]]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def walk_keys(words: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Bucket keys, a row for each walk, of the passages ``words[start:end]``."""
    steps = 3 * size
    rng = np.random.default_rng(size)
    sampled = np.zeros((steps, WALKS), bool)
    for walk in range(WALKS):
        sampled[rng.choice(steps, PLACES, replace=False), walk] = True
    at = np.broadcast_to(start, (WALKS, len(start))).copy()
    key = np.broadcast_to(ta.mix(np.arange(WALKS, dtype=np.uint64), size)[:, None], at.shape).copy()
    salt = np.arange(WALKS, dtype=np.uint64)[:, None]
    words = np.append(words, _END)
    for step in range(int(np.flatnonzero(sampled.any(axis=1))[-1]) + 1):
        here = np.where(at < end, words[np.minimum(at, len(words) - 1)], _END)
        taken = sampled[step]
        if taken.any():
            key[taken] = ta.mix(key[taken] ^ here[taken], step)
        bits = (here ^ (here >> np.uint64(29))) * (2 * (salt + np.uint64(WALKS * step)) + np.uint64(0x9E3779B97F4A7C15))
        at += (bits >> np.uint64(63)).astype(np.int64)
    return key


def _slot(code: np.ndarray) -> np.ndarray:
    return (code >> np.uint64(64 - _RUN_BITS)).astype(np.int64)


def index_items(ids: np.ndarray, texts: pa.Array) -> Items:
    """Prepare items for ``find_leaks``."""
    found = ta.words(ta.plain(texts))
    length = np.diff(found.first)
    seen: dict[bytes, int] = {}
    equal: dict[int, list[int]] = {}
    for k in np.flatnonzero(length).tolist():
        own = seen.setdefault(found.hash[found.first[k]:found.first[k + 1]].tobytes(), k)
        equal.setdefault(own, []).append(int(ids[k]))
    searched = np.array(list(equal), np.int64)
    kept = searched[length[searched] >= MIN_WORDS]
    short = {}
    for size in np.unique(length[searched[length[searched] < MIN_WORDS]]).tolist():
        own = searched[length[searched] == size]
        at, code = found.ngrams(size)
        codes = code[np.searchsorted(at, found.first[own])]
        order = np.argsort(codes)
        short[size] = codes[order], own[order]
    size_class = np.searchsorted(SIZES, length, "right") - 1
    runs = np.zeros(1 << _RUN_BITS, np.uint32)
    at, code = found.ngrams(3)
    inside = np.isin(found.text[at], kept)
    np.bitwise_or.at(runs, _slot(code[inside]),
                     np.uint32(1) << size_class[found.text[at[inside]]].astype(np.uint32))
    buckets, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for c in np.unique(size_class[kept]):
        own = kept[size_class[kept] == c]
        start = found.first[own]
        keys = walk_keys(found.hash, start, start + SIZES[c], int(SIZES[c]))
        buckets.append(keys.reshape(-1))
        owner.append(np.tile(own, WALKS))
    buckets, owner = np.concatenate(buckets), np.concatenate(owner)
    order = np.argsort(buckets, kind="stable")
    return Items(ids, found.first, found.hash, size_class, runs, buckets[order], owner[order], equal, short)


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some passage of ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item, 1):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        new[0] = k
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def _candidates(found: ta.Words, items: Items) -> np.ndarray:
    """Rows of (text, item, word at which the passage starts), each pair's passages together."""
    at, code = found.ngrams(3)
    classes = items.runs[_slot(code)]
    hit = np.flatnonzero(classes)
    at, classes = at[hit], classes[hit]
    pairs = [np.zeros((0, 3), np.int64)]
    for c in np.unique(items.size_class[items.owner]):
        size = int(SIZES[c])
        longest = SIZES[c + 1] - 1 if c + 1 < len(SIZES) else size
        needed = max(1, size - 2 - 3 * int(EDITS * longest))
        start = at[(classes >> np.uint32(c)) & 1 == 1]
        end = np.minimum(start + size, found.first[found.text[start] + 1])
        runs = np.searchsorted(start, end - 2) - np.arange(len(start))
        start, end = start[runs >= needed], end[runs >= needed]
        if not len(start):
            continue
        keys = walk_keys(found.hash, start, end, size)
        low = np.searchsorted(items.buckets, keys.reshape(-1), "left")
        count = np.searchsorted(items.buckets, keys.reshape(-1), "right") - low
        place = np.repeat(np.tile(start, WALKS), count)
        item = items.owner[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        pairs.append(np.stack((found.text[place], item, place), axis=1))
    return np.unique(np.concatenate(pairs), axis=0)


def find_leaks(texts: pa.Array, items: Items) -> pa.Array:
    """For each text a list of leaked items, with the word near which each begins."""
    found = ta.words(ta.plain(texts))
    leaks: dict[tuple[int, int], tuple[int, int]] = {}
    before = (-1, -1, 0)
    for text, item, start in _candidates(found, items).tolist():
        words = items.words[items.first[item]:items.first[item + 1]]
        most = int(EDITS * len(words))
        if before[:2] == (text, item) and start <= before[2] + most:
            continue  # the words searched last time hold this passage too
        before = text, item, start
        low = max(found.first[text], start - 2 * most)
        near = found.hash[low:min(found.first[text + 1], start + len(words) + 3 * most)]
        same = np.array_equal(found.hash[start:start + len(words)], words)
        edits = 0 if same else edit_distance(words, near)
        if edits <= most and edits < leaks.get((text, item), (most + 1, 0))[0]:
            leaks[text, item] = edits, start - found.first[text]
    for size, (codes, owner) in items.short.items():
        at, code = found.ngrams(size)
        place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        for start, item in zip(at[codes[place] == code].tolist(), owner[place[codes[place] == code]].tolist(), strict=True):
            text = int(found.text[start])
            leaks.setdefault((text, item), (0, start - found.first[text]))
    rows: list[list[dict[str, int | bool]]] = [[] for _ in range(len(texts))]
    for (text, item), (edits, start) in leaks.items():
        size = int(items.first[item + 1] - items.first[item])
        rows[text] += [{"item_id": item_id, "edits": edits, "word": int(start), "short": size < MIN_WORDS,
                        "telling": size >= LEAST_TELLING} for item_id in sorted(items.equal[item])]
    return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64()), ("word", pa.int64()),
                                              ("short", pa.bool_()), ("telling", pa.bool_())])))


def _blocks(benchmark: DataFrame) -> list[Column]:
    """Filters that split the benchmark into blocks of about ``BLOCK_ITEMS``."""
    count = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    return [F.pmod(F.xxhash64("text"), F.lit(count)) == k for k in range(count)]


def _finder(items: Broadcast) -> Callable[[Column], Column]:
    def search(texts: pa.Array) -> pa.Array:
        return ta.over_slices(texts, lambda part: find_leaks(part, items.value))

    return F.arrow_udf(search, _LEAKS).asNondeterministic()


def leak_finders(benchmark: DataFrame) -> list[Callable[[Column], Column]]:
    """One function of a text column for each block of the benchmark.

    Each gives an array of leaks: ``item_id``, ``edits``, the ``word`` near which the
    passage begins, whether the item is ``short``, and whether it is long enough to be
    ``telling`` about the document.
    """
    context = benchmark.sparkSession.sparkContext
    usable = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull())
    finders = []
    for block in _blocks(usable):
        rows = usable.where(block).select(F.col("item_id").cast("bigint"), "text").toArrow()
        texts = pa.array(rows["text"].to_pylist(), pa.string())
        finders.append(_finder(context.broadcast(index_items(rows["item_id"].to_numpy(), texts))))
    return finders


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each item that leaked into a document."""
    found = None
    for finder in leak_finders(benchmark):
        part = (docs.select("doc_id", F.explode(finder(F.col("text"))).alias("leak"))
                .select("doc_id", "leak.*").drop("telling"))
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents into which no benchmark item of ``LEAST_TELLING`` words leaked, unchanged."""
    for finder in leak_finders(benchmark):
        found = free_name("leaks", docs)
        docs = docs.withColumn(found, finder(F.col("text"))).where(~F.exists(found, lambda leak: leak["telling"])).drop(found)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
