"""Near-duplicate documents by weighted MinHash of their word shingles.

A text is a bag of five-word shingles, repeats counted; two texts are near
copies when the bags' overlap (sum of the lesser counts over sum of the greater
counts) is at least 0.8. BagMinHash signatures agree in each register with
exactly that probability. For each shingle, Poisson processes run over dyadic
ranges of its count (0-1, 1-2, 2-4, ...); points above the actual count are
thinned out, and a register keeps the earliest point that falls on it. Points
later than a text's registers need are never drawn, so a long text costs about
one draw a shingle.

Texts that share a band of registers are candidates. In each band bucket every
text is first compared with the bucket's best connected one. A text outside that
one's class is then compared with the texts of other classes: with all of them in
small buckets, and in crowded ones with those that share one of its rarest
shingles. Near copies have too much in common to differ in all of these, while
texts that are merely alike, such as loosely filled forms, mostly do. No link
within a bucket is lost, and no text has a limit on its partners.
Each candidate pair is verified on the full bags.
Groups are the connected components of verified pairs. Equal texts are joined
beforehand by their hash and take part as one.

Words are in lower case without punctuation. A text of fewer than five words is
one shingle. A null text counts as empty; texts without words match only equal
texts. Repeated rows and null ids are kept and get the class of their text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm import text_arrays as ta
from contrail.llm.components import components
from contrail.llm.tables import free_name, load, stage

WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 6 registers find a pair at the threshold with probability 0.9993.
BANDS, ROWS = 24, 6
#: Larger buckets are joined on rare shingles instead of all with all.
CROWD = 8


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each shingle occurrence."""
    words = ta.words(ta.plain(texts))
    at, code = words.ngrams(WORDS)
    text = words.text[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < WORDS))
    own = np.zeros(len(short), np.uint64)
    for k in range(WORDS - 1):
        more = count[short] > k
        own[more] = ta.mix(own[more] ^ words.hash[words.first[short[more]] + k], k)
    return np.concatenate((text, short)), np.concatenate((code, own))


def _bags(text: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts."""
    _, first, weight = np.unique(code ^ ta.mix(text.astype(np.uint64)), return_index=True,
                                 return_counts=True)
    return text[first], code[first], weight


def signatures(text: np.ndarray, code: np.ndarray, texts: int, size: int) -> np.ndarray:
    """A row of ``size`` registers for each text; those of empty texts are infinite."""
    text, code, weight = _bags(text, code)
    total = np.bincount(text, weight, minlength=texts)
    least = np.full((texts, size), np.inf)
    horizon = size * (math.log(size) + 3) / np.maximum(total, 1)
    parts = []
    low, high = 0, 1
    while (inside := weight > low).any():
        parts.append([text[inside], ta.mix(code[inside], high), weight[inside],
                      np.full(inside.sum(), low), np.full(inside.sum(), high - low)])
        low, high = high, 2 * high
    if not parts:
        return least
    text, code, weight, low, width = map(np.concatenate, zip(*parts, strict=True))
    todo = np.ones(texts, bool)
    while True:
        rows = np.flatnonzero(todo[text])
        time, k = np.zeros(len(rows)), 0
        while len(rows):
            time -= np.log(ta.uniform(code[rows], 3 * k)) / width[rows]
            near = time <= horizon[text[rows]]
            rows, time = rows[near], time[near]
            level = low[rows] + (ta.mix(code[rows], 3 * k + 1) % width[rows].astype(np.uint64)).astype(np.int64)
            real = level < weight[rows]
            register = (ta.mix(code[rows[real]], 3 * k + 2) % np.uint64(size)).astype(np.int64)
            np.minimum.at(least.reshape(-1), text[rows[real]] * size + register, time[real])
            k += 1
        todo = (total > 0) & np.isinf(least).any(axis=1)
        if not todo.any():
            return least
        horizon *= 2


def text_bands(texts: pa.Array) -> pa.Array:
    """Shingle count and band keys of each text; see ``band_keys``."""
    text, code = shingles(texts)
    found = signatures(text, code, len(texts), BANDS * ROWS)
    count = np.bincount(text, minlength=len(texts))
    bits = found.view(np.uint64).reshape(len(texts), BANDS, ROWS)
    key = np.zeros((len(texts), BANDS), np.uint64)
    for k in range(ROWS):
        key = ta.mix(key ^ bits[:, :, k], k + 1)
    key = ta.mix(key + np.arange(BANDS, dtype=np.uint64))[count > 0].view(np.int64)
    ends = np.concatenate(([0], np.cumsum((count > 0) * BANDS)))
    return pa.StructArray.from_arrays(
        [pa.array(count, pa.int64()),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key.reshape(-1)))],
        ["shingles", "bands"])


def band_keys(text: Column) -> Column:
    """Shingle count and one key per band; texts that share a key may be near copies."""
    def keys(texts: pa.Array) -> pa.Array:
        return ta.over_slices(texts, text_bands)

    return F.arrow_udf(keys, "struct<shingles:bigint,bands:array<bigint>>").asNondeterministic()(text)


def _numbered(texts: pa.Array) -> pa.Array:
    text, code = shingles(texts)
    code = code[np.lexsort((code, text))]
    text = np.sort(text)
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    repeat = np.arange(len(code)) - np.repeat(begins, np.diff(np.append(begins, len(code))))
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(ta.mix(code + repeat.astype(np.uint64)).view(np.int64)))


def numbered_shingles(text: Column) -> Column:
    """A hash of each shingle occurrence and its number among equal ones in the text.

    The bags of two texts overlap by as much as these hashes have in common.
    """
    def hashes(texts: pa.Array) -> pa.Array:
        return ta.over_slices(texts, _numbered)

    return F.arrow_udf(hashes, "array<bigint>").asNondeterministic()(text)


def overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of each pair of texts."""
    sides = [shingles(left), shingles(right)]
    text = np.concatenate([t for t, _ in sides])
    code = np.concatenate([c for _, c in sides]) ^ ta.mix(text.astype(np.uint64))
    _, first, group = np.unique(code, return_index=True, return_inverse=True)
    cut = len(sides[0][0])
    a = np.bincount(group[:cut], minlength=len(first))
    b = np.bincount(group[cut:], minlength=len(first))
    shared = np.bincount(text[first], np.minimum(a, b), minlength=len(left))
    return shared / np.maximum(np.bincount(text[first], np.maximum(a, b), minlength=len(left)), 1)


def similarity(left: Column, right: Column) -> Column:
    """``overlap`` of two text columns."""
    def measure(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [overlap(part, b.slice(row, len(part))) for row, part in ta.slices(a)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return F.arrow_udf(measure, "double").asNondeterministic()(left, right)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of text hashes whose texts are near copies."""
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", similarity(F.col("text_a"), F.col("text_b")).alias("similarity"))
            .where(F.col("similarity") >= SIMILARITY))


def _fits(one: str, other: str) -> Column:
    """Bags of too different sizes can't overlap enough."""
    return F.least(one, other) >= SIMILARITY * F.greatest(one, other)


def _across(rows: DataFrame, key: str, fits: Column) -> DataFrame:
    """Pairs of texts that share a ``key`` but no class, at least one of them ``apart``."""
    asking = rows.where("apart").select(key, *[F.col(c).alias(f"a_{c}") for c in rows.columns if c != key])
    once = ~F.col("apart") | (F.col("a_text_hash") < F.col("text_hash"))
    return (asking.join(rows, key).where((F.col("a_root") != F.col("root")) & once & fits)
            .select(F.col("a_text_hash").alias("a"), F.col("text_hash").alias("b")))


def _rare_shingles(crowd: DataFrame, texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text of ``crowd``, with their ``place`` from the rarest on.

    Near copies share one of them: with n shingles in common, the first of these
    has n - 1 more behind it in both texts.
    """
    found = stage(crowd.join(texts, "text_hash")
                  .select("text_hash", F.explode(numbered_shingles(F.col("text"))).alias("shingle")), "shingles")
    common = found.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    by_rarity = Window.partitionBy("text_hash").orderBy(F.col("texts").asc_nulls_first(), "shingle")
    return (found.join(common, "shingle", "left").withColumn("place", F.row_number().over(by_rarity))
            .where("texts > 1").drop("texts").join(crowd, "text_hash")
            .where(F.col("size") - F.col("place") >= SIMILARITY * F.col("size") - 1.001))


def _between_classes(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs still to be compared among texts of the same bucket.

    ``placed`` has the class (``root``) of each text in each bucket, and whether
    it is ``apart`` from that of the bucket's leader.
    """
    few = placed.where(F.col("texts") <= CROWD).drop("texts")
    crowded = placed.where(F.col("texts") > CROWD)
    mixed = crowded.where("apart").select("band").distinct()
    crowd = stage(crowded.join(mixed, "band", "left_semi").groupBy("text_hash", "size", "root")
                  .agg(F.max("apart").alias("apart")), "crowd")
    shared = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("a_size")) - 1.001
    in_reach = (F.col("size") - F.col("place") >= shared) & (F.col("a_size") - F.col("a_place") >= shared)
    return (_across(few, "band", _fits("a_size", "size"))
            .union(_across(stage(_rare_shingles(crowd, texts), "rare"), "shingle", in_reach)).distinct())


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``class_id`` and ``kept``.

    ``class_id`` is the least document id of the class, and ``kept`` marks the
    document that stands for it.
    """
    text = F.coalesce("text", F.lit(""))
    source = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    prints = stage(source.select("doc_id", "text_hash", band_keys(F.col("text")).alias("found"))
                   .select("doc_id", "text_hash", "found.*"), "prints")
    first = prints.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"),
                                            F.max("shingles").alias("size"))
    rows = (prints.select("text_hash", F.col("shingles").alias("size"), F.explode("bands").alias("band"))
            .distinct())
    shared = rows.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    buckets = stage(rows.join(shared, "band"), "buckets")
    degrees = buckets.groupBy("text_hash").agg(F.sum("texts").alias("degree"))
    leaders = (buckets.join(degrees, "text_hash").groupBy("band")
               .agg(F.max(F.struct("degree", "text_hash", "size")).alias("top"))
               .select("band", F.col("top.text_hash").alias("leader"), F.col("top.size").alias("leader_size")))

    wanted = first.join(degrees, "text_hash", "left_semi").select("text_hash", F.col("doc_id").alias("id"))
    texts = source.join(wanted, (source.text_hash == wanted.text_hash) & source.doc_id.eqNullSafe(wanted.id),
                        "left_semi")
    texts = stage(texts.dropDuplicates(["text_hash"]).select("text_hash", "text"), "texts")

    led = buckets.join(leaders, "band").where(F.col("text_hash") != F.col("leader"))
    pairs = led.where(_fits("size", "leader_size")).select("leader", "text_hash").toDF("a", "b").distinct()
    links = stage(_verified(pairs, texts), "links")
    roots = components(links.select("a", "b"), "first")

    root, main = F.coalesce("root", "text_hash"), F.coalesce("main", "leader")
    placed = stage(buckets.join(leaders, "band")
                   .join(roots.toDF("text_hash", "root"), "text_hash", "left")
                   .join(roots.toDF("leader", "main"), "leader", "left")
                   .select("band", "texts", "text_hash", "size", root.alias("root"), (root != main).alias("apart")),
                   "placed")
    more = _verified(_between_classes(placed, texts), texts)
    roots = components(links.select("a", "b").union(more.select("a", "b")), "all")

    placed = (first.join(roots.withColumnRenamed("node", "text_hash"), "text_hash", "left")
              .select("text_hash", "doc_id", F.coalesce("root", "text_hash").alias("root")))
    heads = placed.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("head"))
    classes = placed.join(heads, "root").select("text_hash", "head")
    return (prints.select("doc_id", "text_hash").join(classes, "text_hash")
            .select("doc_id", "text_hash", F.col("head.doc_id").alias("class_id"),
                    (F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
                     & (F.col("text_hash") == F.col("head.text_hash"))).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, all columns unchanged; repeated rows go too."""
    own = free_name("own_hash", docs)
    kept = duplicate_classes(docs).where("kept").select("doc_id", "text_hash").distinct()
    rows = docs.withColumn(own, F.xxhash64(F.coalesce("text", F.lit(""))))
    return (rows.join(kept, rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows[own] == kept["text_hash"]),
                      "left_semi").dropDuplicates(["doc_id", own]).drop(own))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(load(spark, folder, "documents")).select("doc_id", "class_id", "kept")
