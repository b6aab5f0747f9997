"""Pack tokenised documents into training sequences with little padding.

Each document's token ids, closed by an end token, are cut into full sequences
and a remainder. Remainders are packed by solving a cutting-stock problem over
the histogram of their lengths, rounded up to multiples of ``UNIT`` tokens. The
pieces of each length are ranked, and ranks are mapped to the planned sequences,
so the plan stays small however many documents there are.

A null text counts as empty: its only token is the end token. Repeated rows are
packed as often as they appear. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm import text_arrays as ta
from contrail.llm.cutting_stock import fill_bins
from contrail.llm.tables import load, stage

LENGTH, UNIT, END_ID = 4096, 16, 2
#: Pieces ranked together by one task; more are split into several groups.
RANKED = 200_000
#: Words whose ids a task remembers, at about 30 bytes each.
REMEMBERED = 3_000_000


class WordTokenizer:
    """Token ids of texts, each distinct word tokenised once.

    It suits tokenizers that drop white space and never join what it separates.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int32, len(found))
        new = np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum()))
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used:self.used + len(new)] = new
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(new)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin and end."""
        data = ta.raw(texts)
        words = ta.words(data)
        hashes, first, group = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes
        if new.any():
            flat = data.data.tobytes()
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)
            self._learn(hashes[new], [flat[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        count = self.count[at][group] if len(group) else np.zeros(0, np.int64)
        ends = np.concatenate(([0], np.cumsum(count, dtype=np.int64)))
        if not ends[-1]:
            return np.zeros(0, np.uint32), ends[words.first]
        place = np.repeat(self.start[at][group] - ends[:-1], count) + np.arange(ends[-1])
        return self.ids[place], ends[words.first]


_TOKENIZERS: dict[int, WordTokenizer] = {}


def shared_tokenizer(definition: Broadcast) -> WordTokenizer:
    """This process's tokenizer; tasks that follow one another share its memory."""
    key = hash(definition.value)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition.value)
    return _TOKENIZERS[key]


def token_pieces(text: Column, definition: Broadcast, with_ids: bool) -> Column:
    """Each text's pieces: start, length, checksum of the ids, and the ids if asked for."""
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.list_(pa.int32()))] if with_ids else []

    def cut(texts: pa.Array) -> pa.Array:
        ids, ends = shared_tokenizer(definition).encode(texts)
        rows = []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
            pieces = []
            for start in range(0, len(own), LENGTH):
                part = own[start:start + LENGTH]
                pieces.append({"start": start, "length": len(part), "ids_crc32": zlib.crc32(part.tobytes())})
                if with_ids:
                    pieces[-1]["ids"] = part
            rows.append(pieces)
        return pa.array(rows, pa.list_(pa.struct(fields)))

    kind = "array<struct<start:bigint,length:bigint,ids_crc32:bigint" + ",ids:array<int>" * with_ids + ">>"

    def cut_all(texts: pa.Array) -> pa.Array:
        return ta.over_slices(texts, cut)

    return F.arrow_udf(cut_all, kind).asNondeterministic()(text)


def _sequence_of(plan: list[tuple[np.ndarray, int]], units: np.ndarray) -> Column:
    """The planned sequence of the piece of a size (``units``) that has a given ``rank``."""
    key, first, each = [], [], []
    taken, sequence = np.zeros(len(units), np.int64), 0
    for pattern, times in plan:
        for k in np.flatnonzero(pattern):
            key.append((int(units[k]) << 48) + int(taken[k]))
            first.append(sequence)
            each.append(int(pattern[k]))
            taken[k] += pattern[k] * times
        sequence += times
    order = np.argsort(np.array(key, np.int64))
    key, first, each = (np.array(x, np.int64)[order] for x in (key, first, each))

    def look_up(size: pa.Array, rank: pa.Array) -> pa.Array:
        wanted = (size.to_numpy(zero_copy_only=False).astype(np.int64) << 48) + rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(key, wanted, "right") - 1
        return pa.array(first[at] + (wanted - key[at]) // each[at], pa.int64())

    return F.arrow_udf(look_up, "bigint")(F.col("units"), F.col("rank"))


def pack(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """A row per piece: its place in its document and in its sequence.

    ``sequence_id`` and ``offset`` say where the piece goes; ``ids`` holds its
    tokens if ``with_ids``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    pieces = (docs.select("doc_id", token_pieces(F.col("text"), definition, with_ids).alias("pieces"))
              .select("doc_id", F.expr("aggregate(pieces, 0L, (n, p) -> n + p.length)").alias("doc_tokens"),
                      F.explode("pieces").alias("piece"))
              .select("doc_id", "piece.*", "doc_tokens"))
    pieces = stage(pieces.withColumn("units", F.ceil(F.col("length") / UNIT).cast("int")), "pieces")

    groups = pieces.count() // RANKED + 1
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("group")
    counts = stage(pieces.groupBy("units", group).agg(F.count("*").alias("pieces")), "counts")
    histogram = counts.groupBy("units").agg(F.sum("pieces").alias("pieces")).orderBy("units").toPandas()
    units = histogram["units"].to_numpy(np.int64)
    plan = fill_bins(units, histogram["pieces"].to_numpy(np.int64), LENGTH // UNIT)

    before = F.sum("pieces").over(Window.partitionBy("units").orderBy("group")) - F.col("pieces")
    before = counts.select("units", "group", before.alias("before"))
    order = Window.partitionBy("units", "group").orderBy("doc_id", "start", "ids_crc32")
    ranked = (pieces.withColumn("group", group).withColumn("place", F.row_number().over(order))
              .join(before, ["units", "group"])
              .withColumn("rank", F.col("before") + F.col("place") - 1)
              .withColumn("sequence_id", _sequence_of(plan, units)))
    along = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    offset = F.sum("length").over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return ranked.withColumn("offset", offset).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes, with checksums in place of the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(load(spark, folder, "documents"), tokenizer, with_ids=False)
