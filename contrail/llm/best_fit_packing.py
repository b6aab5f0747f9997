"""Pack documents into training sequences online, with a fixed number of open ones.

A document's token ids, closed by an end token, stay together; only those that don't
fit a sequence are cut, into full pieces and a remainder. Pieces come in random order,
``AHEAD`` of them at a time with the longest first, and are placed one by one: each goes to the open sequence with the least room that
it fits in. If it fits none, a new sequence is opened, and with ``OPEN`` of them open
the fullest is closed first. Open sequences are kept by their free space, with a bit
for each amount that occurs, so the best one is found by a shift.

Each task packs its own share of the pieces, with a memory need that doesn't depend on
how many there are, and knows a piece's place as soon as it sees it. Only a description
of each piece is shuffled, unless the ids themselves are asked for.

A null text counts as empty: its only token is the end token. Repeated rows are packed
as often as they appear. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import text_arrays as ta
from contrail.llm.packing import shared_tokenizer
from contrail.llm.tables import load

LENGTH, END_ID, OPEN, AHEAD = 2048, 0, 4000, 2000


class OpenSequences:
    """Up to ``most`` sequences of ``length`` tokens that still take pieces."""

    def __init__(self, length: int = LENGTH, most: int = OPEN) -> None:
        self.length, self.most = length, most
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]
        self.rooms = 0  # Bit r is set while a sequence with room for r tokens is open.
        self.open = self.begun = 0

    def _take(self, room: int) -> int:
        """Remove a sequence with exactly this ``room``."""
        number = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece of ``size`` tokens goes to, and its offset there."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.length, self.begun
            self.begun += 1
        left = room - size
        if left:
            if self.open == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room[left].append(number)
            self.rooms |= 1 << left
            self.open += 1
        return number, self.length - room


def document_pieces(text: Column, definition: Broadcast, length: int, end_id: int, with_ids: bool) -> Column:
    """Each text's pieces: number, start, length, checksum of the ids, and the ids if asked for."""
    fields = [pa.field("piece", pa.int32()), *(pa.field(name, pa.int64()) for name in ("start", "length", "ids_crc32"))]
    fields += [pa.field("ids", pa.list_(pa.int32()))] * with_ids

    def cut(texts: pa.Array) -> pa.Array:
        ids, ends = shared_tokenizer(definition).encode(texts)
        ids = np.insert(ids, ends[1:], end_id).astype("<u4")
        ends = ends + np.arange(len(ends))
        count = -(-np.diff(ends) // length)
        first = np.concatenate(([0], np.cumsum(count)))
        piece = np.arange(first[-1]) - np.repeat(first[:-1], count)
        begin = np.repeat(ends[:-1], count) + piece * length
        end = np.minimum(begin + length, np.repeat(ends[1:], count))
        data = memoryview(ids.tobytes())
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        columns = [pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(end - begin), pa.array(sums, pa.int64())]
        if with_ids:
            edges = pa.array(np.append(begin, len(ids)), pa.int32())
            columns.append(pa.ListArray.from_arrays(edges, pa.array(ids.view("<i4"))))
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(columns, fields=fields))

    kind = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint" + ",ids:array<int>" * with_ids + ">>"
    return F.arrow_udf(lambda texts: ta.over_slices(texts, cut), kind).asNondeterministic()(text)


def pack_online(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID,
                with_ids: bool = True) -> DataFrame:
    """A row per piece: its place in its document, and ``offset`` and ``sequence_id`` for where it goes.

    ``ids`` holds its tokens if ``with_ids``. Sequence numbers are unique, not successive.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    pieces = document_pieces(F.col("text"), definition, length, end_id, with_ids)
    # A random number that a repeated task draws again: it spreads even copies of one
    # document over all tasks, and orders the pieces of each.
    pieces = (docs.select("doc_id", F.explode(pieces).alias("piece")).select("doc_id", "piece.*")
              .withColumn("draw", F.xxhash64(F.monotonically_increasing_id())))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task = OpenSequences(length), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = batch.column("length").to_numpy()
            places = np.zeros((len(sizes), 2), np.int64)
            for row in range(0, len(sizes), AHEAD):
                order = row + np.argsort(-sizes[row:row + AHEAD], kind="stable")
                places[order] = [sequences.place(size) for size in sizes[order].tolist()]
            places[:, 0] += task
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(places[:, 0]), pa.array(places[:, 1])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.drop("draw").schema)
    return (pieces.repartition("draw").sortWithinPartitions("draw")
            .mapInArrow(place, f"{columns}, sequence_id bigint, offset bigint"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes, with checksums in place of the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_online(load(spark, folder, "documents"), tokenizer, with_ids=False)
