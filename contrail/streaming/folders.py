"""A table that a stream writes batch by batch, with its small files merged on the way.

Each micro-batch has a folder ``batch_id=<id>`` of its own. A merge writes the rows of
several folders to a new one. Before that it notes, under ``<path>_merges``, which folders
the new one replaces. The note counts from the moment Spark marks the new folder as
complete, so a single file switches readers from the old folders to the new one, and an
interrupted merge changes nothing. The stream goes on writing meanwhile.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.streaming.ledger import Ledger, batch_ids, position_ranges, read_batches, write_batch

MERGED = "merged-"


def _level(folder: str) -> int:
    """How many merges lie between a folder's rows and the batches that brought them."""
    return int(folder.removeprefix(MERGED).split("-")[0]) if folder.startswith(MERGED) else 0


@dataclass
class BatchFolders:
    """The folders under ``path``.

    ``combine`` may shrink rows that are merged, for instance to the latest one per key.
    ``fan_in`` folders of a level make one of the next, so each row is written again only
    a few times while the table grows. One process at a time may merge.
    """

    path: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 8
    file_bytes: int = 256 << 20
    #: Folders written through this object: the only ones it ever removes.
    made: set[str] = field(default_factory=set, repr=False)

    @property
    def merges(self) -> str:
        return f"{self.path.rstrip('/')}_merges"

    def write(self, rows: DataFrame, batch_id: int | str) -> None:
        """Write a micro-batch's rows, in place of an earlier attempt of the same batch."""
        self.made.add(str(batch_id))
        write_batch(rows, self.path, batch_id)

    def _folders(self, spark: SparkSession) -> tuple[set[str], set[str]]:
        """Complete folders: those that count, and those that merges have replaced."""
        complete, replaced = batch_ids(spark, self.path, finished=True), set()
        if any(_level(name) for name in complete):
            notes = read_batches(spark, self.merges).where(F.col("batch_id").isin(sorted(filter(_level, complete))))
            replaced = {row.replaced for row in notes.select("replaced").distinct().collect()}
        return complete - replaced, complete & replaced

    def _read(self, spark: SparkSession, names: list[str]) -> DataFrame:
        root = self.path.rstrip("/")
        return spark.read.option("basePath", root).parquet(*[f"{root}/batch_id={name}" for name in sorted(names)])

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows, each once, with their ``batch_id``; None if nothing has been written."""
        current, _ = self._folders(spark)
        return self._read(spark, list(current)) if current else None

    def merge(self, spark: SparkSession) -> bool:
        """Merge ``fan_in`` or more folders of one level, if there are as many.

        The newest batch of each stream stays out, since it may be written again after a
        failure. Folders that an earlier merge replaced are removed first: readers have
        had the time since then to finish.
        """
        self.remove_replaced(spark)
        current, _ = self._folders(spark)
        streams, levels = defaultdict(list), defaultdict(list)
        for name in current:
            if _level(name):
                levels[_level(name)].append(name)
            else:
                stream, _, number = name.rpartition("-")
                streams[stream].append((int(number), name))
        levels[0] = [name for batches in streams.values() for _, name in sorted(batches)[:-1]]
        full = [level for level, names in levels.items() if len(names) >= self.fan_in]
        if full:
            self._replace(spark, levels[min(full)], min(full) + 1, self.combine)
        return bool(full)

    def rewrite(self, spark: SparkSession, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows by ``change`` of them, at once for every reader. No stream may be writing."""
        current, _ = self._folders(spark)
        if current:
            self._replace(spark, list(current), 1 + max(map(_level, current)), change)

    def _replace(self, spark: SparkSession, names: list[str], level: int,
                 change: Callable[[DataFrame], DataFrame] | None) -> None:
        _, replaced = self._folders(spark)
        merged = f"{MERGED}{level}-{uuid.uuid4().hex}"
        rows = self._read(spark, names).drop("batch_id")
        # Folders that were replaced before but still exist must not come back with a later merge.
        notes = spark.createDataFrame([(name,) for name in sorted({*names, *replaced})], "replaced string")
        write_batch(notes.coalesce(1), self.merges, merged)
        files = 1 + self._bytes(spark, names) // self.file_bytes
        self.write((change(rows) if change else rows).coalesce(files), merged)

    def _file_system(self, spark: SparkSession, name: str):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path.rstrip('/')}/batch_id={name}")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def _bytes(self, spark: SparkSession, names: list[str]) -> int:
        return sum(files.getContentSummary(path).getLength() for files, path in (self._file_system(spark, n) for n in names))

    def remove_replaced(self, spark: SparkSession) -> None:
        """Remove replaced folders that this object wrote; call it when no reader uses them any more.

        Replaced folders of earlier runs stay. They don't count, and ``replaced`` names them.
        """
        for name in self.made & set(self.replaced(spark)):
            files, path = self._file_system(spark, name)
            files.delete(path, True)
            self.made.discard(name)

    def replaced(self, spark: SparkSession) -> list[str]:
        """Names of the folders that still exist but have been replaced by a merge."""
        return sorted(self._folders(spark)[1])


@dataclass
class MergingLedger(Ledger):
    """A ledger whose folders can be merged: ``ledger.folders.merge(spark)``."""

    folders: BatchFolders | None = None

    def __post_init__(self) -> None:
        self.folders = self.folders or BatchFolders(self.path)

    def recorded(self, spark: SparkSession) -> DataFrame | None:
        return self.folders.read(spark)

    def add_new(self, batch: DataFrame, batch_id: int | str) -> DataFrame:
        self.folders.made.add(str(batch_id))
        return super().add_new(batch, batch_id)


def merging_position_ledger(path: str, fan_in: int = 8) -> MergingLedger:
    """A mergeable ledger keyed on the source position."""
    return MergingLedger(path, ("msg_partition", "msg_offset"), position_ranges, BatchFolders(path, fan_in=fan_in))
