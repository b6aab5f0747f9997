"""A batch-keyed ledger of rows already seen by a stream.

Each micro-batch writes the rows it is first to see into
``<path>/batch_id=<id>``, replacing whatever an earlier attempt of the same batch
left there. "First to see" means absent from all other batches. Only a stream's
last batch is ever replayed, so it yields exactly the rows it yielded the first
time. Ids name the stream as well as the batch: a stream started over with a new
checkpoint finds what the old one recorded and replaces none of it. The ledger
lives on shared storage and is read with partition discovery.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def position_ranges(batch: DataFrame) -> Column | None:
    """A filter matching the offset range of each topic partition in
    ``batch``; None when the batch holds no position.

    It is built from one row per topic partition, so it stays small, and it
    reaches Parquet row-group statistics or a database's index as a pushed
    filter: offsets grow with time, so older files and rows are skipped.
    """
    ranges = (batch.where(F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull())
              .groupBy("msg_partition").agg(F.min("msg_offset"), F.max("msg_offset")).collect())
    terms = [(F.col("msg_partition") == part) & F.col("msg_offset").between(lo, hi)
             for part, lo, hi in ranges]
    # Combine pairwise so a topic with many partitions gives a shallow tree.
    while len(terms) > 1:
        terms = [terms[i] | terms[i + 1] if i + 1 < len(terms) else terms[i]
                 for i in range(0, len(terms), 2)]
    return terms[0] if terms else None


def value_range(column: str) -> Callable[[DataFrame], Column | None]:
    """A pruning filter on the batch's minimum and maximum of ``column``."""
    def prune(batch: DataFrame) -> Column | None:
        lo, hi = batch.agg(F.min(column), F.max(column)).first()
        return None if lo is None else F.col(column).between(lo, hi)
    return prune


@dataclass
class Ledger:
    path: str
    keys: tuple[str, ...]
    prune: Callable[[DataFrame], Column | None] | None = None

    def batch_path(self, batch_id: int | str) -> str:
        return f"{self.path.rstrip('/')}/batch_id={batch_id}"

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows recorded so far (with their ``batch_id``)."""
        return spark.read.parquet(self.path)

    def recorded(self, spark: SparkSession) -> DataFrame | None:
        """The rows that count as seen, or None when there are none yet."""
        return read_batches(spark, self.path)

    def _held_keys(self, spark: SparkSession, batch: DataFrame, batch_id: int | str) -> DataFrame | None:
        held = self.recorded(spark)
        if held is None:
            return None
        held = held.where(other_than(batch_id))
        if self.prune is not None:
            cond = self.prune(batch)
            if cond is None:
                return None
            held = held.where(cond)
        return held.select(*self.keys)

    def add_new(self, batch: DataFrame, batch_id: int | str) -> DataFrame:
        """Record and return the rows of ``batch`` whose keys no other batch
        recorded, one row per key. Rows sharing a key are copies of one
        record, so repeated rows are removed with a hash-based ``distinct``."""
        spark = batch.sparkSession
        fresh = batch.distinct()
        held = self._held_keys(spark, batch, batch_id)
        if held is not None:
            fresh = fresh.join(held.distinct(), list(self.keys), "left_anti").select(*batch.columns)
        fresh.write.mode("overwrite").parquet(self.batch_path(batch_id))
        return spark.read.parquet(self.batch_path(batch_id))


def position_ledger(path: str) -> Ledger:
    """A ledger keyed on the source position."""
    return Ledger(path, ("msg_partition", "msg_offset"), position_ranges)


def other_than(batch_id: int | str) -> Column:
    """A filter on the rows that batches other than ``batch_id`` wrote."""
    return F.col("batch_id").cast("string") != str(batch_id)


def batch_ids(spark: SparkSession, path: str, finished: bool = False) -> set[str]:
    """Ids of the batches with a folder under ``path``; with ``finished`` only of
    those whose write Spark has marked as complete. Only names are listed."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pattern = hadoop.Path(folder, "batch_id=*/_SUCCESS" if finished else "batch_id=*")
    found = [status.getPath() for status in files.globStatus(pattern) or []]
    return {(p.getParent() if finished else p).getName().removeprefix("batch_id=") for p in found}


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows written per batch under ``path`` (``batch_id=<id>`` folders), or None
    when nothing has been written yet. Any other failure to read is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write one micro-batch's output to ``<path>/batch_id=<id>``, replacing an
    earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
