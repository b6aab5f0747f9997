"""Status table targets.

A status table is either a Parquet table in a folder (``ParquetTarget``) or a
database table reached over JDBC (``JdbcTarget``). Both offer the same few
operations, so the ingest, repair and create jobs work with either.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class StatusTarget(Protocol):
    def exists(self, spark: SparkSession) -> bool: ...
    def create_if_absent(self, spark: SparkSession, schema: T.StructType) -> None: ...
    def read(self, spark: SparkSession) -> DataFrame: ...
    def append(self, df: DataFrame) -> None: ...
    def positions(self, spark: SparkSession) -> DataFrame: ...
    def overwrite(self, df: DataFrame) -> None: ...


@dataclass
class ParquetTarget:
    """A Parquet table in ``path`` on shared storage."""

    path: str

    def exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.parquet(self.path).schema
            return True
        except AnalysisException:
            return False

    def create_if_absent(self, spark: SparkSession, schema: T.StructType) -> None:
        """Write an empty table with ``schema`` unless the folder exists
        (save mode ``ignore``); an existing table is never touched."""
        spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def positions(self, spark: SparkSession) -> DataFrame:
        """Non-NULL source positions held by the table (two columns read)."""
        return (self.read(spark).select("msg_partition", "msg_offset")
                .where(F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull()))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table. ``df`` must not be computed from this folder;
        checkpoint it first."""
        df.write.mode("overwrite").parquet(self.path)


def create_table_if_absent(spark: SparkSession, target: StatusTarget,
                           schema: T.StructType | None = None) -> None:
    """Create ``target`` with ``schema`` (the status table's by default) when
    it does not exist; an existing table and its rows are left alone."""
    from contrail.schemas import STATUS_TABLE_SCHEMA

    target.create_if_absent(spark, schema or STATUS_TABLE_SCHEMA)


def append_rows(df: DataFrame, target: StatusTarget) -> None:
    """Append ``df`` to ``target`` as one parallel write (batched inserts per
    partition for JDBC, new files for Parquet). No duplicate check."""
    target.append(df)
