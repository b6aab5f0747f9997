"""Parquet tables in a folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in ``base_dir`` (``<base>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the files' own schema.

    Column pruning and filter pushdown reach the scan, so a query reading two
    columns of a wide export only decodes those two.
    """
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return scan_parquet(spark, table_path(base_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` as a file stream from its first file.

    A table folder is watched as a whole; a table stored as a single file is
    picked out of its folder by name, since a file stream watches folders.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
