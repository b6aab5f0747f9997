"""Small helpers around DataFrames that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back.

    Later steps then start from files that survive the loss of any executor,
    and Spark knows the table's size when it plans joins.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(name: str, *tables: DataFrame) -> str:
    """``name``, or with underscores added until no table has such a column."""
    taken = {column.lower() for table in tables for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def texts_of(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """The texts of ``chosen`` documents, for training: at most ``size`` bytes in all.

    ``chosen`` has a row per ``doc_id``, few enough to be broadcast, with ``place`` for
    the order in which texts are taken while there is room. Of several texts under one id
    the shortest counts, the first in order if there is a choice. The other columns of
    ``chosen`` stay.
    """
    docs = docs.where("text IS NOT NULL").select("doc_id", "text")
    lengths = (docs.select("doc_id", F.octet_length("text").alias("bytes"))
               .join(F.broadcast(chosen.select("doc_id")), "doc_id").groupBy("doc_id").agg(F.min("bytes").alias("bytes")))
    before = Window.orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    taken = (chosen.join(lengths, "doc_id").withColumn("total", F.sum("bytes").over(before))
             .where(F.col("total") <= size).drop("total", "bytes", "place"))
    shortest = F.min(F.struct(F.octet_length("text").alias("bytes"), "text")).alias("found")
    return (docs.join(F.broadcast(taken.select("doc_id")), "doc_id").groupBy("doc_id").agg(shortest)
            .select("doc_id", F.col("found.text").alias("text")).join(F.broadcast(taken), "doc_id"))
