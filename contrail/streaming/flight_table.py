"""Loading deliveries of flight legs into one table, kept in order of the flight date."""

from __future__ import annotations

import datetime
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.dates import readable_date_time
from contrail.operators.cleaning import quarantine_bad_dates
from contrail.schemas import FL_DATE, FLIGHT_ID
from contrail.streaming.ledger import Ledger, value_range
from contrail.streaming.runner import start_batches


@dataclass
class FlightTable:
    """A Parquet table in ``path``: ``schema`` and the ``flight_date``, with a folder per month.

    Rows lie in order of their date, so a query for one day skips the rest of its month by
    Parquet's statistics. A folder for each day would leave hundreds of tiny files per load.
    """

    path: str
    schema: T.StructType
    file_rows: int = 5_000_000

    def create_if_absent(self, spark: SparkSession) -> None:
        spark.createDataFrame([], self._stored).write.mode("ignore").partitionBy("flight_month").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table, with its ``flight_month`` (such as 2024-02) as last column."""
        return spark.read.schema(self._stored).parquet(self.path)

    @property
    def _stored(self) -> T.StructType:
        return T.StructType([*self.schema, T.StructField("flight_date", T.DateType()), T.StructField("flight_month", T.StringType())])

    def read_day(self, spark: SparkSession, day: datetime.date) -> DataFrame:
        """The legs of one day, from the folder of its month alone."""
        return self.read(spark).where((F.col("flight_month") == f"{day:%Y-%m}") & (F.col("flight_date") == day)).drop("flight_month")

    def add(self, legs: DataFrame) -> None:
        """Add the ``legs`` that the table lacks.

        If a write stops half way, the next one adds what is missing. A month gets one file per
        ``file_rows`` legs, and each file is written by a task of its own.
        """
        spark, legs = legs.sparkSession, legs.withColumn("flight_month", F.date_format("flight_date", "yyyy-MM"))
        months = legs.groupBy("flight_month").agg(F.ceil(F.count("*") / self.file_rows).cast("int").alias("files")).collect()
        if not months:
            return
        ends = list(accumulate(month.files for month in months))
        numbered = [(month.flight_month, month.files, end - month.files) for month, end in zip(months, ends)]
        files = F.broadcast(spark.createDataFrame(numbered, "flight_month string, files int, first_file int"))
        held = self.held_among(legs, [month.flight_month for month in months]).persist()
        try:
            held.count()  # Spark now knows how few they are, and need not sort all legs to leave them out.
            (legs.join(held, FLIGHT_ID, "left_anti").join(files, "flight_month")
             .repartitionById(ends[-1], (F.col("first_file") + F.pmod(F.xxhash64(FLIGHT_ID), "files")).cast("int"))
             .select(*legs.columns).sortWithinPartitions("flight_month", "flight_date")
             .write.mode("append").partitionBy("flight_month").parquet(self.path))
        finally:
            held.unpersist()

    def held_among(self, legs: DataFrame, months: list[str]) -> DataFrame:
        """Ids of the ``legs``, all from ``months``, that the table has.

        Copies of a leg have the same date, so only these months are searched for them.
        """
        stored = self.read(legs.sparkSession).where(F.col("flight_month").isin(months)).select(FLIGHT_ID)
        return stored.join(legs.select(FLIGHT_ID), FLIGHT_ID, "left_semi")

    def open_to_sql(self, spark: SparkSession, name: str = "flight") -> DataFrame:
        """Let SQL queries of this session read the table, as it is now, under ``name``."""
        table = self.read(spark).drop("flight_month")
        table.createOrReplaceTempView(name)
        return table


def load_flights(stream: DataFrame, table: FlightTable, quarantine: str, checkpoint: str,
                 available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Load each delivery in ``stream`` into ``table``, every leg once.

    Legs without a readable date go to the folder ``quarantine`` with their reason. All other
    values are kept as they come. A delivery can be loaded again without harm.
    """
    table.create_if_absent(stream.sparkSession)
    rejected = Ledger(quarantine, ("flight_id",), value_range("flight_id"))

    def handle(batch: DataFrame, batch_id: str) -> None:
        legs = batch.distinct().persist()
        try:
            readable, unreadable = quarantine_bad_dates(legs)
            table.add(readable.select(*table.schema.names, F.to_date(readable_date_time(FL_DATE)).alias("flight_date")))
            rejected.add_new(unreadable, batch_id)
        finally:
            legs.unpersist()

    return start_batches(stream, handle, checkpoint, available_now=available_now, every=every)
