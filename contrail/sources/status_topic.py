"""The status topic as a DataFrame of ``(msg_partition, msg_offset, msg_ts, value)``.

In production the topic is read from Kafka (``kafka_options`` carries
``kafka.bootstrap.servers`` and any security settings). A topic captured to
Parquet, as the broker's records were exported, is read from its folder; a
single captured file inside a folder is selected with ``file_glob``. Either
way the stream starts at the earliest record and every later operator sees the
same four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.dates import utc_time
from contrail.schemas import STATUS_FEED_SCHEMA, STATUS_TOPIC


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the topic record layout."""
    return records.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        utc_time("timestamp").alias("msg_ts"),
        F.col("value"),
    )


def read_status_stream(spark: SparkSession, source_dir: str | None = None,
                       file_glob: str | None = None,
                       kafka_options: dict[str, str] | None = None,
                       topic: str = STATUS_TOPIC,
                       max_per_trigger: int | None = None,
                       min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the status topic from its earliest record.

    ``max_per_trigger`` bounds a micro-batch (offsets for Kafka, files for a
    captured folder) so a backlog is worked off in steady, restartable steps.
    ``min_partitions`` lets Kafka split each topic partition's offset range
    over several tasks, so a topic with few partitions still parses in
    parallel without a shuffle.
    """
    if kafka_options is not None:
        reader = (spark.readStream.format("kafka").options(**kafka_options)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        return from_kafka_records(reader.load())
    if source_dir is None:
        raise ValueError("give a captured topic folder or Kafka options")
    reader = spark.readStream.schema(STATUS_FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(source_dir).select(*STATUS_FEED_SCHEMA.fieldNames())


def read_status_batch(spark: SparkSession, path: str) -> DataFrame:
    """The captured topic read as a batch, in the topic record layout."""
    return spark.read.parquet(path).select(*STATUS_FEED_SCHEMA.fieldNames())
