"""Source helpers: Kafka record layout, table paths, checkpoint folders."""

import datetime as dt

from contrail.session import checkpoint_root, work_dir
from contrail.sources.report import section_dir
from contrail.sources.status_topic import from_kafka_records
from contrail.sources.tables import table_path


def test_kafka_records_map_to_topic_layout(spark):
    # Made-up records in the Kafka source's column layout.
    rows = [(None, bytearray(b'{"data": {}}'), "flight_delay_updates", 3, 41, dt.datetime(2024, 4, 1, 10), 0)]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                        "offset long, timestamp timestamp, timestampType int")
    out = from_kafka_records(kafka)
    assert out.dtypes == [("msg_partition", "int"), ("msg_offset", "bigint"),
                          ("msg_ts", "timestamp_ntz"), ("value", "binary")]
    assert tuple(out.first())[:2] == (3, 41)


def test_paths_and_folders(spark):
    assert table_path("/data/x/", "flight_log") == "/data/x/flight_log.parquet"
    assert section_dir("Extreme Departure Delay") == "Extreme_Departure_Delay"
    assert len({section_dir(name) for name in ("A B", "A/B", "A_B", "A B ", "A%B")}) == 5
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/"))


def test_position_filter_covers_each_partition_range(spark):
    from contrail.streaming.ledger import position_ranges
    # Made-up positions over many topic partitions.
    batch = spark.createDataFrame([(p, 100 * p + o) for p in range(300) for o in (3, 7)],
                                  "msg_partition int, msg_offset bigint")
    cond = position_ranges(batch)
    held = spark.createDataFrame([(p, 100 * p + o) for p in range(300) for o in (2, 3, 5, 7, 8)],
                                 "msg_partition int, msg_offset bigint")
    assert held.where(cond).count() == 300 * 3
    assert position_ranges(batch.limit(0)) is None
