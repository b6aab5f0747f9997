"""Table and message schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

#: The seven fields of a flight status message, in message order.
STATUS_FIELDS = ("flight_number", "departure_city", "arrival_city",
                 "departure_time", "arrival_time", "status", "gate")

#: Fields holding a time, written ``yyyy-MM-dd HH:mm:ss``.
STATUS_TIME_FIELDS = ("departure_time", "arrival_time")

#: Name of the topic the status messages travel on.
STATUS_TOPIC = "flight_delay_updates"

#: The ``data`` envelope of a status message with every field kept as text.
STATUS_DATA_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in STATUS_FIELDS])

#: A captured topic record: source position, produce time and raw bytes.
STATUS_FEED_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType(), True),
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("msg_ts", T.TimestampNTZType(), True),
    T.StructField("value", T.BinaryType(), True),
])

#: The status table. ``id`` is kept for compatibility and never written;
#: ``(msg_partition, msg_offset)`` is the real key of a row.
STATUS_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("flight_number", T.StringType(), True),
    T.StructField("departure_city", T.StringType(), True),
    T.StructField("arrival_city", T.StringType(), True),
    T.StructField("departure_time", T.TimestampNTZType(), True),
    T.StructField("arrival_time", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("gate", T.StringType(), True),
    T.StructField("msg_partition", T.IntegerType(), True),
    T.StructField("msg_offset", T.LongType(), True),
])

STATUS_TABLE_COLUMNS = tuple(f.name for f in STATUS_TABLE_SCHEMA.fields)

#: Source position of a topic record.
POSITION = ("msg_partition", "msg_offset")

#: Flight history columns the analytics read, as stored in the exports.
FLIGHT_ID = "FLIGHT_ID"
FL_DATE = "FL_DATE"
DEP_DELAY = "DEP_DELAY"
ARR_DELAY = "ARR_DELAY"
AIR_TIME = "AIR_TIME"
DISTANCE = "DISTANCE"
DEP_TIME = "DEP_TIME"
ARR_TIME = "ARR_TIME"
ORIGIN = "ORIGIN"
DEST = "DEST"
