"""Alerts for flights that are past their announced arrival and haven't been heard of since."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.dates import start_of
from contrail.operators.status_analytics import keyed, normalized_status
from contrail.schemas import POSITION

#: States after which no further message is due.
FINAL = ("landed", "cancelled", "diverted")


def overdue_alerts(records: DataFrame, now: datetime.datetime | None, slice_unit: str = "minute") -> DataFrame:
    """Records whose arrival time passed before the flight's next record, or before ``now`` if there is none.

    ``heard_again_at`` is the time of that next record. A flight's records are ordered by time
    and position. Only those of one time slice are sorted together; the last one of a slice
    finds its successor from the first times of later slices, first within the day and then
    among days. So a flight with a large share of all records is spread over many tasks.
    """
    known = keyed(records).select("flight_key", *POSITION, "msg_ts", "arrival_time", "status",
                                  start_of(slice_unit, "msg_ts").alias("slice"))
    in_slice = Window.partitionBy("flight_key", "slice").orderBy("msg_ts", *POSITION)
    slices = (known.groupBy("flight_key", "slice").agg(F.min("msg_ts").alias("first"))
              .withColumn("day", F.to_date("slice")))
    days = (slices.groupBy("flight_key", "day").agg(F.min("first").alias("first"))
            .select("flight_key", "day", F.lead("first").over(Window.partitionBy("flight_key").orderBy("day")).alias("next_day")))
    later = F.lead("first").over(Window.partitionBy("flight_key", "day").orderBy("slice"))
    following = slices.withColumn("later", later).join(days, ["flight_key", "day"]).select(
        "flight_key", "slice", F.coalesce("later", "next_day").alias("later"))
    heard_again = (known.withColumn("next", F.lead("msg_ts").over(in_slice)).join(following, ["flight_key", "slice"])
                   .withColumn("heard_again_at", F.coalesce("next", "later")))
    open_status = F.col("status").isNull() | ~normalized_status().isin(*FINAL)
    return heard_again.where(open_status & (F.col("arrival_time") < F.coalesce("heard_again_at", F.lit(now).cast("timestamp_ntz")))).select(
        F.col("flight_key").alias("flight_number"), *POSITION, "arrival_time", "status", "heard_again_at")
