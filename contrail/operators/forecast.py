"""Forecast arrival delays before departure, from the route's earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.dates import readable_date_time
from contrail.schemas import ARR_DELAY, DEST, FL_DATE, FLIGHT_ID, ORIGIN


def forecast_arrival_delay(df: DataFrame, weight: int = 100) -> DataFrame:
    """A predicted arrival delay for each leg after the first month with known delays.

    The prediction is the mean delay of the leg's route in all earlier months, drawn towards
    that of all routes as if ``weight`` more flights had had it: few flights say little about
    a route, since single delays can be very long. A new route gets the overall mean.

    Legs are summed up per route and month first. Routes and months are few, so the running
    sums are small, and no table row is sorted.
    """
    date = readable_date_time(FL_DATE)
    legs = (df.select(FLIGHT_ID, FL_DATE, ORIGIN, DEST, ARR_DELAY).distinct()
            .withColumn("month", F.year(date) * 12 + F.month(date)).where("month IS NOT NULL"))
    months = legs.groupBy(ORIGIN, DEST, "month").agg(F.count(ARR_DELAY).alias("n"), F.sum(F.col(ARR_DELAY).cast("bigint")).alias("delay"))

    def earlier(*keys: str) -> list:
        before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("n", "delay")]

    n, delay = earlier()
    overall = (months.groupBy("month").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay"))
               .select("month", n.alias("all_n"), delay.alias("all_delay")).where("all_n > 0")
               .select("month", (F.col("all_delay") / F.col("all_n")).alias("mean")))
    n, delay = earlier(ORIGIN, DEST)
    routes = (months.select(ORIGIN, DEST, "month", n.alias("n"), delay.alias("delay")).join(F.broadcast(overall), "month")
              .select(ORIGIN, DEST, "month", ((F.col("delay") + weight * F.col("mean")) / (F.col("n") + weight)).alias("predicted")))
    return legs.join(routes, [ORIGIN, DEST, "month"]).select(
        F.col(FLIGHT_ID).alias("flight_id"), F.col(ARR_DELAY).alias("arr_delay"), F.col("predicted").alias("predicted_arr_delay"))
