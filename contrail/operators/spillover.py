"""Do late arrivals at an airport delay the departures of the next hour?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import readable_date_time
from contrail.functions.labels import severity_label
from contrail.schemas import ARR_DELAY, ARR_TIME, DEP_DELAY, DEP_TIME, DEST, FL_DATE, FLIGHT_ID, ORIGIN


def delay_spillover(df: DataFrame) -> DataFrame:
    """Departures and their mean delay per airport, by how late the hour before ran inbound.

    A departure's inbound delay is the mean known delay of the legs that reached its
    airport in the clock hour before; ``inbound_severity`` is its class, or null if no
    such leg is known. Each flight id counts once. Legs without a readable date or a
    departure time are left out. An arrival time below the departure time is on the next
    day; 24.0 is the next day's first hour.

    Each leg adds to two hours: to that in which it left, at its origin, and to the one
    after it arrived, at its destination. So a single grouping brings departures and
    inbound delays together, without a join, and the busiest airports are summed up
    within tasks before the shuffle.
    """
    legs = (df.select(FLIGHT_ID, FL_DATE, ORIGIN, DEST, DEP_TIME, ARR_TIME, DEP_DELAY, ARR_DELAY).distinct()
            .withColumn("day", F.unix_date(F.to_date(readable_date_time(FL_DATE))))
            .where(F.col("day").isNotNull() & F.col(DEP_TIME).isNotNull() & ~F.isnan(DEP_TIME)))
    arrived = F.when(~F.isnan(ARR_TIME), F.col(ARR_TIME))
    left_hour = F.col("day") * 24 + F.floor(DEP_TIME)
    next_hour = F.col("day") * 24 + F.floor(arrived) + F.when(arrived < F.col(DEP_TIME), 25).otherwise(1)
    nothing = F.lit(None).cast("bigint")
    left = F.struct(F.col(ORIGIN).alias("airport"), left_hour.alias("hour"), F.col(DEP_DELAY).cast("bigint").alias("outbound"),
                    nothing.alias("inbound"))
    reached = F.struct(F.col(DEST).alias("airport"), next_hour.alias("hour"), nothing.alias("outbound"),
                       F.col(ARR_DELAY).cast("bigint").alias("inbound"))
    hours = (legs.select(F.inline(F.array(left, reached))).where("hour IS NOT NULL AND coalesce(outbound, inbound) IS NOT NULL")
             .groupBy("airport", "hour")
             .agg(F.count("outbound").alias("departures"), F.sum("outbound").alias("delay"), F.avg("inbound").alias("inbound")))
    return (hours.where("departures > 0")
            .groupBy("airport", F.when(F.col("inbound").isNotNull(), severity_label("inbound")).alias("inbound_severity"))
            .agg(F.sum("departures").alias("departures"), (F.sum("delay") / F.sum("departures")).alias("avg_dep_delay")))
