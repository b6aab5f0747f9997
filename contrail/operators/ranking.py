"""Top-k, sorts and previews with a total, repeatable order.

Top-k queries plan as ``TakeOrderedAndProject``: each task keeps only its best
``k`` rows and the driver merges those, so nothing is sorted whole. Ties always
break on an ascending key, which makes results repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.operators.metrics import (delay_by_arrival_hour, delay_by_departure_hour,
                                        delay_by_departure_time)
from contrail.schemas import (AIR_TIME, ARR_DELAY, DEP_DELAY, DEST, DISTANCE, FL_DATE,
                              FLIGHT_ID, ORIGIN)


def top_rows(df: DataFrame, order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows in ``order`` (fewer when the input is smaller)."""
    return df.orderBy(*order).limit(k)


def longest_flight(df: DataFrame, tie_break: tuple[str, ...] = (FLIGHT_ID,)) -> DataFrame:
    """The flight with the greatest air time: ``(flight_id, air_time,
    distance, dep_delay, arr_delay)``; ties go to the lowest id, no row when no
    air time is known."""
    known = df.where(F.col(AIR_TIME).isNotNull())
    top = top_rows(known, [F.desc(AIR_TIME)] + [F.asc(c) for c in tie_break], 1)
    return top.select(F.col(FLIGHT_ID).alias("flight_id"), F.col(AIR_TIME).alias("air_time"),
                      F.col(DISTANCE).alias("distance"), F.col(DEP_DELAY).alias("dep_delay"),
                      F.col(ARR_DELAY).alias("arr_delay"))


def best_departure_time(df: DataFrame) -> DataFrame:
    """The exact departure time with the least mean departure delay; times
    without a known delay and unknown times do not compete."""
    groups = (delay_by_departure_time(df)
              .where(F.col("dep_time").isNotNull() & ~F.isnan("dep_time")
                     & F.col("avg_dep_delay").isNotNull()))
    return top_rows(groups, [F.asc("avg_dep_delay"), F.asc("dep_time")], 1)


def peak_departure_hour(df: DataFrame) -> DataFrame:
    """The departure hour with the highest mean delay (not the busiest)."""
    groups = delay_by_departure_hour(df).where(
        F.col("departure_hour").isNotNull() & F.col("avg_dep_delay").isNotNull())
    return top_rows(groups, [F.desc("avg_dep_delay"), F.asc("departure_hour")], 1)


def peak_arrival_hour(df: DataFrame) -> DataFrame:
    """The arrival hour with the highest mean delay (not the busiest)."""
    groups = delay_by_arrival_hour(df).where(
        F.col("arrival_hour").isNotNull() & F.col("avg_arr_delay").isNotNull())
    return top_rows(groups, [F.desc("avg_arr_delay"), F.asc("arrival_hour")], 1)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, by ``order_by`` when given so the preview repeats."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def sort_rows(spark: SparkSession, df: DataFrame, order: list[Column],
              position: str = "position") -> DataFrame:
    """The whole table in one total order, numbered 1..n in ``position``.

    A window without partitions would pull every row into one task. Instead
    the sorted table is checkpointed to shared storage (so its range
    partitions stay fixed even if executors are lost), each partition's row
    count is taken, and a row's position is the rows of the partitions before
    it plus its place within its own partition. Only one count per partition
    reaches the join, which is broadcast.
    """
    from contrail.session import checkpoint_root

    checkpoint_root(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # The broadcast join keeps the checkpointed partitions and their order, so
    # rows already come out by position without sorting the table again.
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(position, F.col("_before") + local + 1)
            .drop("_part", "_mono", "_before"))


def top_delayed_flights(df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` flights with the greatest arrival delay, each flight once,
    ties to the lower id: ``(rank, flight_id, fl_date, origin, dest,
    dep_delay, arr_delay)``.

    Different buckets of ids hold different flights, so the k-th greatest of
    the buckets' maxima is a delay that at least ``k`` flights reach. Only rows
    that reach it are freed from copies and sorted.
    """
    order = [F.desc(ARR_DELAY), F.asc(FLIGHT_ID)]
    known = df.select(FLIGHT_ID, FL_DATE, ORIGIN, DEST, DEP_DELAY, ARR_DELAY).where(
        F.col(ARR_DELAY).isNotNull())
    bucket = F.pmod(F.xxhash64(FLIGHT_ID), F.lit(100 * k))
    greatest = known.groupBy(bucket).agg(F.max(ARR_DELAY).alias("delay")).orderBy(F.desc("delay")).limit(k)
    filled, least = greatest.agg(F.count("*"), F.min("delay")).first()
    reached = known.where(F.col(ARR_DELAY) >= least) if filled == k else known
    top = reached.distinct().orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), F.col(FLIGHT_ID).alias("flight_id"),
                      F.col(FL_DATE).alias("fl_date"), F.col(ORIGIN).alias("origin"),
                      F.col(DEST).alias("dest"), F.col(DEP_DELAY).alias("dep_delay"),
                      F.col(ARR_DELAY).alias("arr_delay"))
