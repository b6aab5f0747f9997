"""Connections between flights that are missed because flights run late."""

from __future__ import annotations

from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import readable_date_time
from contrail.schemas import ARR_DELAY, ARR_TIME, DEP_DELAY, DEP_TIME, DEST, FL_DATE, FLIGHT_ID, ORIGIN

if TYPE_CHECKING:
    import pyarrow as pa

DAY = 86400
#: The airports are dealt out into so many shares, so that no task gets all flights of a day.
AIRPORT_SHARES = 8


def clock_seconds(decimal_hours: str) -> Column:
    """Decimal hours as whole seconds of the day; 24.0 gives 86400, NaN null."""
    return F.round(F.col(decimal_hours) * 3600).try_cast("bigint")


def timed_legs(df: DataFrame) -> DataFrame:
    """Each leg once, with planned departure and arrival in seconds since 1970, and its delays.

    The planned departure lies on the leg's date. The leg arrives when the clock next shows
    its arrival time. Legs without a readable date, a delay or a time from 0 to 24 are left out.

    Copies are removed last, when a leg is down to its planned times and delays: these take
    less room in the shuffle than the date's text and the clock times.
    """
    late_out, late_in = (F.col(name).cast("bigint") * 60 for name in (DEP_DELAY, ARR_DELAY))
    return (df.withColumn("day", F.unix_date(F.to_date(readable_date_time(FL_DATE))).cast("bigint"))
            .where(F.col("day").isNotNull() & F.col(DEP_DELAY).isNotNull() & F.col(ARR_DELAY).isNotNull()
                   & F.col(DEP_TIME).between(0, 24) & F.col(ARR_TIME).between(0, 24))
            .withColumn("planned_departure", F.col("day") * DAY + F.pmod(clock_seconds(DEP_TIME) - late_out, F.lit(DAY)))
            .withColumn("departure", F.col("planned_departure") + late_out)
            .withColumn("arrival", F.col("departure") + F.pmod(clock_seconds(ARR_TIME) - F.col("departure"), F.lit(DAY)))
            .withColumn("planned_arrival", F.col("arrival") - late_in)
            .select(FLIGHT_ID, "planned_departure", "planned_arrival", DEP_DELAY, ARR_DELAY, ORIGIN, DEST).distinct())


def count_below(values: np.ndarray, firsts: np.ndarray, limits: np.ndarray, span: int) -> np.ndarray:
    """How many of the first ``firsts[i]`` values are less than ``limits[i]``, for each i.

    ``values`` lie from 0 to below ``span``. Each number of first values is a sum of powers of
    two. So for each power the values are sorted in runs of that length, and one run is searched.
    """
    found, places = np.zeros(len(firsts), np.int64), np.arange(len(values))
    for power in range(len(values).bit_length()):
        runs = np.sort((places >> power) * span + values)
        asked = np.flatnonzero((firsts >> power) & 1)
        run = (firsts[asked] >> power) - 1
        found[asked] += np.searchsorted(runs, run * span + np.clip(limits[asked], 0, span)) - (run << power)
    return found


def count_connections(visits: pa.Table, shortest: int, longest: int, needed: int) -> pa.Table:
    """Connections per airport and the missed ones among ``visits``, arrivals and departures.

    All pairs are counted, less those that lead back to where the first leg came from. No pair
    is ever made: sorted departures are searched for each arrival, so the work grows with the
    number of visits, not with its square.
    """
    import pyarrow as pa

    codes = pa.chunked_array(visits["airport"].chunks + visits["partner"].chunks).combine_chunks().dictionary_encode()
    airport, partner = np.split(codes.indices.to_numpy().astype(np.int64), 2)
    planned, real, arrives = (visits[name].to_numpy() for name in ("planned", "real", "arrives"))
    planned, real = planned - planned.min(), real - real.min()
    slot, span = planned.max() + longest + 1, real.max() + 1
    connections, missed = np.zeros((2, len(codes.dictionary)), np.int64)
    for place, sign in ((airport, 1), (airport * len(codes.dictionary) + partner, -1)):
        departures = place[~arrives] * slot + planned[~arrives]
        order = np.argsort(departures)
        departures, left = departures[order], real[~arrives][order]
        start = place[arrives] * slot + planned[arrives]
        first, last = np.searchsorted(departures, start + shortest), np.searchsorted(departures, start + longest, "right")
        late = count_below(left, np.concatenate([last, first]), np.tile(real[arrives] + needed, 2), span)
        np.add.at(connections, airport[arrives], sign * (last - first))
        np.add.at(missed, airport[arrives], sign * np.subtract(*np.split(late, 2)))
    return pa.table({"airport": codes.dictionary, "connections": connections, "missed": missed})


def missed_connections(df: DataFrame, shortest: int = 60, longest: int = 180, needed: int = 30) -> DataFrame:
    """Connections per airport and how many of them are missed.

    A connection is a leg into the airport and one out of it to another place than the first
    came from, planned to leave ``shortest`` to ``longest`` minutes after the planned arrival.
    It is missed if fewer than ``needed`` minutes remain in fact.

    Connections are counted per day of their second leg and share of the airports. An arrival
    late in the day is also looked at with the next day's departures.
    """
    shortest, longest, needed = (minutes * 60 for minutes in (shortest, longest, needed))
    first_day, last_day = (F.floor((F.col("planned_arrival") + gap) / DAY) for gap in (shortest, longest))
    into = F.struct(F.col(DEST).alias("airport"), F.col(ORIGIN).alias("partner"), F.col("planned_arrival").alias("planned"),
                    F.col(ARR_DELAY).alias("late"), F.lit(True).alias("arrives"), F.sequence(first_day, last_day).alias("days"))
    out = F.struct(F.col(ORIGIN).alias("airport"), F.col(DEST).alias("partner"), F.col("planned_departure").alias("planned"),
                   F.col(DEP_DELAY).alias("late"), F.lit(False).alias("arrives"), F.array(F.floor(F.col("planned_departure") / DAY)).alias("days"))
    visits = (timed_legs(df).where(F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull()).select(F.inline(F.array(into, out)))
              .select("airport", "partner", "planned", "late", "arrives", F.explode("days").alias("day")))

    def count(visits: pa.Table) -> pa.Table:
        import pyarrow.compute as pc

        real = pc.add(visits["planned"], pc.multiply(visits["late"].cast("int64"), 60))
        return count_connections(visits.drop_columns(["day", "late"]).append_column("real", real), shortest, longest, needed)

    found = (visits.groupBy("day", F.pmod(F.hash("airport"), F.lit(AIRPORT_SHARES)).alias("share"))
             .applyInArrow(count, "airport string, connections long, missed long")
             .groupBy("airport").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed")))
    return found.where("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections"))
