"""Delay metrics over the flight history.

Every metric is one aggregate: Spark computes partial aggregates inside each
scan task and shuffles only one row per group and task, so the shuttle route
that carries a tenth of all flights costs no more than any other group. Means
skip NULL delays and are NULL for a group without any; a NULL key forms its own
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.dates import decimal_hour, readable_date_time
from contrail.functions.labels import SEVERITY_LABELS, severity_label
from contrail.functions.stats import safe_corr
from contrail.schemas import (AIR_TIME, ARR_DELAY, ARR_TIME, DEP_DELAY, DEP_TIME, DEST,
                              DISTANCE, FL_DATE, ORIGIN)


def flight_month(date_col: str = FL_DATE) -> Column:
    """Month (1-12) of a readable flight date, pooling years; NULL otherwise."""
    return F.month(readable_date_time(date_col))


def avg_dep(col: str = DEP_DELAY) -> Column:
    return F.avg(col).alias("avg_dep_delay")


def avg_arr(col: str = ARR_DELAY) -> Column:
    return F.avg(col).alias("avg_arr_delay")


def avg_delays(df: DataFrame) -> DataFrame:
    """``(avg_dep_delay, avg_arr_delay)`` over all flights."""
    return df.agg(avg_dep(), avg_arr())


def max_air_time(df: DataFrame) -> DataFrame:
    """``(max_air_time)``: the greatest air time of any flight."""
    return df.agg(F.max(AIR_TIME).alias("max_air_time"))


def delay_correlations(df: DataFrame) -> DataFrame:
    """Pearson correlation of departure with arrival delay and of air time
    with distance; NULL where undefined instead of failing."""
    return df.agg(safe_corr(DEP_DELAY, ARR_DELAY).alias("dep_arr_delay_corr"),
                  safe_corr(AIR_TIME, DISTANCE).alias("air_time_distance_corr"))


def delays_by_month(df: DataFrame) -> DataFrame:
    """``(month, avg_dep_delay, avg_arr_delay)`` per month of year, in month
    order; unreadable dates form the NULL month."""
    return (df.groupBy(flight_month().alias("month")).agg(avg_dep(), avg_arr())
            .orderBy(F.asc_nulls_first("month")))


def delay_by_departure_time(df: DataFrame) -> DataFrame:
    """``(dep_time, avg_dep_delay)`` per exact departure time; all NaN form
    one group and NULL another."""
    return df.groupBy(F.col(DEP_TIME).alias("dep_time")).agg(avg_dep())


def delay_by_distance(df: DataFrame) -> DataFrame:
    """``(distance, avg_dep_delay)`` per exact distance, in distance order."""
    return (df.groupBy(F.col(DISTANCE).alias("distance")).agg(avg_dep())
            .orderBy(F.asc_nulls_first("distance")))


def delay_by_departure_hour(df: DataFrame) -> DataFrame:
    """``(departure_hour, avg_dep_delay)`` per truncated departure hour."""
    return (df.groupBy(decimal_hour(DEP_TIME).alias("departure_hour")).agg(avg_dep())
            .orderBy(F.asc_nulls_first("departure_hour")))


def delay_by_arrival_hour(df: DataFrame) -> DataFrame:
    """``(arrival_hour, avg_arr_delay)`` per truncated arrival hour."""
    return (df.groupBy(decimal_hour(ARR_TIME).alias("arrival_hour")).agg(avg_arr())
            .orderBy(F.asc_nulls_first("arrival_hour")))


def departure_delay_extremes(df: DataFrame) -> DataFrame:
    """``(max_dep_delay, min_dep_delay)``: the values, not the flights."""
    return df.agg(F.max(DEP_DELAY).alias("max_dep_delay"), F.min(DEP_DELAY).alias("min_dep_delay"))


def arrival_delay_extremes(df: DataFrame) -> DataFrame:
    """``(max_arr_delay, min_arr_delay)``: the values, not the flights."""
    return df.agg(F.max(ARR_DELAY).alias("max_arr_delay"), F.min(ARR_DELAY).alias("min_arr_delay"))


def delay_extremes_report(df: DataFrame) -> DataFrame:
    """Both extremes as report sections ``(section, max_delay, min_delay)``,
    computed in a single scan."""
    row = df.agg(F.max(DEP_DELAY).alias("dmax"), F.min(DEP_DELAY).alias("dmin"),
                 F.max(ARR_DELAY).alias("amax"), F.min(ARR_DELAY).alias("amin"))
    return row.select(F.inline(F.array(
        F.struct(F.lit("Extreme Departure Delay").alias("section"),
                 F.col("dmax").alias("max_delay"), F.col("dmin").alias("min_delay")),
        F.struct(F.lit("Extreme Arrival Delay").alias("section"),
                 F.col("amax").alias("max_delay"), F.col("amin").alias("min_delay")))))


def severity_counts(df: DataFrame) -> DataFrame:
    """``(delay_severity, flights)``: exactly one row per class, 0 when empty.

    One scan with a conditional count per class, then unpivoted, so empty
    classes appear without a join against a class table.
    """
    label = severity_label(DEP_DELAY)
    counts = df.agg(*[F.count_if(label == name).alias(name) for name in SEVERITY_LABELS])
    return counts.unpivot([], list(SEVERITY_LABELS), "delay_severity", "flights")


def severity_by_month(df: DataFrame) -> DataFrame:
    """``(month, delay_severity, flights)`` for each pair with flights."""
    return (df.groupBy(flight_month().alias("month"),
                       severity_label(DEP_DELAY).alias("delay_severity"))
            .agg(F.count(F.lit(1)).alias("flights")))


def hourly_departure_traffic(df: DataFrame) -> DataFrame:
    """``(departure_hour, departures, avg_dep_delay)``: traffic beside delay
    for each hour with a known departure time."""
    return (df.select(decimal_hour(DEP_TIME).alias("departure_hour"), DEP_DELAY)
            .where(F.col("departure_hour").isNotNull())
            .groupBy("departure_hour")
            .agg(F.count(F.lit(1)).alias("departures"), avg_dep()))


def hourly_arrival_traffic(df: DataFrame) -> DataFrame:
    """``(arrival_hour, arrivals, avg_arr_delay)``: traffic beside delay for
    each hour with a known arrival time."""
    return (df.select(decimal_hour(ARR_TIME).alias("arrival_hour"), ARR_DELAY)
            .where(F.col("arrival_hour").isNotNull())
            .groupBy("arrival_hour")
            .agg(F.count(F.lit(1)).alias("arrivals"), avg_arr()))


def delays_by_year_month(df: DataFrame) -> DataFrame:
    """``(year, month, flights, avg_dep_delay, avg_arr_delay)`` per calendar
    month, years kept apart; unreadable dates form one NULL group."""
    ts = readable_date_time(FL_DATE)
    return (df.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"), avg_dep(), avg_arr()))


def daily_delay_summary(df: DataFrame) -> DataFrame:
    """One row per readable flight date: flights, mean delays, worst departure
    delay and flights more than 15 minutes late."""
    return (df.select(F.to_date(readable_date_time(FL_DATE)).alias("flight_date"),
                      DEP_DELAY, ARR_DELAY)
            .where(F.col("flight_date").isNotNull())
            .groupBy("flight_date")
            .agg(F.count(F.lit(1)).alias("flights"), avg_dep(), avg_arr(),
                 F.max(DEP_DELAY).alias("max_dep_delay"),
                 F.count_if(F.col(DEP_DELAY) > 15).alias("delayed_flights")))


def delay_by_distance_band(df: DataFrame, width: int = 250) -> DataFrame:
    """``(band_start, flights, avg_dep_delay, avg_arr_delay)`` per band of
    ``width`` miles (0, 250, 500, ...)."""
    band = (F.floor(F.col(DISTANCE) / width) * width).cast("int")
    return (df.groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("flights"), avg_dep(), avg_arr()))


def route_delay_stats(df: DataFrame) -> DataFrame:
    """``(origin, dest, flights, avg_dep_delay, avg_arr_delay, max_arr_delay)``
    per directed route, codes compared exactly."""
    return (df.groupBy(F.col(ORIGIN).alias("origin"), F.col(DEST).alias("dest"))
            .agg(F.count(F.lit(1)).alias("flights"), avg_dep(), avg_arr(),
                 F.max(ARR_DELAY).alias("max_arr_delay")))


def monthly_delay_extremes(df: DataFrame) -> DataFrame:
    """Greatest and least departure and arrival delay per month of year."""
    return (df.groupBy(flight_month().alias("month"))
            .agg(F.max(DEP_DELAY).alias("max_dep_delay"), F.min(DEP_DELAY).alias("min_dep_delay"),
                 F.max(ARR_DELAY).alias("max_arr_delay"), F.min(ARR_DELAY).alias("min_arr_delay")))


def approx_delay_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per
    month of year.

    ``percentile_approx`` keeps a mergeable sketch per group and task, so no
    group is ever sorted whole; ``accuracy`` 10000 bounds the rank error by
    0.01% of the group.
    """
    q = F.percentile_approx(DEP_DELAY, [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy(flight_month().alias("month")).agg(q.alias("q"))
            .select("month", F.col("q")[0].alias("p50_dep_delay"),
                    F.col("q")[1].alias("p90_dep_delay"), F.col("q")[2].alias("p99_dep_delay")))


def clean_monthly_delays(df: DataFrame, key: str = "FLIGHT_ID", below: int = 100) -> DataFrame:
    """Monthly means over cleaned history: each flight once, readable dates
    only, departure delays under ``below`` minutes."""
    from contrail.operators.cleaning import dedupe_flights

    month = flight_month()
    # Copies of a leg are identical, so filtering before removing them keeps
    # the same rows and shuffles fewer.
    kept = dedupe_flights(df.select(key, FL_DATE, DEP_DELAY, ARR_DELAY)
                          .where(month.isNotNull() & (F.col(DEP_DELAY) < below)), key)
    return (kept.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"), avg_dep(), avg_arr()))


def carrier_code() -> Column:
    """Operator code with case and padding removed; blank codes become NULL."""
    code = F.upper(F.trim(F.col("CARRIER")))
    return F.when(code != "", code)


def on_time_columns(on_time_within: int = 15) -> list[Column]:
    """Arrivals with a known delay, those within ``on_time_within`` minutes,
    their share, and the mean arrival delay."""
    known = F.count(ARR_DELAY)
    on_time = F.count_if(F.col(ARR_DELAY) <= on_time_within)
    return [known.alias("arrivals"), on_time.alias("on_time_arrivals"),
            F.try_divide(on_time, known).alias("on_time_rate"), avg_arr()]


def carrier_on_time_performance(df: DataFrame, on_time_within: int = 15) -> DataFrame:
    """``(carrier, flights, arrivals, on_time_arrivals, on_time_rate,
    avg_arr_delay)`` per operator code; codes are compared after trimming and
    upper-casing, and missing codes form the NULL group."""
    return (df.groupBy(carrier_code().alias("carrier"))
            .agg(F.count(F.lit(1)).alias("flights"), *on_time_columns(on_time_within)))


def airport_departure_delays(df: DataFrame, late_after: int = 15) -> DataFrame:
    """``(origin, departures, avg_dep_delay, delayed_departures,
    delayed_share)`` per departure airport. Airport traffic is steeply
    skewed; partial aggregation keeps the busiest airport's shuffle to one row
    per task."""
    delayed = F.count_if(F.col(DEP_DELAY) > late_after)
    return (df.groupBy(F.col(ORIGIN).alias("origin"))
            .agg(F.count(F.lit(1)).alias("departures"), avg_dep(),
                 delayed.alias("delayed_departures"),
                 F.try_divide(delayed, F.count(DEP_DELAY)).alias("delayed_share")))


def monthly_on_time_rate(df: DataFrame, on_time_within: int = 15) -> DataFrame:
    """``(year, month, flights, arrivals, on_time_arrivals, on_time_rate,
    avg_arr_delay)`` per calendar month of readable dates."""
    ts = readable_date_time(FL_DATE)
    return (df.where(ts.isNotNull())
            .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("flights"), *on_time_columns(on_time_within)))


def delay_by_day_of_week(df: DataFrame) -> DataFrame:
    """``(day_of_week, flights, avg_dep_delay, avg_arr_delay)`` per ISO
    weekday (1 is Monday, 7 Sunday) of readable flight dates."""
    ts = readable_date_time(FL_DATE)
    return (df.where(ts.isNotNull())
            .groupBy((F.weekday(ts) + 1).alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("flights"), avg_dep(), avg_arr()))


def route_delay_outliers(df: DataFrame, width: int = 250, min_flights: int = 30,
                         k: int = 20) -> DataFrame:
    """Routes whose flights arrive later than flights of the same distance:
    ``(origin, dest, flights, avg_arr_delay, band_avg_arr_delay,
    excess_arr_delay)`` for the ``k`` routes with at least ``min_flights``
    flights of known arrival delay and the greatest mean excess over their
    distance band's mean (ties by route).

    Each flight is compared with the mean of its own distance band, so a
    route whose distance straddles bands is judged fairly. No flight row is
    joined: flights are summed per route and band (combined map-side, so the
    shuttle route costs like any other), bands are summed from those sums, and
    only the two summaries meet in a join.
    """
    band = (F.floor(F.col(DISTANCE) / width) * width).cast("int")
    per_route_band = (df.where(F.col(ARR_DELAY).isNotNull() & F.col(DISTANCE).isNotNull())
                      .groupBy(F.col(ORIGIN).alias("origin"), F.col(DEST).alias("dest"),
                               band.alias("band_start"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum(ARR_DELAY).alias("total")))
    bands = (per_route_band.groupBy("band_start")
             .agg((F.sum("total") / F.sum("n")).alias("band_mean")))
    routes = (per_route_band.join(bands, "band_start")
              .groupBy("origin", "dest")
              .agg(F.sum("n").alias("flights"), (F.sum("total") / F.sum("n")).alias("avg_arr_delay"),
                   (F.sum(F.col("n") * F.col("band_mean")) / F.sum("n")).alias("band_avg_arr_delay"))
              .where(F.col("flights") >= min_flights)
              .withColumn("excess_arr_delay", F.col("avg_arr_delay") - F.col("band_avg_arr_delay")))
    return routes.orderBy(F.desc("excess_arr_delay"), "origin", "dest").limit(k)


def carrier_route_share(df: DataFrame) -> DataFrame:
    """``(origin, dest, carrier, flights, route_flights, share)``: each
    operator's flights on each directed route and its share of the route.

    Flights are counted per route and carrier first (combined map-side), so
    the share window only sees one row per route and carrier, never flights.
    Carrier codes are trimmed and upper-cased; missing codes form NULL.
    """
    counts = (df.groupBy(F.col(ORIGIN).alias("origin"), F.col(DEST).alias("dest"),
                         carrier_code().alias("carrier"))
              .agg(F.count(F.lit(1)).alias("flights")))
    route = Window.partitionBy("origin", "dest")
    return (counts.withColumn("route_flights", F.sum("flights").over(route))
            .withColumn("share", F.col("flights") / F.col("route_flights")))


def route_delay_trend(df: DataFrame) -> DataFrame:
    """``(origin, dest, year, month, flights, avg_arr_delay, change)`` per
    directed route and calendar month of readable dates, with the change in
    mean arrival delay from the route's previous month with flights (NULL for
    its first month or when either mean is NULL).

    Flights are aggregated per route and month first, so the ordering window
    holds one row per month of a route, never its flights.
    """
    ts = readable_date_time(FL_DATE)
    monthly = (df.where(ts.isNotNull())
               .groupBy(F.col(ORIGIN).alias("origin"), F.col(DEST).alias("dest"),
                        F.year(ts).alias("year"), F.month(ts).alias("month"))
               .agg(F.count(F.lit(1)).alias("flights"), avg_arr()))
    previous = F.lag("avg_arr_delay").over(
        Window.partitionBy("origin", "dest").orderBy("year", "month"))
    return monthly.withColumn("change", F.col("avg_arr_delay") - previous)
