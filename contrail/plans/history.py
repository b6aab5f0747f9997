"""Queries over the flight history table ``flight_log``.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view named
``flight_log``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import cleaning, features, metrics, ranking, regression, spillover
from contrail.operators import connections, forecast, operator_delays
from contrail.operators.backtest import backtest_arrival_delay
from contrail.sources.tables import read_table

FLIGHT_LOG = "flight_log"

#: Flight log columns in stored order.
FLIGHT_COLUMNS = ("FLIGHT_ID", "FL_DATE", "CARRIER", "ORIGIN", "DEST", "DEP_DELAY",
                  "ARR_DELAY", "AIR_TIME", "DISTANCE", "DEP_TIME", "ARR_TIME")


def flight_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FLIGHT_LOG)


# DuckDB building blocks: a readable flight date, and decimal hours truncated.
READABLE_TS_SQL = ("CASE WHEN regexp_full_match(trim(FL_DATE, ' '), "
                   "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
                   "THEN TRY_CAST(trim(FL_DATE, ' ') AS TIMESTAMP) END")
MONTH_SQL = f"CAST(month({READABLE_TS_SQL}) AS INTEGER)"
DEP_HOUR_SQL = "CASE WHEN NOT isnan(DEP_TIME) THEN CAST(trunc(DEP_TIME) AS INTEGER) END"
ARR_HOUR_SQL = "CASE WHEN NOT isnan(ARR_TIME) THEN CAST(trunc(ARR_TIME) AS INTEGER) END"
SEVERITY_SQL = ("CASE WHEN DEP_DELAY IS NULL THEN 'Major' WHEN DEP_DELAY <= 15 THEN 'Minor' "
                "WHEN DEP_DELAY <= 30 THEN 'Moderate' ELSE 'Major' END")
ALL_COLUMNS_SQL = ", ".join(FLIGHT_COLUMNS)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column of the flight history, as a data quality profile."""
    return cleaning.null_counts(flight_log(spark, base_dir))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM flight_log"
    for c in FLIGHT_COLUMNS)


def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing numeric values filled with their column mean, types kept."""
    return cleaning.impute_mean(flight_log(spark, base_dir))


IMPUTE_MEAN_SQL = """
WITH m AS (
  SELECT avg(FLIGHT_ID) AS m_flight_id, avg(DEP_DELAY) AS m_dep_delay, avg(ARR_DELAY) AS m_arr_delay,
         avg(AIR_TIME) AS m_air_time, avg(DISTANCE) AS m_distance,
         avg(CASE WHEN NOT isnan(DEP_TIME) THEN DEP_TIME END) AS m_dep_time,
         avg(CASE WHEN NOT isnan(ARR_TIME) THEN ARR_TIME END) AS m_arr_time
  FROM flight_log
)
SELECT coalesce(FLIGHT_ID, CAST(trunc(m_flight_id) AS BIGINT)) AS FLIGHT_ID,
       FL_DATE, CARRIER, ORIGIN, DEST,
       coalesce(DEP_DELAY, CAST(trunc(m_dep_delay) AS INTEGER)) AS DEP_DELAY,
       coalesce(ARR_DELAY, CAST(trunc(m_arr_delay) AS INTEGER)) AS ARR_DELAY,
       coalesce(AIR_TIME, CAST(trunc(m_air_time) AS INTEGER)) AS AIR_TIME,
       coalesce(DISTANCE, CAST(trunc(m_distance) AS INTEGER)) AS DISTANCE,
       CASE WHEN DEP_TIME IS NULL OR isnan(DEP_TIME) THEN coalesce(m_dep_time, DEP_TIME) ELSE DEP_TIME END AS DEP_TIME,
       CASE WHEN ARR_TIME IS NULL OR isnan(ARR_TIME) THEN coalesce(m_arr_time, ARR_TIME) ELSE ARR_TIME END AS ARR_TIME
FROM flight_log, m
"""


def impute_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing text values filled with 'Unknown'."""
    return cleaning.impute_constant(flight_log(spark, base_dir))


IMPUTE_CONSTANT_SQL = """
SELECT FLIGHT_ID, coalesce(FL_DATE, 'Unknown') AS FL_DATE, coalesce(CARRIER, 'Unknown') AS CARRIER,
       coalesce(ORIGIN, 'Unknown') AS ORIGIN, coalesce(DEST, 'Unknown') AS DEST,
       DEP_DELAY, ARR_DELAY, AIR_TIME, DISTANCE, DEP_TIME, ARR_TIME
FROM flight_log
"""


def drop_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight history rows complete in every column."""
    return cleaning.drop_null_rows(flight_log(spark, base_dir))


DROP_NULL_ROWS_SQL = f"""
SELECT {ALL_COLUMNS_SQL} FROM flight_log
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FLIGHT_COLUMNS)}
  AND NOT isnan(DEP_TIME) AND NOT isnan(ARR_TIME)
"""


def drop_blank_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight history rows with a date text that is not missing or blank."""
    return cleaning.drop_blank_dates(flight_log(spark, base_dir))


DROP_BLANK_DATES_SQL = f"""
SELECT {ALL_COLUMNS_SQL} FROM flight_log WHERE FL_DATE IS NOT NULL AND trim(FL_DATE, ' ') <> ''
"""


def split_date_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight history with the date text split into date and time pieces."""
    return cleaning.split_date_time(flight_log(spark, base_dir))


SPLIT_DATE_TIME_SQL = f"""
SELECT {ALL_COLUMNS_SQL}, string_split(FL_DATE, ' ')[1] AS date, string_split(FL_DATE, ' ')[2] AS time
FROM flight_log
"""


def drop_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights with a departure delay under 100 minutes."""
    return cleaning.drop_outliers(flight_log(spark, base_dir))


DROP_OUTLIERS_SQL = f"SELECT {ALL_COLUMNS_SQL} FROM flight_log WHERE DEP_DELAY < 100"


def cast_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight history with the date text replaced by its timestamp."""
    return cleaning.cast_timestamp(flight_log(spark, base_dir))


CAST_TIMESTAMP_SQL = f"""
SELECT FLIGHT_ID, {READABLE_TS_SQL} AS FL_DATE, CARRIER, ORIGIN, DEST, DEP_DELAY, ARR_DELAY,
       AIR_TIME, DISTANCE, DEP_TIME, ARR_TIME
FROM flight_log
"""


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flight history with DEP_DELAY renamed departure_delay, in its place."""
    return cleaning.rename_columns(flight_log(spark, base_dir))


RENAME_COLUMNS_SQL = """
SELECT FLIGHT_ID, FL_DATE, CARRIER, ORIGIN, DEST, DEP_DELAY AS departure_delay, ARR_DELAY, AIR_TIME,
       DISTANCE, DEP_TIME, ARR_TIME
FROM flight_log
"""


def severity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights per delay severity class, all three classes present."""
    return metrics.severity_counts(flight_log(spark, base_dir))


SEVERITY_COUNTS_SQL = f"""
SELECT s.delay_severity, CAST(count(f.sev) AS BIGINT) AS flights
FROM (VALUES ('Minor'), ('Moderate'), ('Major')) AS s(delay_severity)
LEFT JOIN (SELECT {SEVERITY_SQL} AS sev FROM flight_log) f ON f.sev = s.delay_severity
GROUP BY s.delay_severity
"""


def severity_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights per severity class and month of year."""
    return metrics.severity_by_month(flight_log(spark, base_dir))


SEVERITY_BY_MONTH_SQL = f"""
SELECT {MONTH_SQL} AS month, {SEVERITY_SQL} AS delay_severity, count(*) AS flights
FROM flight_log GROUP BY ALL
"""


def hourly_departure_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and mean departure delay per hour of day."""
    return metrics.hourly_departure_traffic(flight_log(spark, base_dir))


HOURLY_DEPARTURE_TRAFFIC_SQL = f"""
SELECT {DEP_HOUR_SQL} AS departure_hour, count(*) AS departures, avg(DEP_DELAY) AS avg_dep_delay
FROM flight_log WHERE {DEP_HOUR_SQL} IS NOT NULL GROUP BY ALL
"""


def hourly_arrival_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals and mean arrival delay per hour of day."""
    return metrics.hourly_arrival_traffic(flight_log(spark, base_dir))


HOURLY_ARRIVAL_TRAFFIC_SQL = f"""
SELECT {ARR_HOUR_SQL} AS arrival_hour, count(*) AS arrivals, avg(ARR_DELAY) AS avg_arr_delay
FROM flight_log WHERE {ARR_HOUR_SQL} IS NOT NULL GROUP BY ALL
"""


def delays_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights and mean delays per calendar month, years apart."""
    return metrics.delays_by_year_month(flight_log(spark, base_dir))


DELAYS_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year({READABLE_TS_SQL}) AS INTEGER) AS year, {MONTH_SQL} AS month, count(*) AS flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay
FROM flight_log GROUP BY ALL
"""


def daily_delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per readable flight date."""
    return metrics.daily_delay_summary(flight_log(spark, base_dir))


DAILY_DELAY_SUMMARY_SQL = f"""
SELECT CAST({READABLE_TS_SQL} AS DATE) AS flight_date, count(*) AS flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay,
       max(DEP_DELAY) AS max_dep_delay, count(*) FILTER (WHERE DEP_DELAY > 15) AS delayed_flights
FROM flight_log WHERE {READABLE_TS_SQL} IS NOT NULL GROUP BY ALL
"""


def delay_by_distance_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights and mean delays per 250-mile distance band."""
    return metrics.delay_by_distance_band(flight_log(spark, base_dir))


DELAY_BY_DISTANCE_BAND_SQL = """
SELECT CAST(floor(DISTANCE / 250) * 250 AS INTEGER) AS band_start, count(*) AS flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay
FROM flight_log GROUP BY ALL
"""


def route_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights and delays per directed route."""
    return metrics.route_delay_stats(flight_log(spark, base_dir))


ROUTE_DELAY_STATS_SQL = """
SELECT ORIGIN AS origin, DEST AS dest, count(*) AS flights, avg(DEP_DELAY) AS avg_dep_delay,
       avg(ARR_DELAY) AS avg_arr_delay, max(ARR_DELAY) AS max_arr_delay
FROM flight_log GROUP BY ALL
"""


def monthly_delay_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest and least delays per month of year."""
    return metrics.monthly_delay_extremes(flight_log(spark, base_dir))


MONTHLY_DELAY_EXTREMES_SQL = f"""
SELECT {MONTH_SQL} AS month, max(DEP_DELAY) AS max_dep_delay, min(DEP_DELAY) AS min_dep_delay,
       max(ARR_DELAY) AS max_arr_delay, min(ARR_DELAY) AS min_arr_delay
FROM flight_log GROUP BY ALL
"""


def top_delayed_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred flights with the greatest arrival delay, each once."""
    return ranking.top_delayed_flights(flight_log(spark, base_dir))


TOP_DELAYED_FLIGHTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ARR_DELAY DESC, FLIGHT_ID) AS INTEGER) AS rank,
       FLIGHT_ID AS flight_id, FL_DATE AS fl_date, ORIGIN AS origin, DEST AS dest,
       DEP_DELAY AS dep_delay, ARR_DELAY AS arr_delay
FROM (SELECT DISTINCT FLIGHT_ID, FL_DATE, ORIGIN, DEST, DEP_DELAY, ARR_DELAY
      FROM flight_log WHERE ARR_DELAY IS NOT NULL)
ORDER BY ARR_DELAY DESC, FLIGHT_ID LIMIT 100
"""


def clean_monthly_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly means over de-duplicated, readable, non-outlier history."""
    return metrics.clean_monthly_delays(flight_log(spark, base_dir))


CLEAN_MONTHLY_DELAYS_SQL = f"""
SELECT {MONTH_SQL} AS month, count(*) AS flights, avg(DEP_DELAY) AS avg_dep_delay,
       avg(ARR_DELAY) AS avg_arr_delay
FROM (SELECT DISTINCT ON (FLIGHT_ID) * FROM flight_log)
WHERE {READABLE_TS_SQL} IS NOT NULL AND DEP_DELAY < 100
GROUP BY ALL
"""


def avg_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall mean departure and arrival delay."""
    return metrics.avg_delays(flight_log(spark, base_dir))


AVG_DELAYS_SQL = "SELECT avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay FROM flight_log"


def max_air_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The greatest air time of any flight."""
    return metrics.max_air_time(flight_log(spark, base_dir))


MAX_AIR_TIME_SQL = "SELECT max(AIR_TIME) AS max_air_time FROM flight_log"


def delay_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations of departure with arrival delay and air time with distance."""
    return metrics.delay_correlations(flight_log(spark, base_dir))


DELAY_CORRELATIONS_SQL = """
SELECT CASE WHEN regr_count(ARR_DELAY, DEP_DELAY) >= 2 AND regr_sxx(ARR_DELAY, DEP_DELAY) > 0
                 AND regr_syy(ARR_DELAY, DEP_DELAY) > 0
            THEN regr_sxy(ARR_DELAY, DEP_DELAY) / sqrt(regr_sxx(ARR_DELAY, DEP_DELAY) * regr_syy(ARR_DELAY, DEP_DELAY)) END
         AS dep_arr_delay_corr,
       CASE WHEN regr_count(DISTANCE, AIR_TIME) >= 2 AND regr_sxx(DISTANCE, AIR_TIME) > 0
                 AND regr_syy(DISTANCE, AIR_TIME) > 0
            THEN regr_sxy(DISTANCE, AIR_TIME) / sqrt(regr_sxx(DISTANCE, AIR_TIME) * regr_syy(DISTANCE, AIR_TIME)) END
         AS air_time_distance_corr
FROM flight_log
"""


def delays_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure and arrival delay per month of year, in month order."""
    return metrics.delays_by_month(flight_log(spark, base_dir))


DELAYS_BY_MONTH_SQL = f"""
SELECT {MONTH_SQL} AS month, avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay
FROM flight_log GROUP BY ALL ORDER BY month NULLS FIRST
"""


def delay_by_departure_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure delay per exact departure time."""
    return metrics.delay_by_departure_time(flight_log(spark, base_dir))


DELAY_BY_DEPARTURE_TIME_SQL = """
SELECT DEP_TIME AS dep_time, avg(DEP_DELAY) AS avg_dep_delay FROM flight_log GROUP BY ALL
"""


def delay_by_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure delay per exact distance, in distance order."""
    return metrics.delay_by_distance(flight_log(spark, base_dir))


DELAY_BY_DISTANCE_SQL = """
SELECT DISTANCE AS distance, avg(DEP_DELAY) AS avg_dep_delay FROM flight_log
GROUP BY ALL ORDER BY distance NULLS FIRST
"""


def delay_by_departure_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure delay per departure hour, in hour order."""
    return metrics.delay_by_departure_hour(flight_log(spark, base_dir))


DELAY_BY_DEPARTURE_HOUR_SQL = f"""
SELECT {DEP_HOUR_SQL} AS departure_hour, avg(DEP_DELAY) AS avg_dep_delay FROM flight_log
GROUP BY ALL ORDER BY departure_hour NULLS FIRST
"""


def delay_by_arrival_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean arrival delay per arrival hour, in hour order."""
    return metrics.delay_by_arrival_hour(flight_log(spark, base_dir))


DELAY_BY_ARRIVAL_HOUR_SQL = f"""
SELECT {ARR_HOUR_SQL} AS arrival_hour, avg(ARR_DELAY) AS avg_arr_delay FROM flight_log
GROUP BY ALL ORDER BY arrival_hour NULLS FIRST
"""


def departure_delay_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest and least departure delay."""
    return metrics.departure_delay_extremes(flight_log(spark, base_dir))


DEPARTURE_DELAY_EXTREMES_SQL = ("SELECT max(DEP_DELAY) AS max_dep_delay, min(DEP_DELAY) AS min_dep_delay "
                                "FROM flight_log")


def arrival_delay_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest and least arrival delay."""
    return metrics.arrival_delay_extremes(flight_log(spark, base_dir))


ARRIVAL_DELAY_EXTREMES_SQL = ("SELECT max(ARR_DELAY) AS max_arr_delay, min(ARR_DELAY) AS min_arr_delay "
                              "FROM flight_log")


def longest_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flight with the greatest air time."""
    return ranking.longest_flight(flight_log(spark, base_dir))


LONGEST_FLIGHT_SQL = """
SELECT FLIGHT_ID AS flight_id, AIR_TIME AS air_time, DISTANCE AS distance, DEP_DELAY AS dep_delay,
       ARR_DELAY AS arr_delay
FROM flight_log WHERE AIR_TIME IS NOT NULL ORDER BY AIR_TIME DESC, FLIGHT_ID LIMIT 1
"""


def best_departure_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The departure time with the least mean departure delay."""
    return ranking.best_departure_time(flight_log(spark, base_dir))


BEST_DEPARTURE_TIME_SQL = """
SELECT DEP_TIME AS dep_time, avg(DEP_DELAY) AS avg_dep_delay FROM flight_log
WHERE DEP_TIME IS NOT NULL AND NOT isnan(DEP_TIME) GROUP BY ALL
HAVING avg(DEP_DELAY) IS NOT NULL ORDER BY avg_dep_delay, dep_time LIMIT 1
"""


def peak_departure_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The departure hour with the highest mean delay."""
    return ranking.peak_departure_hour(flight_log(spark, base_dir))


PEAK_DEPARTURE_HOUR_SQL = f"""
SELECT {DEP_HOUR_SQL} AS departure_hour, avg(DEP_DELAY) AS avg_dep_delay FROM flight_log
WHERE {DEP_HOUR_SQL} IS NOT NULL GROUP BY ALL HAVING avg(DEP_DELAY) IS NOT NULL
ORDER BY avg_dep_delay DESC, departure_hour LIMIT 1
"""


def peak_arrival_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The arrival hour with the highest mean delay."""
    return ranking.peak_arrival_hour(flight_log(spark, base_dir))


PEAK_ARRIVAL_HOUR_SQL = f"""
SELECT {ARR_HOUR_SQL} AS arrival_hour, avg(ARR_DELAY) AS avg_arr_delay FROM flight_log
WHERE {ARR_HOUR_SQL} IS NOT NULL GROUP BY ALL HAVING avg(ARR_DELAY) IS NOT NULL
ORDER BY avg_arr_delay DESC, arrival_hour LIMIT 1
"""


def sorted_flight_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole flight history numbered in one total order, most delayed first."""
    order = [F.desc_nulls_last("DEP_DELAY"), F.asc("FLIGHT_ID")]
    return ranking.sort_rows(spark, flight_log(spark, base_dir), order)


SORTED_FLIGHT_LOG_SQL = f"""
SELECT {ALL_COLUMNS_SQL},
       row_number() OVER (ORDER BY DEP_DELAY DESC NULLS LAST, FLIGHT_ID) AS position
FROM flight_log
"""


def preview_flight_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first twenty rows by record id."""
    return ranking.preview(flight_log(spark, base_dir), 20, ["FLIGHT_ID"])


PREVIEW_FLIGHT_LOG_SQL = f"SELECT {ALL_COLUMNS_SQL} FROM flight_log ORDER BY FLIGHT_ID LIMIT 20"


def delay_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight labelled Minor, Moderate or Major."""
    return features.delay_severity(flight_log(spark, base_dir))


DELAY_SEVERITY_SQL = f"SELECT {ALL_COLUMNS_SQL}, {SEVERITY_SQL} AS delay_severity FROM flight_log"


def flight_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight with its departure and arrival hour."""
    return features.flight_hours(flight_log(spark, base_dir))


FLIGHT_HOURS_SQL = (f"SELECT {ALL_COLUMNS_SQL}, {DEP_HOUR_SQL} AS departure_hour, "
                    f"{ARR_HOUR_SQL} AS arrival_hour FROM flight_log")


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per month."""
    return metrics.approx_delay_quantiles(flight_log(spark, base_dir))


def arrival_delay_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS coefficients of arrival delay on distance, air time and departure delay."""
    df = flight_log(spark, base_dir)
    return regression.coefficients(spark, regression.fit_delay_model(df))


def arrival_delay_fit_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of the arrival delay model on its training rows."""
    df = flight_log(spark, base_dir)
    return regression.fit_quality(spark, regression.fit_delay_model(df))


def arrival_delay_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted arrival delay of every flight with known features."""
    df = flight_log(spark, base_dir)
    return regression.predictions(df, regression.fit_delay_model(df))


def carrier_on_time_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time arrival share and mean arrival delay per operator."""
    return metrics.carrier_on_time_performance(flight_log(spark, base_dir))


ON_TIME_SQL = ("count(ARR_DELAY) AS arrivals, count(*) FILTER (WHERE ARR_DELAY <= 15) AS on_time_arrivals, "
               "CASE WHEN count(ARR_DELAY) > 0 THEN (count(*) FILTER (WHERE ARR_DELAY <= 15)) / count(ARR_DELAY) END "
               "AS on_time_rate, avg(ARR_DELAY) AS avg_arr_delay")

CARRIER_ON_TIME_PERFORMANCE_SQL = f"""
SELECT CASE WHEN upper(trim(CARRIER, ' ')) <> '' THEN upper(trim(CARRIER, ' ')) END AS carrier,
       count(*) AS flights, {ON_TIME_SQL}
FROM flight_log GROUP BY ALL
"""


def airport_departure_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures, mean departure delay and delayed share per airport."""
    return metrics.airport_departure_delays(flight_log(spark, base_dir))


AIRPORT_DEPARTURE_DELAYS_SQL = """
SELECT ORIGIN AS origin, count(*) AS departures, avg(DEP_DELAY) AS avg_dep_delay,
       count(*) FILTER (WHERE DEP_DELAY > 15) AS delayed_departures,
       CASE WHEN count(DEP_DELAY) > 0 THEN (count(*) FILTER (WHERE DEP_DELAY > 15)) / count(DEP_DELAY) END
         AS delayed_share
FROM flight_log GROUP BY ALL
"""


def monthly_on_time_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time arrival share per calendar month."""
    return metrics.monthly_on_time_rate(flight_log(spark, base_dir))


MONTHLY_ON_TIME_RATE_SQL = f"""
SELECT CAST(year({READABLE_TS_SQL}) AS INTEGER) AS year, {MONTH_SQL} AS month, count(*) AS flights,
       {ON_TIME_SQL}
FROM flight_log WHERE {READABLE_TS_SQL} IS NOT NULL GROUP BY ALL
"""


def delay_by_day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights and mean delays per ISO weekday."""
    return metrics.delay_by_day_of_week(flight_log(spark, base_dir))


DELAY_BY_DAY_OF_WEEK_SQL = f"""
SELECT CAST(isodow({READABLE_TS_SQL}) AS INTEGER) AS day_of_week, count(*) AS flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay
FROM flight_log WHERE {READABLE_TS_SQL} IS NOT NULL GROUP BY ALL
"""


def route_delay_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty routes arriving latest compared with flights of the same distance."""
    return metrics.route_delay_outliers(flight_log(spark, base_dir))


ROUTE_DELAY_OUTLIERS_SQL = """
WITH rb AS (
  SELECT ORIGIN AS origin, DEST AS dest, CAST(floor(DISTANCE / 250) * 250 AS INTEGER) AS band_start,
         count(*) AS n, sum(ARR_DELAY) AS total
  FROM flight_log WHERE ARR_DELAY IS NOT NULL AND DISTANCE IS NOT NULL GROUP BY ALL),
b AS (SELECT band_start, sum(total) / sum(n) AS band_mean FROM rb GROUP BY band_start)
SELECT origin, dest, sum(n) AS flights, sum(total) / sum(n) AS avg_arr_delay,
       sum(n * band_mean) / sum(n) AS band_avg_arr_delay,
       sum(total) / sum(n) - sum(n * band_mean) / sum(n) AS excess_arr_delay
FROM rb JOIN b USING (band_start)
GROUP BY origin, dest HAVING sum(n) >= 30
ORDER BY excess_arr_delay DESC, origin, dest LIMIT 20
"""


def carrier_route_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each operator's share of the flights on each route."""
    return metrics.carrier_route_share(flight_log(spark, base_dir))


CARRIER_ROUTE_SHARE_SQL = """
WITH c AS (
  SELECT ORIGIN AS origin, DEST AS dest,
         CASE WHEN upper(trim(CARRIER, ' ')) <> '' THEN upper(trim(CARRIER, ' ')) END AS carrier,
         count(*) AS flights
  FROM flight_log GROUP BY ALL)
SELECT origin, dest, carrier, flights, sum(flights) OVER (PARTITION BY origin, dest) AS route_flights,
       flights / sum(flights) OVER (PARTITION BY origin, dest) AS share
FROM c
"""


def route_delay_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change in each route's mean arrival delay."""
    return metrics.route_delay_trend(flight_log(spark, base_dir))


ROUTE_DELAY_TREND_SQL = f"""
WITH m AS (
  SELECT ORIGIN AS origin, DEST AS dest, CAST(year({READABLE_TS_SQL}) AS INTEGER) AS year,
         {MONTH_SQL} AS month, count(*) AS flights, avg(ARR_DELAY) AS avg_arr_delay
  FROM flight_log WHERE {READABLE_TS_SQL} IS NOT NULL GROUP BY ALL)
SELECT *, avg_arr_delay - lag(avg_arr_delay) OVER (PARTITION BY origin, dest ORDER BY year, month)
         AS change
FROM m
"""


def arrival_delay_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the arrival delay model on each month, fitted to all earlier ones."""
    return backtest_arrival_delay(flight_log(spark, base_dir))


def delay_spillover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and their delay by how late the airport's hour before ran inbound."""
    return spillover.delay_spillover(flight_log(spark, base_dir))


DELAY_SPILLOVER_SQL = f"""
WITH legs AS (
  SELECT DISTINCT FLIGHT_ID, ORIGIN, DEST, DEP_DELAY, ARR_DELAY,
         date_diff('hour', TIMESTAMP '1970-01-01', date_trunc('day', {READABLE_TS_SQL})) + CAST(floor(DEP_TIME) AS BIGINT) AS left_hour,
         CASE WHEN NOT isnan(ARR_TIME) THEN date_diff('hour', TIMESTAMP '1970-01-01', date_trunc('day', {READABLE_TS_SQL}))
              + CAST(floor(ARR_TIME) AS BIGINT) + CASE WHEN ARR_TIME < DEP_TIME THEN 24 ELSE 0 END END AS reached_hour
  FROM flight_log WHERE {READABLE_TS_SQL} IS NOT NULL AND NOT isnan(DEP_TIME)),
inbound AS (SELECT DEST, reached_hour, avg(ARR_DELAY) AS delay FROM legs
            WHERE ARR_DELAY IS NOT NULL AND reached_hour IS NOT NULL GROUP BY ALL)
SELECT ORIGIN AS airport,
       CASE WHEN delay <= 15 THEN 'Minor' WHEN delay <= 30 THEN 'Moderate' WHEN delay > 30 THEN 'Major' END AS inbound_severity,
       count(*) AS departures, avg(DEP_DELAY) AS avg_dep_delay
FROM legs l LEFT JOIN inbound i ON i.DEST = l.ORIGIN AND i.reached_hour = l.left_hour - 1
WHERE DEP_DELAY IS NOT NULL GROUP BY ALL
"""


def arrival_delay_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flight's arrival delay as foreseen from earlier months."""
    return forecast.forecast_arrival_delay(flight_log(spark, base_dir))


def operator_delay_adjusted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean arrival delay per operator beside what its airports, months and hours lead one to expect."""
    return operator_delays.operator_delay_adjusted(flight_log(spark, base_dir))


def missed_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connections per airport and how many are missed."""
    return connections.missed_connections(flight_log(spark, base_dir))


MISSED_CONNECTIONS_SQL = f"""
WITH legs AS (
  SELECT DISTINCT FLIGHT_ID, ORIGIN, DEST, 60 * CAST(DEP_DELAY AS BIGINT) AS late_out, 60 * CAST(ARR_DELAY AS BIGINT) AS late_in,
         CAST(epoch(date_trunc('day', {READABLE_TS_SQL})) AS BIGINT) AS day,
         TRY_CAST(round(DEP_TIME * 3600) AS BIGINT) AS left_at, TRY_CAST(round(ARR_TIME * 3600) AS BIGINT) AS reached_at
  FROM flight_log
  WHERE {READABLE_TS_SQL} IS NOT NULL AND DEP_DELAY IS NOT NULL AND ARR_DELAY IS NOT NULL
    AND DEP_TIME BETWEEN 0 AND 24 AND ARR_TIME BETWEEN 0 AND 24 AND NOT isnan(DEP_TIME) AND NOT isnan(ARR_TIME)),
departed AS (SELECT *, day + ((left_at - late_out) % 86400 + 86400) % 86400 AS planned_departure FROM legs),
arrived AS (
  SELECT *, planned_departure + late_out AS departure,
         planned_departure + late_out + ((reached_at - planned_departure - late_out) % 86400 + 86400) % 86400 AS arrival
  FROM departed),
pairs AS (
  SELECT a.DEST AS airport, b.departure - a.arrival < 1800 AS missed
  FROM arrived a JOIN arrived b ON b.ORIGIN = a.DEST AND b.DEST <> a.ORIGIN
   AND b.planned_departure BETWEEN a.arrival - a.late_in + 3600 AND a.arrival - a.late_in + 10800)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM pairs GROUP BY airport
"""
