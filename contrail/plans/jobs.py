"""Batch jobs over the flight history that write their results.

Each job reads ``flight_log`` with the file's own schema, writes its tables
under an output folder and returns what it wrote, read back from storage.
The ``*_job`` functions take explicit paths; the two-argument forms run the
job in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import cleaning, features, metrics
from contrail.plans.history import IMPUTE_MEAN_SQL, READABLE_TS_SQL
from contrail.session import work_dir
from contrail.sources.report import export_report, section_dir
from contrail.sources.tables import scan_parquet, table_path
from contrail.streaming.flight_table import FlightTable, load_flights
from contrail.streaming.runner import run_to_end

log = logging.getLogger(__name__)

FLIGHT_LOG = "flight_log"


def clean_history_job(spark: SparkSession, source: str, output: str) -> dict[str, DataFrame]:
    """Profile NULLs, fill gaps by column mean or 'Unknown', split the date
    text into date and time, and write the cleaned table.

    Writes ``<output>/null_counts`` (the profile, taken before filling) and
    ``<output>/cleaned``. The profile and the means come from one aggregate
    over the whole table, and the fill is a single narrow pass: two scans.
    """
    raw = scan_parquet(spark, source)
    counts, means = cleaning.profile_and_means(raw)
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("null_count", T.LongType())])
    spark.createDataFrame(list(counts.items()), schema).coalesce(1) \
        .write.mode("overwrite").parquet(f"{output}/null_counts")
    for name, n in counts.items():
        if n:
            log.info("column %s holds %d NULLs", name, n)
    cleaned = (raw.transform(cleaning.impute_mean, means=means)
               .transform(cleaning.impute_constant)
               .transform(cleaning.split_date_time))
    cleaned.write.mode("overwrite").parquet(f"{output}/cleaned")
    return {"null_counts": spark.read.parquet(f"{output}/null_counts"),
            "cleaned": spark.read.parquet(f"{output}/cleaned")}


def clean_flight_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history cleaning job; returns the cleaned table as written."""
    out = work_dir(spark, "clean_flight_log")
    return clean_history_job(spark, table_path(base_dir, FLIGHT_LOG), out)["cleaned"]


CLEAN_FLIGHT_LOG_SQL = f"""
WITH filled AS ({IMPUTE_MEAN_SQL})
SELECT FLIGHT_ID, coalesce(FL_DATE, 'Unknown') AS FL_DATE, coalesce(CARRIER, 'Unknown') AS CARRIER,
       coalesce(ORIGIN, 'Unknown') AS ORIGIN, coalesce(DEST, 'Unknown') AS DEST,
       DEP_DELAY, ARR_DELAY, AIR_TIME, DISTANCE, DEP_TIME, ARR_TIME,
       string_split(coalesce(FL_DATE, 'Unknown'), ' ')[1] AS date,
       string_split(coalesce(FL_DATE, 'Unknown'), ' ')[2] AS time
FROM filled
"""


REPORT_SECTIONS = ("Extreme Departure Delay", "Extreme Arrival Delay")
_SECTION_SCHEMA = T.StructType([T.StructField("max_delay", T.IntegerType()),
                                T.StructField("min_delay", T.IntegerType())])


def delay_report_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compute the delay extremes in one scan and export them as two named
    sections, each a CSV dataset with a header row and no index column.

    Returns ``(section, max_delay, min_delay)`` read back from the export.
    """
    from contrail.session import checkpoint_root

    checkpoint_root(spark)
    report = metrics.delay_extremes_report(scan_parquet(spark, source)).checkpoint(eager=True)
    sections = {name: report.where(F.col("section") == name).select("max_delay", "min_delay")
                for name in REPORT_SECTIONS}
    export_report(sections, output, fmt="csv")
    back = [spark.read.schema(_SECTION_SCHEMA).option("header", True)
            .csv(f"{output}/{section_dir(name)}").select(F.lit(name).alias("section"), "*")
            for name in REPORT_SECTIONS]
    return back[0].unionByName(back[1])


def delay_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delay report job; returns the two exported sections."""
    out = work_dir(spark, "delay_report_export")
    return delay_report_job(spark, table_path(base_dir, FLIGHT_LOG), out)


DELAY_REPORT_EXPORT_SQL = """
SELECT 'Extreme Departure Delay' AS section, max(DEP_DELAY) AS max_delay, min(DEP_DELAY) AS min_delay
FROM flight_log
UNION ALL
SELECT 'Extreme Arrival Delay' AS section, max(ARR_DELAY) AS max_delay, min(ARR_DELAY) AS min_delay
FROM flight_log
"""


def dedupe_flight_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flight history with each leg once; return the written table."""
    out = work_dir(spark, "dedupe_flight_log")
    cleaning.dedupe_flights(scan_parquet(spark, table_path(base_dir, FLIGHT_LOG))) \
        .write.mode("overwrite").parquet(f"{out}/flights")
    return spark.read.parquet(f"{out}/flights")


DEDUPE_FLIGHT_LOG_SQL = "SELECT DISTINCT ON (FLIGHT_ID) * FROM flight_log"


def quarantine_bad_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write rows with a readable date to the clean table and the rest, with
    a reason, to the quarantine; return the quarantine."""
    out = work_dir(spark, "quarantine_bad_dates")
    clean, quarantine = cleaning.quarantine_bad_dates(
        scan_parquet(spark, table_path(base_dir, FLIGHT_LOG)))
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


QUARANTINE_BAD_DATES_SQL = f"""
SELECT FLIGHT_ID AS flight_id, FL_DATE AS fl_date,
       CASE WHEN FL_DATE IS NULL OR trim(FL_DATE, ' ') = '' THEN 'missing' ELSE 'unreadable' END AS reason
FROM flight_log WHERE ({READABLE_TS_SQL}) IS NULL
"""


def delay_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the arrival delay feature table; return it as written."""
    out = work_dir(spark, "delay_features")
    features.delay_features(scan_parquet(spark, table_path(base_dir, FLIGHT_LOG))) \
        .write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


DELAY_FEATURES_SQL = """
SELECT DISTANCE AS distance, AIR_TIME AS air_time, DEP_DELAY AS dep_delay, ARR_DELAY AS arr_delay
FROM flight_log
"""


def load_flight_history(stream: DataFrame, work: str) -> DataFrame:
    """Load all deliveries of flight legs in ``stream`` and open the table ``flight`` to SQL."""
    table = FlightTable(f"{work}/flight", stream.schema)
    run_to_end(load_flights(stream, table, f"{work}/quarantine", f"{work}/checkpoint"))
    return table.open_to_sql(stream.sparkSession)


LOAD_FLIGHT_HISTORY_SQL = f"""
SELECT DISTINCT *, CAST({READABLE_TS_SQL} AS DATE) AS flight_date FROM flight_log WHERE {READABLE_TS_SQL} IS NOT NULL
"""
