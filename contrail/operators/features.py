"""Derived columns: severity classes, hours and the model feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import decimal_hour
from contrail.functions.labels import severity_label
from contrail.schemas import AIR_TIME, ARR_DELAY, ARR_TIME, DEP_DELAY, DEP_TIME, DISTANCE


def delay_severity(df: DataFrame, delay: str = DEP_DELAY, minor: int = 15,
                   moderate: int = 30, null_label: str = "Major") -> DataFrame:
    """Add ``delay_severity``: Minor up to ``minor`` minutes late (early flights
    included), Moderate up to ``moderate``, Major beyond or when unknown."""
    return df.withColumn("delay_severity", severity_label(delay, minor, moderate, null_label))


def flight_hours(df: DataFrame, dep_time: str = DEP_TIME, arr_time: str = ARR_TIME) -> DataFrame:
    """Add ``departure_hour`` and ``arrival_hour``: decimal-hour times truncated
    toward zero (24.0 stays 24)."""
    return df.withColumns({"departure_hour": decimal_hour(dep_time),
                           "arrival_hour": decimal_hour(arr_time)})


def delay_features(df: DataFrame) -> DataFrame:
    """The feature table for predicting arrival delay: ``distance``,
    ``air_time`` and ``dep_delay`` with the target ``arr_delay``, as stored."""
    return df.select(F.col(DISTANCE).alias("distance"), F.col(AIR_TIME).alias("air_time"),
                     F.col(DEP_DELAY).alias("dep_delay"), F.col(ARR_DELAY).alias("arr_delay"))
