"""Arrival delay model: ordinary least squares on the feature table.

Spark ML's normal-equation solver sums the small Gram matrix of the features
on the executors (one pass, tree-aggregated) and solves it on the driver, so
the fit is exact and its cost grows only with the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import AIR_TIME, ARR_DELAY, DEP_DELAY, DISTANCE, FLIGHT_ID

FEATURES = (DISTANCE, AIR_TIME, DEP_DELAY)
TARGET = ARR_DELAY
TERM_NAMES = ("intercept", "distance", "air_time", "dep_delay")


@dataclass
class DelayModel:
    model: LinearRegressionModel
    rows: int


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def training_rows(df: DataFrame) -> DataFrame:
    """Rows where the target and all features are known, copies counted."""
    cond = F.lit(True)
    for c in FEATURES + (TARGET,):
        cond = cond & F.col(c).isNotNull()
    return df.select(*FEATURES, TARGET).where(cond)


def fit_delay_model(df: DataFrame, min_rows: int = 4) -> DelayModel | None:
    """OLS of arrival delay on distance, air time and departure delay, with
    an intercept and no scaling or regularisation. None when fewer than
    ``min_rows`` rows qualify."""
    rows = training_rows(df)
    n = rows.count()
    if n < min_rows:
        return None
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, fitIntercept=True,
                          regParam=0.0, elasticNetParam=0.0, standardization=False,
                          solver="normal")
    return DelayModel(lr.fit(_assembled(rows)), n)


def coefficients(spark: SparkSession, fitted: DelayModel | None) -> DataFrame:
    """``(term, coefficient)``: the intercept and one row per feature."""
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    if fitted is None:
        return spark.createDataFrame([], schema)
    values = [float(fitted.model.intercept)] + [float(v) for v in fitted.model.coefficients]
    return spark.createDataFrame(list(zip(TERM_NAMES, values)), schema)


def fit_quality(spark: SparkSession, fitted: DelayModel | None) -> DataFrame:
    """``(rows, rmse, mae, r2)`` of the model on its own training rows."""
    schema = T.StructType([T.StructField("rows", T.LongType()), T.StructField("rmse", T.DoubleType()),
                           T.StructField("mae", T.DoubleType()), T.StructField("r2", T.DoubleType())])
    if fitted is None:
        return spark.createDataFrame([], schema)
    s = fitted.model.summary
    return spark.createDataFrame(
        [(int(fitted.rows), float(s.rootMeanSquaredError), float(s.meanAbsoluteError), float(s.r2))],
        schema)


def predictions(df: DataFrame, fitted: DelayModel | None) -> DataFrame:
    """``(flight_id, predicted_arr_delay)`` for every row with all features
    known; the arrival delay itself may be missing."""
    known = df.select(FLIGHT_ID, *FEATURES).where(
        F.col(DISTANCE).isNotNull() & F.col(AIR_TIME).isNotNull() & F.col(DEP_DELAY).isNotNull())
    if fitted is None:
        return known.select(F.col(FLIGHT_ID).alias("flight_id"),
                            F.lit(None).cast("double").alias("predicted_arr_delay")).limit(0)
    coef = fitted.model.coefficients
    pred = F.lit(float(fitted.model.intercept))
    for name, value in zip(FEATURES, coef):
        pred = pred + F.lit(float(value)) * F.col(name).cast("double")
    return known.select(F.col(FLIGHT_ID).alias("flight_id"), pred.alias("predicted_arr_delay"))
