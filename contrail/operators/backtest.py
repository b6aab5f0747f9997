"""Test the arrival delay model on months it has not seen."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import readable_date_time
from contrail.operators.regression import FEATURES, TARGET
from contrail.schemas import DEP_DELAY, FL_DATE

TERMS = ("one", *FEATURES)


def solve(matrix: list[list[int]], right: list[int]) -> list[Fraction] | None:
    """The one solution of a system of linear equations, exactly; None if there isn't just one."""
    rows = [[Fraction(x) for x in (*row, value)] for row, value in zip(matrix, right, strict=True)]
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i, row in enumerate(rows):
            if i != k:
                rows[i] = [x - row[k] * y for x, y in zip(row, rows[k], strict=True)]
    return [row[-1] for row in rows]


def backtest_arrival_delay(df: DataFrame) -> DataFrame:
    """Errors of each month's predictions by the model fitted to all earlier months.

    The model is the least squares fit of the arrival delay on distance, air time and
    departure delay. Only rows with a readable date and whole numbers in all four columns
    count. One row per calendar month with such rows, unless the earlier months leave
    the model open. ``baseline_mae`` is the error of taking the departure delay itself.

    The sums that determine a fit add up over months. So one scan finds each month's sums,
    the models follow from a few numbers per month, and a second scan takes the errors.
    """
    date = readable_date_time(FL_DATE)
    rows = df.select(F.year(date).alias("year"), F.month(date).alias("month"), F.lit(1).cast("bigint").alias("one"),
                     *[F.col(name).cast("bigint").alias(name) for name in (*FEATURES, TARGET)]).dropna()
    pairs = [(a, b) for i, a in enumerate(TERMS) for b in (*TERMS[i:], TARGET)]
    sums = rows.groupBy("year", "month").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs])

    total, models = dict.fromkeys(pairs, 0), []
    for month in sums.orderBy("year", "month").collect():
        matrix = [[total[(a, b) if (a, b) in total else (b, a)] for b in TERMS] for a in TERMS]
        model = solve(matrix, [total[a, TARGET] for a in TERMS])
        if model:
            models.append((month.year, month.month, total["one", "one"], [float(x) for x in model]))
        total = {pair: total[pair] + month["*".join(pair)] for pair in pairs}
    fitted = df.sparkSession.createDataFrame(
        models, "year int, month int, training_flights bigint, model array<double>")

    prediction = sum((F.col("model")[k] * F.col(name) for k, name in enumerate(TERMS)), F.lit(0.0))
    error = F.col(TARGET) - prediction
    return (rows.join(F.broadcast(fitted), ["year", "month"]).groupBy("year", "month", "training_flights")
            .agg(F.count("*").alias("flights"), F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg(F.abs(error)).alias("mae"), F.avg(F.abs(F.col(TARGET) - F.col(DEP_DELAY))).alias("baseline_mae")))
