"""Each operator's arrival delay beside what its airports, months and hours lead one to expect."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import readable_date_time
from contrail.operators.connections import DAY, clock_seconds
from contrail.schemas import ARR_DELAY, DEP_DELAY, DEP_TIME, DEST, FL_DATE, FLIGHT_ID, ORIGIN
from contrail.session import checkpoint_root


def least_squares(pairs: list, size: int) -> np.ndarray:
    """Effects that fit best, from ``(i, j, flights, delay)`` for each two levels with flights in common.

    Effects needn't be unique (each flight has one level of every factor, so some sums of
    columns are equal); those of least size are taken, and fitted values don't depend on it.
    """
    matrix, right = np.zeros((size, size)), np.zeros(size)
    for i, j, flights, delay in pairs:
        matrix[i, j] = matrix[j, i] = flights
        if i == j:
            right[i] = delay
    scale = 1 / np.sqrt(matrix.diagonal())
    values, vectors = np.linalg.eigh(matrix * np.outer(scale, scale))
    kept = values > 1e-11 * size
    return scale * (vectors[:, kept] @ ((vectors[:, kept].T @ (scale * right)) / values[kept]))


def operator_delay_adjusted(df: DataFrame) -> DataFrame:
    """Flights, mean arrival delay and mean expected arrival delay per operator.

    The expected delay is the least squares fit of the arrival delay to an intercept and an
    effect for each origin, destination, month of the year and planned hour of departure.

    The fit needs only how many flights each two levels have in common. Spark counts these; the
    driver solves a system with one row per airport and role, month and hour, however many
    flights there are. The intercept has no row of its own: each flight has one month, so it is
    part of the months' effects. The means per operator follow from its flights per level.

    The operator is counted as one more level of a flight, so all counts come from one pass
    over the flights. They are written to the checkpoint folder, and all else is read from there.
    """
    planned = F.pmod(clock_seconds(DEP_TIME) - F.col(DEP_DELAY).cast("bigint") * 60, F.lit(DAY))
    date = readable_date_time(FL_DATE)
    name = F.upper(F.trim("CARRIER"))
    legs = (df.select(FLIGHT_ID, FL_DATE, "CARRIER", ORIGIN, DEST, DEP_DELAY, ARR_DELAY, DEP_TIME).distinct()
            .where(date.isNotNull() & F.col(DEP_DELAY).isNotNull() & F.col(ARR_DELAY).isNotNull() & F.col(DEP_TIME).between(0, 24)))
    factors = {"carrier": F.coalesce(name, F.lit("")), "origin": F.col(ORIGIN), "dest": F.col(DEST),
               "month": F.month(date), "hour": F.floor(planned / 3600)}
    levels = legs.select(*[F.concat(F.lit(f"{factor} "), value).alias(factor) for factor, value in factors.items()],
                         F.col(ARR_DELAY).cast("bigint").alias("delay"))
    both = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in combinations(factors, 2)])
    checkpoint_root(df.sparkSession)
    counts = (levels.select(F.inline(both), "delay").groupBy("a", "b")
              .agg(F.count("*").alias("flights"), F.sum("delay").alias("delay")).checkpoint())
    of_carrier = F.col("a").startswith("carrier ")
    single = counts.where(of_carrier).groupBy("b").agg(F.sum("flights").alias("flights"), F.sum("delay").alias("delay"))
    pairs = counts.where(~of_carrier).union(single.select("b", "b", "flights", "delay")).collect()

    number = {name: k for k, name in enumerate(sorted({pair.b for pair in pairs}))}
    effects = least_squares([(number[a], number[b], flights, delay) for a, b, flights, delay in pairs], len(number)) if pairs else []
    fitted = df.sparkSession.createDataFrame([(name, float(effects[k])) for name, k in number.items()], "b string, effect double")
    once = F.col("b").startswith("month ")
    return (counts.where(of_carrier).join(fitted, "b").groupBy("a")
            .agg(F.sum(F.when(once, F.col("flights"))).alias("flights"), F.sum(F.when(once, F.col("delay"))).alias("delay"),
                 F.sum(F.col("effect") * F.col("flights")).alias("expected"))
            .select(F.nullif(F.substring("a", len("carrier ") + 1, 2**31 - 1), F.lit("")).alias("carrier"), "flights",
                    (F.col("delay") / F.col("flights")).alias("avg_arr_delay"),
                    (F.col("expected") / F.col("flights")).alias("expected_arr_delay")))
