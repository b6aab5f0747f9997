"""Forecasts and fair comparisons on small made-up tables, against plain versions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from contrail.operators.connections import count_connections, missed_connections
from contrail.operators.forecast import forecast_arrival_delay
from contrail.operators.operator_delays import operator_delay_adjusted
from tests.test_forecast_and_audit import readable

LEGS = ("FLIGHT_ID long, FL_DATE string, CARRIER string, ORIGIN string, DEST string, DEP_DELAY int, ARR_DELAY int, "
        "DEP_TIME double")


def made_up_legs(count, seed=3):
    """Legs between two groups of airports that no flight connects, so that effects aren't unique."""
    draw, rows = random.Random(seed), []
    for k in range(count):
        airports = draw.choice(["ABC", "XY"])
        rows.append((k, draw.choice(["2023-01-31", "2023-02-01", "2024-02-29", "2024-03-01 05:00:00", "n/a", None]),
                     draw.choice(["aa", "AA ", "BB", " ", None]), draw.choice(airports), draw.choice(airports),
                     draw.choice([None, 5, 30, -10, 1500]), draw.choice([None, draw.randint(-20, 200)]),
                     draw.choice([None, float("nan"), 0.0, 24.0, draw.uniform(0, 24)])))
    return rows + rows[:count // 10]


def test_expected_delays_equal_least_squares(spark):
    rows = made_up_legs(900)
    found = {row.carrier: row for row in operator_delay_adjusted(spark.createDataFrame(rows, LEGS)).collect()}
    legs = [row for row in dict.fromkeys(rows[:900]) if readable(row[1]) and None not in (row[5], row[6], row[7]) and 0 <= row[7] <= 24]
    levels = [("all", "O" + o, "D" + d, "M" + readable(date)[5:7], f"H{(round(left * 3600) - late * 60) % 86400 // 3600}")
              for _, date, _, o, d, late, _, left in legs]
    columns = sorted({name for row in levels for name in row})
    matrix = np.array([[name in row for name in columns] for row in levels], float)
    delays = np.array([row[6] for row in legs], float)
    fitted = matrix @ np.linalg.lstsq(matrix, delays, rcond=None)[0]
    carriers = np.array([(row[2] or "").strip().upper() for row in legs])
    assert {carrier or "" for carrier in found} == set(carriers)
    for carrier, row in found.items():
        own = carriers == (carrier or "")
        assert row.flights == own.sum()
        assert row.avg_arr_delay == pytest.approx(delays[own].mean())
        assert row.expected_arr_delay == pytest.approx(fitted[own].mean(), abs=1e-7)


def test_operators_are_compared_in_one_pass_over_the_flights(spark):
    # Whatever is left to compute reads the counts, not the flights.
    found = operator_delay_adjusted(spark.createDataFrame(made_up_legs(50), LEGS))
    assert "FLIGHT_ID" not in found._jdf.queryExecution().analyzed().toString()


def test_comparison_and_forecast_of_nothing(spark):
    nothing = spark.createDataFrame([], LEGS)
    assert operator_delay_adjusted(nothing).collect() == forecast_arrival_delay(nothing).collect() == []


def test_forecast_uses_earlier_months_only(spark):
    rows = made_up_legs(600)
    found = {row.flight_id: row for row in forecast_arrival_delay(spark.createDataFrame(rows, LEGS), weight=10).collect()}
    legs = [row for row in rows[:600] if readable(row[1])]
    want = {}
    for leg in legs:
        earlier = [row for row in legs if row[6] is not None and readable(row[1])[:7] < readable(leg[1])[:7]]
        if earlier:
            route = [row[6] for row in earlier if row[3:5] == leg[3:5]]
            mean = sum(row[6] for row in earlier) / len(earlier)
            want[leg[0]] = (sum(route) + 10 * mean) / (len(route) + 10)
    assert set(found) == set(want)
    assert all(found[k].predicted_arr_delay == pytest.approx(want[k]) for k in want)


def test_forecast_finds_delays_that_depend_on_the_route(spark):
    rows = [(k, f"2023-0{1 + k % 2}-01", None, "AB"[k // 2 % 2], "C", 0, 100 * (k // 2 % 2), 1.0) for k in range(4400)]
    errors = [row.arr_delay - row.predicted_arr_delay for row in forecast_arrival_delay(spark.createDataFrame(rows, LEGS)).collect()]
    assert len(errors) == 2200 and np.sqrt(np.mean(np.square(errors))) < 25


def test_connections_equal_all_pairs():
    # Arrivals and departures made up for this test: few airports, and times close to each other.
    draw = np.random.default_rng(5)
    airport, partner = draw.choice(["A", "B", "C"], (2, 700))
    planned, arrives = draw.integers(-20_000, 20_000, 700), draw.random(700) < 0.5
    real = planned + 60 * draw.choice([-10, 0, 30, 200, 1900], 700)
    visits = {"airport": airport, "partner": partner, "planned": planned, "real": real, "arrives": arrives}
    found = {row["airport"]: (row["connections"], row["missed"]) for row in count_connections(pa.table(visits), 3600, 10_800, 1800).to_pylist()}
    gap, left = (times[None, :] - times[:, None] for times in (planned, real))
    pairs = (arrives[:, None] & ~arrives & (airport[:, None] == airport) & (partner[:, None] != partner) & (gap >= 3600) & (gap <= 10_800))
    assert found == {name: (pairs[airport == name].sum(), (pairs & (left < 1800))[airport == name].sum()) for name in "ABC"}


def test_connections_are_counted_without_pairing_legs(spark):
    found = missed_connections(spark.createDataFrame([], f"{LEGS}, ARR_TIME double"))
    assert "Join" not in found._jdf.queryExecution().analyzed().toString()
    assert found.collect() == []


def test_connections_count_each_leg_once(spark):
    # Made-up legs: a copy, an id used again on another day, and legs without date or airport.
    first = (1, "2024-01-01", None, "A", "B", 0, 0, 10.0, 11.0)
    rows = [first, first, (2, "2024-01-01 07:00:00", "AA", "B", "C", 0, 0, 12.5, 13.5),
            (1, "2024-01-02", None, "A", "B", 0, 80, 10.0, 12.25), (3, "2024-01-02", None, "B", "C", 0, 0, 12.5, 13.5),
            (4, None, None, "B", "C", 0, 0, 12.5, 13.5), (5, "2024-01-01", None, None, "B", 0, 0, 10.0, 11.0)]
    found = missed_connections(spark.createDataFrame(rows, f"{LEGS}, ARR_TIME double"))
    assert [tuple(row) for row in found.collect()] == [("B", 2, 1, 0.5)]
    shuffled = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffled and not any(name in line for line in shuffled for name in ("FL_DATE", "DEP_TIME", "ARR_TIME"))
