"""The backtest, the spillover and the table audit on small made-up tables."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from contrail.operators.backtest import backtest_arrival_delay
from contrail.operators.spillover import delay_spillover
from contrail.operators.status_audit import COUNTS, audit_table

FLIGHTS = ("FLIGHT_ID long, FL_DATE string, ORIGIN string, DEST string, DEP_DELAY int, ARR_DELAY int, AIR_TIME int, "
           "DISTANCE int, DEP_TIME double, ARR_TIME double")


def flights(count, seed=1):
    """Made-up legs of four months, with copies, gaps and dates that can't be read."""
    draw, rows = random.Random(seed), []
    for k in range(count):
        date = draw.choice(["2023-01-31", "2023-02-01", "2023-02-28 07:00:00", " 2024-02-29 ", "2024-03-01", "n/a", None, "2023-02-30"])
        left = draw.choice([0.0, 0.5, 22.9, 23.5, 24.0, draw.uniform(0, 24), math.nan, None])
        reached = draw.choice([0.2, 1.0, 23.99, 24.0, draw.uniform(0, 24), math.nan, None])
        delays = [draw.choice([None, 15, 30, draw.randint(-20, 200)]) for _ in range(2)]
        rows.append((k, date, draw.choice("ABC"), draw.choice("ABC"), *delays, draw.choice([None, draw.randint(30, 300)]),
                     draw.randint(100, 2500), left, reached))
    return rows + rows[:count // 10]


def readable(date):
    return date.strip()[:10] if date and date.strip() not in ("n/a", "2023-02-30") else None


def test_backtest_equals_separate_fits(spark):
    rows = flights(800)
    found = {(r.year, r.month): r for r in backtest_arrival_delay(spark.createDataFrame(rows, FLIGHTS)).collect()}
    months = defaultdict(list)
    for _, date, _, _, dep, arr, air, distance, _, _ in rows:
        if readable(date) and None not in (dep, arr, air, distance):
            months[int(readable(date)[:4]), int(readable(date)[5:7])].append((1, distance, air, dep, arr))
    assert set(found) == set(sorted(months)[1:])
    for month, row in found.items():
        earlier = np.array([r for m in months if m < month for r in months[m]], float)
        own = np.array(months[month], float)
        model = np.linalg.lstsq(earlier[:, :4], earlier[:, 4], rcond=None)[0]
        error = own[:, 4] - own[:, :4] @ model
        assert (row.training_flights, row.flights) == (len(earlier), len(own))
        assert row.rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-9)
        assert row.mae == pytest.approx(np.abs(error).mean(), rel=1e-9)
        assert row.baseline_mae == pytest.approx(np.abs(own[:, 4] - own[:, 3]).mean())


def test_months_without_a_unique_model_are_left_out(spark):
    def leg(k, month, dep, distance, air):
        return (k, f"2023-{month:02}-01", "A", "B", dep, dep + 1, air, distance, 1.0, 2.0)

    # Until April the air time is always a tenth of the distance; then one flight differs.
    rows = [leg(k, 1 + k % 3, k * k % 17, 100 * k, 10 * k) for k in range(30)] + [leg(30, 4, 3, 100, 11), leg(31, 5, 3, 100, 12)]
    found = backtest_arrival_delay(spark.createDataFrame(rows, FLIGHTS)).collect()
    assert [(r.year, r.month, r.training_flights, r.flights) for r in found] == [(2023, 5, 31, 1)]
    assert found[0].rmse == pytest.approx(0, abs=1e-9)
    assert backtest_arrival_delay(spark.createDataFrame(rows[:3], FLIGHTS)).collect() == []
    assert backtest_arrival_delay(spark.createDataFrame([], FLIGHTS)).collect() == []


def test_spillover_equals_brute_force_past_midnight_too(spark):
    rows = flights(900, seed=2)
    days = {d: n for n, d in enumerate(["2023-01-31", "2023-02-01"])} | {"2023-02-28": 28, "2024-02-29": 394, "2024-03-01": 395}
    legs = [(days[readable(r[1])] * 24, *r[2:6], *r[8:]) for r in set(rows) if readable(r[1]) and r[8] is not None and r[8] == r[8]]
    inbound = defaultdict(list)
    for day, _, dest, _, arr, left, reached in legs:
        if reached is not None and reached == reached and arr is not None:
            inbound[dest, day + math.floor(reached) + 24 * (reached < left)].append(arr)
    expected = defaultdict(list)
    for day, origin, _, dep, _, left, _ in legs:
        if dep is not None:
            late = inbound.get((origin, day + math.floor(left) - 1))
            mean = sum(late) / len(late) if late else None
            expected[origin, None if mean is None else "Minor" if mean <= 15 else "Moderate" if mean <= 30 else "Major"].append(dep)
    found = delay_spillover(spark.createDataFrame(rows, FLIGHTS)).collect()
    assert {(r.airport, r.inbound_severity): r.departures for r in found} == {k: len(v) for k, v in expected.items()}
    for row in found:
        delays = expected[row.airport, row.inbound_severity]
        assert row.avg_dep_delay == pytest.approx(sum(delays) / len(delays))
    assert delay_spillover(spark.createDataFrame([], FLIGHTS)).collect() == []


def test_audit_accounts_for_losses_copies_and_changes(spark):
    fields = "flight_number string, departure_city string, arrival_city string, departure_time timestamp_ntz, arrival_time timestamp_ntz, status string, gate string"
    position = "msg_partition int, msg_offset long"

    def row(part, offset, gate="A", *more):
        return (part, offset, f"F{offset}", None, "x", None, None, "ok", gate, *more)

    records = [row(0, k, "A", None) for k in range(10)] + [row(0, 3, "A", None), (0, 10, *[None] * 7, "malformed_json"),
               row(1, 0, None, None), row(1, 1, None, None), (3, 0, *[None] * 7, "bad_timestamp")]
    table = [row(0, 0), row(0, 1), row(0, 1), row(0, 1, "a"), row(0, 4, None), row(0, 6), row(0, 10), row(0, 50_000)[:1] + (7, *row(0, 7)[2:]),
             row(None, 5), row(None, None), row(0, None), row(2, 8), row(2, 8)]
    found = audit_table(spark.createDataFrame(records, f"{position}, {fields}, reject_reason string"),
                        spark.createDataFrame(table, f"{position}, {fields}"))
    counts = {r.msg_partition: tuple(r[c] for c in COUNTS) for r in found.collect()}
    assert counts == {
        # accepted, loaded, pending, lost, extra copies, differing, unexplained, unplaced
        0: (10, 5, 0, 5, 2, 2, 1, 1), 1: (2, 0, 2, 0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 1, 0, 1, 0),
        3: (0, 0, 0, 0, 0, 0, 0, 0), None: (0, 0, 0, 0, 0, 0, 0, 2)}
    assert all(accepted == loaded + pending + lost for accepted, loaded, pending, lost, *_ in counts.values())
