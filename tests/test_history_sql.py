"""Each flight history query equals its reference SQL run in DuckDB."""

import math
from collections import Counter

import duckdb
import pytest

from contrail.plans import history, sql

PAIRS = {name[:-4].lower(): getattr(history, name) for name in dir(history)
         if name.endswith("_SQL") and hasattr(history, name[:-4].lower())}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def duck(base):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flight_log AS SELECT * FROM read_parquet('{base}/flight_log.parquet')")
    return con


def same(spark_df, rel):
    got = Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    return spark_df.columns == rel.columns and got == want


def test_every_query_has_sql():
    assert len(PAIRS) >= 35


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_query_equals_sql(spark, request, name, table):
    base = request.getfixturevalue(table)
    assert same(getattr(history, name)(spark, base), duck(base).sql(PAIRS[name]))


def test_sql_answers_equal_dataframe_answers(spark, odd):
    monthly = sql.sql_monthly_departure_delay(spark, odd).collect()
    frame = history.delays_by_month(spark, odd).select("month", "avg_dep_delay").collect()
    assert monthly == frame
    assert sql.sql_avg_delays(spark, odd).collect() == history.avg_delays(spark, odd).collect()


def test_caller_query_equals_sql(spark, odd):
    assert same(sql.carrier_delays(spark, odd), duck(odd).sql(sql.CARRIER_DELAYS_DUCKDB_SQL))


def test_ordered_results_come_in_key_order(spark, odd):
    months = [r["month"] for r in history.delays_by_month(spark, odd).collect()]
    assert months[0] is None and months[1:] == sorted(months[1:])
    dist = [r["distance"] for r in history.delay_by_distance(spark, odd).collect() if r["distance"] is not None]
    assert dist == sorted(dist)


def test_sorted_positions_are_dense_and_ordered(spark, sf001):
    rows = history.sorted_flight_log(spark, sf001).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-(r["DEP_DELAY"]) if r["DEP_DELAY"] is not None else math.inf, r["FLIGHT_ID"]) for r in rows]
    assert keys == sorted(keys)
