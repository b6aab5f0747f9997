"""Edge cases of the cleaning and metric operators on small built rows."""

import math

import pytest

from contrail.operators import cleaning, features, metrics, ranking

SCHEMA = ("FLIGHT_ID bigint, FL_DATE string, CARRIER string, ORIGIN string, DEST string, "
          "DEP_DELAY int, ARR_DELAY int, AIR_TIME int, DISTANCE int, DEP_TIME double, ARR_TIME double")


def flights(spark, rows):
    full = [tuple(list(r) + [None] * (11 - len(r))) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_null_counts_count_only_nulls(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (None, "", None), (None, " ", 1.0)],
                               "a int, b string, c double")
    got = {r[0]: r[1] for r in cleaning.null_counts(df).collect()}
    assert got == {"a": 2, "b": 1, "c": 1}
    empty = {r[0]: r[1] for r in cleaning.null_counts(df.limit(0)).collect()}
    assert empty == {"a": 0, "b": 0, "c": 0}


def test_impute_mean_keeps_types_and_truncates(spark):
    df = spark.createDataFrame([(1, -1, 1.0, 1.0, None), (2, -2, 2.0, 3.0, None),
                                (None, None, None, float("nan"), None), (None, None, None, None, None)],
                               "i int, n int, d double, nd double, z double")
    out = cleaning.impute_mean(df)
    assert out.schema == df.schema
    rows = out.collect()
    assert [r["i"] for r in rows] == [1, 2, 1, 1]
    assert [r["n"] for r in rows] == [-1, -2, -1, -1]
    assert [r["d"] for r in rows] == [1.0, 2.0, 1.5, 1.5]
    assert [r["nd"] for r in rows] == [1.0, 3.0, 2.0, 2.0]
    assert [r["z"] for r in rows] == [None] * 4
    assert cleaning.impute_mean(out).collect() == rows


def test_impute_mean_leaves_nan_when_nothing_is_present(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    rows = cleaning.impute_mean(df).collect()
    assert math.isnan(rows[0]["x"]) and rows[1]["x"] is None


def test_impute_constant_only_fills_null_strings(spark):
    df = spark.createDataFrame([("a", 1), ("", None), (None, 2)], "s string, n int")
    assert cleaning.impute_constant(df).collect() == [("a", 1), ("", None), ("Unknown", 2)]


def test_drop_null_rows_drops_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 1.0), (1, float("nan"))], "a int, b double")
    assert cleaning.drop_null_rows(df).collect() == [(1, 1.0)]


def test_drop_blank_dates(spark):
    df = flights(spark, [(i, d) for i, d in enumerate([None, "", " ", "x", "2024-03-05", "2024-03-05 "])])
    assert [r["FL_DATE"] for r in cleaning.drop_blank_dates(df).collect()] == ["x", "2024-03-05", "2024-03-05 "]


def test_split_date_time_pieces(spark):
    df = flights(spark, [(1, "2024-03-05 10:00:00"), (2, "2024-03-05"), (3, "2024-03-05 "),
                         (4, "   "), (5, None), (6, "")])
    got = [(r["date"], r["time"]) for r in cleaning.split_date_time(df).orderBy("FLIGHT_ID").collect()]
    assert got == [("2024-03-05", "10:00:00"), ("2024-03-05", None), ("2024-03-05", ""),
                   ("", ""), (None, None), ("", None)]


def test_drop_outliers_bound(spark):
    df = flights(spark, [(i, "d", "c", "o", "x", v) for i, v in enumerate([-500, 99, 100, 101, None])])
    assert [r["DEP_DELAY"] for r in cleaning.drop_outliers(df).collect()] == [-500, 99]


def test_cast_timestamp_readable_dates_only(spark):
    import datetime as dt
    texts = ["2024-03-05", " 2024-03-05 10:00:00 ", "", "not-a-date", "2024-02-30", "2024-06-31 10:00:00",
             "05/03/2024", "2024-03-05T10:00:00", "2024-03-05 10:00", None, "2024-03-05  10:00:00"]
    df = flights(spark, [(i, t) for i, t in enumerate(texts)])
    out = cleaning.cast_timestamp(df).orderBy("FLIGHT_ID")
    assert out.columns == df.columns
    assert dict(out.dtypes)["FL_DATE"] == "timestamp_ntz"
    got = [r["FL_DATE"] for r in out.collect()]
    assert got == [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 10)] + [None] * 9


def test_rename_is_case_insensitive_and_keeps_position(spark):
    df = flights(spark, [(1,)])
    out = cleaning.rename_columns(df, {"dep_delay": "departure_delay"})
    assert out.columns[5] == "departure_delay" and "DEP_DELAY" not in out.columns
    moved = cleaning.rename_columns(df, {"dep_delay": "departure_delay"}, keep_position=False)
    assert moved.columns == [c for c in df.columns if c != "DEP_DELAY"] + ["departure_delay"]


def test_quarantine_reasons(spark):
    df = flights(spark, [(1, None), (2, "  "), (3, "n/a"), (4, "2024-01-01 "), (5, "2024-02-30")])
    clean, quarantine = cleaning.quarantine_bad_dates(df)
    assert [r["FLIGHT_ID"] for r in clean.collect()] == [4]
    assert sorted(tuple(r) for r in quarantine.collect()) == [
        (1, None, "missing"), (2, "  ", "missing"), (3, "n/a", "unreadable"), (5, "2024-02-30", "unreadable")]


def test_severity_labels(spark):
    delays = [-5, 15, 16, 30, 31, 60, 61, None]
    df = flights(spark, [(i, "d", "c", "o", "x", v) for i, v in enumerate(delays)])
    got = [r["delay_severity"] for r in features.delay_severity(df).orderBy("FLIGHT_ID").collect()]
    assert got == ["Minor", "Minor", "Moderate", "Moderate", "Major", "Major", "Major", "Major"]
    counts = {r[0]: r[1] for r in metrics.severity_counts(df.limit(2)).collect()}
    assert counts == {"Minor": 2, "Moderate": 0, "Major": 0}


def test_flight_hours_truncate(spark):
    df = flights(spark, [(i, None, None, None, None, None, None, None, None, t, t)
                         for i, t in enumerate([0.5, 9.99, 24.0, None, float("nan")])])
    got = [r["departure_hour"] for r in features.flight_hours(df).orderBy("FLIGHT_ID").collect()]
    assert got == [0, 9, 24, None, None]


def test_correlation_edges(spark):
    one = spark.createDataFrame([(1, 2, 3, 4)], "DEP_DELAY int, ARR_DELAY int, AIR_TIME int, DISTANCE int")
    assert tuple(metrics.delay_correlations(one).first()) == (None, None)
    const = spark.createDataFrame([(1, 2, x, 5) for x in range(5)], one.schema)
    assert tuple(metrics.delay_correlations(const).first()) == (None, None)
    line = spark.createDataFrame([(x, 2 * x, x, 3 * x + 1) for x in range(5)], one.schema)
    r = metrics.delay_correlations(line).first()
    assert r[0] == pytest.approx(1.0) and r[1] == pytest.approx(1.0)


def test_months_pool_years(spark):
    df = flights(spark, [(1, "2023-01-05", None, None, None, 10), (2, "2024-01-07", None, None, None, 20)])
    assert [tuple(r) for r in metrics.delays_by_month(df).collect()] == [(1, 15.0, None)]


def test_longest_flight_ties_and_empty(spark):
    df = flights(spark, [(7, None, None, None, None, 1, 2, 300, 10), (3, None, None, None, None, 5, 6, 300, 20)])
    assert tuple(ranking.longest_flight(df).first()) == (3, 300, 20, 5, 6)
    assert ranking.longest_flight(df.limit(0)).count() == 0


def test_best_time_ignores_unknown_delays(spark):
    df = flights(spark, [(1, None, None, None, None, None, None, None, None, 5.0),
                         (2, None, None, None, None, 7, None, None, None, 6.0)])
    assert tuple(ranking.best_departure_time(df).first()) == (6.0, 7.0)


def test_peak_hour_is_highest_mean_not_busiest(spark):
    rows = [(i, None, None, None, None, 1, None, None, None, 8.5) for i in range(3)]
    rows.append((9, None, None, None, None, 50, None, None, None, 9.1))
    assert tuple(ranking.peak_departure_hour(flights(spark, rows)).first()) == (9, 50.0)


def test_top_delayed_flights_with_many_copies(spark):
    # A flight copied many times must not crowd out other flights.
    rows = [(1, "d", "C", "A", "B", 0, 500)] * 50 + [(i, "d", "C", "A", "B", 0, 100 - i) for i in range(2, 10)]
    df = flights(spark, rows)
    got = ranking.top_delayed_flights(df, k=5).collect()
    assert [r["flight_id"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]


def test_repartitioning_changes_no_result(spark, odd):
    from contrail.plans.history import flight_log
    df = flight_log(spark, odd)
    a = sorted(map(tuple, metrics.route_delay_stats(df).collect()), key=str)
    b = sorted(map(tuple, metrics.route_delay_stats(df.repartition(13, "FLIGHT_ID")).collect()), key=str)
    assert a == b


def test_one_pass_profile_equals_separate_passes(spark, odd):
    from contrail.plans.history import flight_log
    df = flight_log(spark, odd)
    counts, means = cleaning.profile_and_means(df)
    assert counts == {r[0]: r[1] for r in cleaning.null_counts(df).collect()}
    assert means == cleaning.column_means(df, cleaning.numeric_columns(df))
