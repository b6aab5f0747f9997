"""Zoneless times keep their value in a session zone that skips some of them."""

import datetime as dt

import pytest

from contrail.functions.dates import readable_date_time, readable_message_time
from contrail.operators import status_analytics
from contrail.operators.messages import encode_status
from contrail.schemas import STATUS_FIELDS, STATUS_TIME_FIELDS

SKIPPED = dt.datetime(2024, 3, 10, 2, 45)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_encoding_keeps_a_skipped_time(new_york):
    schema = ", ".join(f"{n} {'timestamp_ntz' if n in STATUS_TIME_FIELDS else 'string'}" for n in STATUS_FIELDS)
    row = tuple(SKIPPED if n in STATUS_TIME_FIELDS else "x" for n in STATUS_FIELDS)
    assert "2024-03-10 02:45:00" in encode_status(new_york.createDataFrame([row], schema)).first()["value"]


def test_hours_changes_and_lateness_keep_skipped_times(new_york):
    times = [dt.datetime(2024, 3, 10, 1, 59), SKIPPED, dt.datetime(2024, 3, 10, 3, 5)]
    rows = [("F1", 0, k, t, s) for k, (t, s) in enumerate(zip(times, ("on time", "late", "on time"), strict=True))]
    records = new_york.createDataFrame(
        rows, "flight_number string, msg_partition int, msg_offset long, msg_ts timestamp_ntz, status string")
    hours = {r["window_start"].hour for r in status_analytics.status_counts_per_hour(records).collect()}
    assert hours == {1, 2, 3}
    changes = status_analytics.status_change_events(records).orderBy("msg_ts").collect()
    assert [c["previous_status"] for c in changes] == [None, "on time", "late"]
    late = records.withColumn("msg_offset", 10 - records["msg_offset"])
    assert status_analytics.late_records(late).first()["max_lateness_seconds"] == 3960


def test_a_final_newline_makes_a_time_unreadable(spark):
    rows = spark.createDataFrame([("2024-03-05\n", "2024-03-05 10:00:00\n")], "a string, b string")
    assert tuple(rows.select(readable_date_time("a"), readable_message_time("b")).first()) == (None, None)
