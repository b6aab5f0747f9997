"""Jobs, SQL answers and the topic landing equal their reference SQL in DuckDB."""

import math
from collections import Counter

import duckdb
import pytest

from contrail.plans import jobs, sql, status

TABLES = ("flight_log", "status_feed", "status_store", "status_updates")

CASES = {
    "clean_flight_log": (jobs.clean_flight_log, jobs.CLEAN_FLIGHT_LOG_SQL),
    "delay_report_export": (jobs.delay_report_export, jobs.DELAY_REPORT_EXPORT_SQL),
    "dedupe_flight_log": (jobs.dedupe_flight_log, jobs.DEDUPE_FLIGHT_LOG_SQL),
    "quarantine_bad_dates": (jobs.quarantine_bad_dates, jobs.QUARANTINE_BAD_DATES_SQL),
    "delay_features": (jobs.delay_features, jobs.DELAY_FEATURES_SQL),
    "sql_monthly_departure_delay": (sql.sql_monthly_departure_delay, sql.SQL_MONTHLY_DEPARTURE_DELAY_SQL),
    "sql_table_schema": (sql.sql_table_schema, sql.SQL_TABLE_SCHEMA_SQL),
    "catalog_context": (sql.catalog, sql.CATALOG_CONTEXT_SQL),
    "read_status_feed": (status.read_status_feed, status.READ_STATUS_FEED_SQL),
    "flatten_status": (status.flatten_status, status.FLATTEN_STATUS_SQL),
    "status_reject_summary": (status.status_reject_summary, status.STATUS_REJECT_SUMMARY_SQL),
    "rejected_status": (status.rejected_status, status.REJECTED_STATUS_SQL),
    "ingest_status_feed": (status.ingest_status_feed, status.INGESTED_STATUS_SQL),
    "current_flight_status": (status.current_flight_status, status.CURRENT_FLIGHT_STATUS_SQL),
    "status_counts_per_hour": (status.status_counts_per_hour, status.STATUS_COUNTS_PER_HOUR_SQL),
    "status_change_events": (status.status_change_events, status.STATUS_CHANGE_EVENTS_SQL),
    "cancelled_flights_by_day": (status.cancelled_flights_by_day, status.CANCELLED_FLIGHTS_BY_DAY_SQL),
    "late_status_records": (status.late_status_records, status.LATE_STATUS_RECORDS_SQL),
    "encode_status": (status.encode_status, status.ENCODE_STATUS_SQL),
    "gate_change_events": (status.gate_change_events, status.GATE_CHANGE_EVENTS_SQL),
    "departure_time_slips": (status.departure_time_slips, status.DEPARTURE_TIME_SLIPS_SQL),
    "status_table_audit": (status.status_table_audit, status.STATUS_TABLE_AUDIT_SQL),
    "publish_status_updates": (status.publish_status_updates, status.PUBLISH_STATUS_UPDATES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("table", ["odd", "sf0001"])
def test_equals_reference_sql(spark, request, table, name):
    odd = request.getfixturevalue(table)
    query, text = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    rel = con.sql(text)
    df = query(spark, odd)
    assert df.columns == rel.columns
    assert Counter(tuple(map(_norm, r)) for r in df.collect()) == \
        Counter(tuple(map(_norm, r)) for r in rel.fetchall())
