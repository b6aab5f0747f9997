"""Loading deliveries of flight legs, and the alerts for overdue flights."""

import datetime
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from contrail.plans import jobs, status
from contrail.streaming.flight_table import FlightTable, load_flights
from contrail.streaming.runner import run_to_end
from tests.test_history_sql import _norm, same


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("deliveries", [1, 4])
def test_each_leg_is_loaded_once(spark, odd, deliveries):
    work = tempfile.mkdtemp(prefix="contrail-load-")
    # One week, and everything whose date can't be read.
    legs = spark.read.parquet(f"{odd}/flight_log.parquet").where(
        "FL_DATE IS NULL OR FL_DATE LIKE '2024-02-0%' OR FL_DATE LIKE '2024-02-30%' OR FL_DATE NOT LIKE '202%'")
    legs.repartition(deliveries).write.parquet(f"{work}/legs")
    loaded = jobs.load_flight_history(stream(spark, f"{work}/legs", legs.schema), work)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flight_log AS SELECT * FROM read_parquet('{work}/legs/*.parquet')")
    want = Counter(tuple(map(_norm, row)) for row in con.sql(jobs.LOAD_FLIGHT_HISTORY_SQL).fetchall())
    assert want and Counter(tuple(map(_norm, row)) for row in loaded.collect()) == want

    # One day can be read alone, and a load that is run again adds nothing.
    day = loaded.first().flight_date
    assert spark.sql(f"SELECT count(*) FROM flight WHERE flight_date = DATE '{day}'").first()[0] == sum(
        n for row, n in want.items() if row[-1] == day)
    table = FlightTable(f"{work}/flight", legs.schema)
    assert table.read_day(spark, day).count() == sum(n for row, n in want.items() if row[-1] == day)
    run_to_end(load_flights(stream(spark, f"{work}/legs", legs.schema), table, f"{work}/quarantine", f"{work}/second"))
    assert table.read(spark).count() == sum(want.values())
    assert spark.read.parquet(f"{work}/quarantine").count() == legs.select("FLIGHT_ID").distinct().count() - sum(want.values())


def test_each_file_is_written_by_its_own_task(spark):
    work = tempfile.mkdtemp(prefix="contrail-files-")
    legs = spark.range(12_000).select(
        F.col("id").alias("FLIGHT_ID"), F.expr("date_add(DATE '2024-01-01', int(id % 360))").alias("flight_date"))
    table = FlightTable(f"{work}/flight", legs.select("FLIGHT_ID").schema, file_rows=600)
    table.create_if_absent(spark)
    table.add(legs)
    # Spark names a file after the task that wrote it.
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    written = table.read(spark).groupBy(task.alias("task")).agg(F.count("*").alias("legs"), F.countDistinct("flight_month").alias("months")).collect()
    assert sum(row.legs for row in written) == 12_000
    assert all(row.months == 1 and row.legs <= 700 for row in written)


def test_only_legs_that_the_table_has_are_left_out(spark):
    # Made-up legs: one without an id, and two that share an id but differ otherwise.
    work, columns = tempfile.mkdtemp(prefix="contrail-again-"), "FLIGHT_ID long, CARRIER string, flight_date date"
    january, february = datetime.date(2024, 1, 31), datetime.date(2024, 2, 1)
    first = spark.createDataFrame([(1, "AA", january), (2, None, january), (None, "AA", january), (3, "AA", february), (3, "BB", february)], columns)
    second = spark.createDataFrame([(2, None, january), (None, "AA", january), (4, "AA", january)], columns)
    table = FlightTable(f"{work}/flight", first.drop("flight_date").schema)
    table.create_if_absent(spark)
    table.add(first)
    assert [row.FLIGHT_ID for row in table.held_among(second, ["2024-01"]).collect()] == [2]
    table.add(second)
    ids = Counter(row.FLIGHT_ID for row in table.read(spark).collect())
    assert ids == {1: 1, 2: 1, 3: 2, 4: 1, None: 2}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("name", ["overdue_flight_alerts", "recover_rejected_status"])
def test_status_jobs_equal_sql(spark, odd, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW status_feed AS SELECT * FROM read_parquet('{odd}/status_feed.parquet')")
    sql = {"overdue_flight_alerts": status.OVERDUE_FLIGHT_ALERTS_SQL, "recover_rejected_status": status.RECOVERED_STATUS_SQL}
    assert same(getattr(status, name)(spark, odd), con.sql(sql[name]))
