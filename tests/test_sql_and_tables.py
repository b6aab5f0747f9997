"""SQL guard, catalog description, JDBC status tables and table repair."""

import tempfile
import uuid

import pytest
from pyspark.errors import AnalysisException, ParseException

from contrail.operators.status_table import without_position_copies
from contrail.plans import sql
from contrail.plans import status as plans
from contrail.sources.status_table import ParquetTarget

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize("text", [
    "DROP VIEW flight_log",
    "WITH c AS (SELECT 1) INSERT INTO flight_log SELECT * FROM c",
    "SELECT 1; DROP VIEW flight_log",
    "CREATE TABLE x AS SELECT 1",
    "DELETE FROM flight_log",
])
def test_commands_are_refused_and_nothing_runs(spark, odd, text):
    sql.register_tables(spark, odd)
    with pytest.raises((ParseException, AnalysisException)):
        sql.run_sql(spark, text)
    assert spark.catalog.tableExists("flight_log")


def test_queries_run_with_parameters_and_trailing_semicolon(spark, odd):
    sql.register_tables(spark, odd)
    got = sql.run_sql(spark, "SELECT count(*) AS n FROM flight_log WHERE DEP_DELAY > :d;", {"d": 15})
    assert got.first()["n"] == spark.table("flight_log").where("DEP_DELAY > 15").count()


def test_catalog_lists_the_four_tables(spark, odd):
    rows = sql.catalog(spark, odd).collect()
    assert {r["table_name"] for r in rows} == set(sql.QUERYABLE_TABLES)
    flight = [(r["ordinal"], r["column_name"], r["data_type"]) for r in rows if r["table_name"] == "flight_log"]
    assert flight[0] == (1, "FLIGHT_ID", "bigint") and len(flight) == 11
    feed = {r["column_name"]: r["data_type"] for r in rows if r["table_name"] == "status_feed"}
    assert feed == {"msg_partition": "int", "msg_offset": "bigint", "msg_ts": "timestamp_ntz", "value": "binary"}


def test_repair_removes_position_copies_and_is_idempotent(spark, odd):
    store = spark.read.parquet(f"{odd}/status_store.parquet")
    target = ParquetTarget(tempfile.mkdtemp(prefix="contrail-repair-") + "/flights")
    store.write.parquet(target.path)
    once = sorted(map(str, plans.repair_status_table(spark, target).collect()))
    keyed = store.where("msg_partition IS NOT NULL AND msg_offset IS NOT NULL")
    unkeyed = store.count() - keyed.count()
    assert len(once) == keyed.select("msg_partition", "msg_offset").distinct().count() + unkeyed
    twice = sorted(map(str, plans.repair_status_table(spark, target).collect()))
    assert once == twice
    assert sorted(map(str, without_position_copies(target.read(spark)).collect())) == once

