"""SQL over the registered flight and status tables.

The caller writes Spark SQL; ``run_sql`` accepts queries only. The text is
run as a subquery, where Spark's parser rejects DDL, DML and stacked
statements before anything executes. This guards against accidents and is not
a sandbox: functions such as ``reflect`` still run.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.history import MONTH_SQL
from contrail.sources.tables import read_table

#: The four tables a user can query, registered under these names.
QUERYABLE_TABLES = ("flight_log", "status_feed", "status_store", "status_updates")


def sql_text(name: str) -> str:
    """The text of ``contrail/sql/<name>.sql``."""
    return resources.files("contrail.sql").joinpath(f"{name}.sql").read_text()


def register_tables(spark: SparkSession, base_dir: str,
                    names: tuple[str, ...] = QUERYABLE_TABLES) -> tuple[str, ...]:
    """Register each table of ``base_dir`` as a temporary view of its name."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return names


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run one query over the registered tables; commands are refused.

    Named parameter markers (``:name``) are bound from ``args``.
    """
    body = text.strip()
    while body.endswith(";"):
        body = body[:-1].rstrip()
    if not body:
        raise ValueError("empty query")
    return spark.sql(f"SELECT * FROM (\n{body}\n) AS q", args=args or None)


def describe_table(df: DataFrame) -> DataFrame:
    """The schema as rows ``(ordinal, column_name, data_type)``: ordinal from
    1 in stored order, names as stored, Spark SQL type names in lower case."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([T.StructField("ordinal", T.IntegerType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def catalog_context(spark: SparkSession, tables: tuple[str, ...] = QUERYABLE_TABLES) -> DataFrame:
    """``(table_name, ordinal, column_name, data_type)`` for each named table,
    as context for writing SQL against them."""
    parts = [describe_table(spark.table(name)).select(F.lit(name).alias("table_name"), "*")
             for name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- named queries -----------------------------------------------------------------

def sql_monthly_departure_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean departure delay per month of year, answered in SQL."""
    register_tables(spark, base_dir, ("flight_log",))
    return run_sql(spark, sql_text("flight_monthly_departure_delay"), {"flight_table": "flight_log"})


SQL_MONTHLY_DEPARTURE_DELAY_SQL = f"""
SELECT {MONTH_SQL} AS month, avg(DEP_DELAY) AS avg_dep_delay
FROM flight_log GROUP BY ALL ORDER BY month NULLS FIRST
"""


def sql_avg_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall mean departure and arrival delay, answered in SQL."""
    register_tables(spark, base_dir, ("flight_log",))
    return run_sql(spark, sql_text("flight_avg_delays"), {"flight_table": "flight_log"})


def sql_table_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flight history's columns and types as rows."""
    return describe_table(read_table(spark, base_dir, "flight_log"))


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four queryable tables with their columns and types."""
    return catalog_context(spark, register_tables(spark, base_dir))


def carrier_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's query run through ``run_sql``: flights and mean delays per
    normalised carrier code."""
    register_tables(spark, base_dir)
    return run_sql(spark, sql_text("carrier_delays"))


CARRIER_DELAYS_DUCKDB_SQL = """
SELECT upper(trim(CARRIER, ' ')) AS carrier, count(*) AS flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay
FROM flight_log GROUP BY 1
"""


# DuckDB statements of the schema answers: its type names mapped to Spark's.
_SPARK_TYPE_SQL = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
                   "WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BLOB' THEN 'binary' "
                   "WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END")

SQL_TABLE_SCHEMA_SQL = f"""
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name, {_SPARK_TYPE_SQL} AS data_type
FROM information_schema.columns WHERE table_name = 'flight_log'
"""

CATALOG_CONTEXT_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name, {_SPARK_TYPE_SQL} AS data_type
FROM information_schema.columns
WHERE table_name IN ('flight_log', 'status_feed', 'status_store', 'status_updates')
"""
