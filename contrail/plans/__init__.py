"""Named queries and jobs over a folder of tables.

Each function takes a session and the folder holding the tables
(``flight_log.parquet``, ``status_feed.parquet``, ...) and returns a lazy
DataFrame, or runs a job and returns the table it wrote. Reference SQL that
states the same result for DuckDB sits beside each query as a constant.
"""
