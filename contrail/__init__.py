"""contrail: flight-operations analytics on Apache Spark.

The library cleans and profiles flight history tables, computes delay metrics,
prepares feature tables and reports, moves JSON flight status messages from a
topic into a status table with Structured Streaming, and answers SQL over the
registered tables. Every operator is a lazy DataFrame transformation built from
Spark's own column expressions, so Catalyst plans, prunes and pushes down the
work, and the same code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
