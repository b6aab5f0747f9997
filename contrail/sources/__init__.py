"""Readers and writers: Parquet tables, JDBC databases, the status topic and
report exports."""

from contrail.sources.tables import read_table, scan_parquet, table_path
from contrail.sources.report import export_report
from contrail.sources.status_table import (ParquetTarget, StatusTarget, append_rows,
                                           create_table_if_absent)
from contrail.sources.status_topic import (from_kafka_records, read_status_batch,
                                           read_status_stream)

__all__ = [
    "read_table", "scan_parquet", "table_path", "export_report",
    "ParquetTarget", "StatusTarget", "append_rows", "create_table_if_absent",
    "from_kafka_records",
    "read_status_batch", "read_status_stream",
]
