"""Maintenance of the status table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.schemas import POSITION


def without_position_copies(table: DataFrame) -> DataFrame:
    """One row per non-NULL source position, plus every row lacking a
    position, kept as often as it appears (such rows cannot be told apart
    from genuine repeats). Running it twice changes nothing more."""
    has_pos = F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull()
    keyed_rows = table.where(has_pos).dropDuplicates(list(POSITION))
    return keyed_rows.unionByName(table.where(~has_pos))


def new_positions(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Rows whose source position is not among ``held`` positions.

    A left anti join on the position; ``held`` carries only the two position
    columns, which Parquet and JDBC scans read without the payload.
    """
    kept = rows.join(held.select(*POSITION).distinct(), list(POSITION), "left_anti")
    return kept.select(*rows.columns)
