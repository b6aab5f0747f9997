"""Compare a status table with the topic it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.schemas import POSITION, STATUS_FIELDS

COUNTS = ("accepted", "loaded", "pending", "lost", "extra_copies", "differing", "unexplained", "unplaced")


def audit_table(records: DataFrame, table: DataFrame) -> DataFrame:
    """What became of each topic partition's records, a row per ``msg_partition``.

    ``records`` are flattened topic records with their ``reject_reason``, ``table`` is
    the status table. ``accepted`` records are ``loaded``, or ``pending`` if they come
    after the partition's last position in the table, or else ``lost``. ``extra_copies``
    are table rows beyond the first for a position, ``differing`` the loaded positions
    with a table row unlike the record, ``unexplained`` the table's positions without an
    accepted record, and ``unplaced`` the table rows that lack a position.

    Records and rows are stacked and grouped by position once. All rows of a position
    are equal exactly if the least and the greatest are, null counting as a value. Both
    are found task by task before anything is shuffled, so the many rows without a
    position don't meet in one task.
    """
    fields = F.struct(*STATUS_FIELDS)
    accepted = F.col("reject_reason").isNull()
    stacked = records.select(
        *POSITION, F.when(accepted, fields).alias("fields"), accepted.alias("accepted"), F.lit(0).alias("rows"),
    ).unionByName(table.select(*POSITION, fields.alias("fields"), F.lit(False).alias("accepted"), F.lit(1).alias("rows")))
    positions = stacked.groupBy(*POSITION).agg(
        F.max("accepted").alias("accepted"), F.sum("rows").alias("rows"),
        F.min("fields").eqNullSafe(F.max("fields")).alias("equal"))

    # One row per topic partition, so this side of the join stays small.
    placed = F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull()
    last = table.where(placed).groupBy(F.col("msg_partition").alias("of")).agg(F.max("msg_offset").alias("last"))
    found = positions.join(last, F.col("msg_partition") == F.col("of"), "left")
    held = F.col("rows") > 0
    missing = F.col("accepted") & ~held
    later = F.coalesce(F.col("msg_offset") > F.col("last"), F.lit(True))
    return found.groupBy("msg_partition").agg(
        F.count_if("accepted").alias("accepted"),
        F.count_if(F.col("accepted") & held).alias("loaded"),
        F.count_if(missing & later).alias("pending"),
        F.count_if(missing & ~later).alias("lost"),
        F.coalesce(F.sum(F.when(placed & held, F.col("rows") - 1)), F.lit(0)).alias("extra_copies"),
        F.count_if(F.col("accepted") & held & ~F.col("equal")).alias("differing"),
        F.count_if(placed & held & ~F.col("accepted")).alias("unexplained"),
        F.coalesce(F.sum(F.when(~placed, F.col("rows"))), F.lit(0)).alias("unplaced"),
    ).select("msg_partition", *COUNTS)
