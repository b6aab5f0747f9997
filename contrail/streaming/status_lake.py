"""The status table and its quarantine as folders that are merged while the ingest goes on.

Records that were quarantined only because their producer left out the ``data`` envelope
can be taken back from there.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.messages import flatten_status, to_status_rows
from contrail.operators.status_table import new_positions
from contrail.schemas import POSITION, STATUS_TABLE_COLUMNS, STATUS_TABLE_SCHEMA
from contrail.streaming.folders import merging_position_ledger
from contrail.streaming.ingest import flatten_keeping_value, rejected_records
from contrail.streaming.runner import start_batches

QUARANTINE_SCHEMA = "msg_partition int, msg_offset bigint, value binary, reject_reason string"


def without_envelope(quarantined: DataFrame) -> DataFrame:
    """Status rows of the quarantined records that are complete but for their ``data`` envelope.

    Their bodies are read as if they had one, so the rules for fields and times are those
    of every other message.
    """
    body = F.concat(F.lit('{"data":'), F.col("value").cast("string"), F.lit("}"))
    bare = quarantined.where(F.col("reject_reason") == "missing_envelope").select(*POSITION, body.cast("binary").alias("value"))
    return to_status_rows(flatten_status(bare))


@dataclass
class StatusLake:
    """The table in ``<path>/flights`` and the quarantine in ``<path>/rejected``.

    ``fan_in`` batches make one merged folder; see ``BatchFolders``.
    """

    path: str
    fan_in: int = 8

    def __post_init__(self) -> None:
        root = self.path.rstrip("/")
        self.table = merging_position_ledger(f"{root}/flights", self.fan_in)
        self.quarantine = merging_position_ledger(f"{root}/rejected", self.fan_in)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The status table, one row per accepted position."""
        held = self.table.recorded(spark)
        return spark.createDataFrame([], STATUS_TABLE_SCHEMA) if held is None else held.select(*STATUS_TABLE_COLUMNS)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """The quarantine: position, raw bytes and reason of each rejected record."""
        held = self.quarantine.recorded(spark)
        return (spark.createDataFrame([], QUARANTINE_SCHEMA) if held is None
                else held.select(*POSITION, "value", "reject_reason"))

    def ingest(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
               every: str | None = None) -> StreamingQuery:
        """Ingest the topic ``stream``, merging small files between batches."""
        def handle(batch: DataFrame, batch_id: str) -> None:
            flat = flatten_keeping_value(batch).persist()
            try:
                self.table.add_new(to_status_rows(flat), batch_id)
                self.quarantine.add_new(rejected_records(flat), batch_id)
            finally:
                flat.unpersist()
            for ledger in (self.table, self.quarantine):
                ledger.folders.merge(batch.sparkSession)

        return start_batches(stream, handle, checkpoint, available_now=available_now, every=every)

    def recover(self, spark: SparkSession) -> None:
        """Move quarantined records that lack only their envelope to the status table.

        They are first added to the table, which holds each position once, and then leave the
        quarantine all at once. So a run that stopped anywhere is finished by the next one, and
        a further run changes nothing. The ingest must not be running; if it starts over from
        the first record later, it quarantines them again, and so must this job.
        """
        found = without_envelope(self.rejected(spark)).persist()
        try:
            if not found.isEmpty():
                self.table.add_new(found, f"recovered-{time.time_ns()}")
                self.quarantine.folders.rewrite(spark, lambda rows: new_positions(rows, found))
        finally:
            found.unpersist()
