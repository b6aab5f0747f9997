"""Live views over the status stream: current status per flight, and
incremental analytics (counts per hour, cancellations, distinct flights,
status changes).

The current-status table is itself the stream's state: each micro-batch adds
its latest record per flight, and reading takes the latest of these. A late
record never displaces a newer one because the maximum of ``(msg_ts,
msg_partition, msg_offset)`` counts, whatever the arrival order, and records
captured twice give the same row.

The analytics keep a ledger of accepted records, one per source position
(records captured twice count once), and per micro-batch append partial
aggregates of the batch's new records; reading a view combines the partials.
Counts add up, distinct flights merge as HyperLogLog sketches, and each
micro-batch's work is proportional to the batch, not to the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import status_analytics as sa
from contrail.operators.messages import flatten_status
from contrail.operators.overdue import overdue_alerts
from contrail.schemas import POSITION, STATUS_FIELDS
from contrail.streaming.folders import BatchFolders
from contrail.streaming.ledger import position_ledger, write_batch
from contrail.streaming.runner import start_batches

CURRENT_COLUMNS = ("flight_number", "departure_city", "arrival_city", "departure_time",
                   "arrival_time", "status", "gate", "last_msg_ts", "msg_partition", "msg_offset")

CURRENT_SCHEMA = (
    "flight_number string, departure_city string, arrival_city string, "
    "departure_time timestamp_ntz, arrival_time timestamp_ntz, status string, gate string, "
    "last_msg_ts timestamp_ntz, msg_partition int, msg_offset bigint")

ANALYTICS = ("counts_per_hour", "cancellations", "distinct_flights", "departure_slices", "clock")


def accepted_records(stream: DataFrame) -> DataFrame:
    """Accepted, typed records with position and produce time."""
    flat = flatten_status(stream, keep=(*POSITION, "msg_ts"))
    return flat.where(F.col("reject_reason").isNull()).drop("reject_reason")


# -- current status per flight -------------------------------------------------

def current_table(path: str) -> BatchFolders:
    """The current-status table: each batch adds its latest record per flight, merges keep the latest of these."""
    return BatchFolders(path, combine=_latest_rows)


def current_status(spark: SparkSession, path: str) -> DataFrame:
    """The latest record of each flight (empty before the first micro-batch)."""
    rows = current_table(path).read(spark)
    return spark.createDataFrame([], CURRENT_SCHEMA) if rows is None else _latest_rows(rows)


def _latest_rows(rows: DataFrame) -> DataFrame:
    """One row per flight: the greatest ``(last_msg_ts, msg_partition,
    msg_offset)``. A max over a struct combines map-side, so the busiest
    flight costs no more than any other."""
    order_and_fields = F.struct("last_msg_ts", "msg_partition", "msg_offset",
                                *[c for c in CURRENT_COLUMNS if c not in
                                  ("flight_number", "last_msg_ts", "msg_partition", "msg_offset")])
    latest = rows.groupBy("flight_number").agg(F.max(order_and_fields).alias("r"))
    return latest.select("flight_number", *[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS
                                            if c != "flight_number"]).select(*CURRENT_COLUMNS)


def latest_in_batch(batch: DataFrame) -> DataFrame:
    """The latest accepted record of each flight in a micro-batch of topic records."""
    return _latest_rows(sa.keyed(accepted_records(batch)).select(
        F.col("flight_key").alias("flight_number"),
        *[c for c in STATUS_FIELDS if c != "flight_number"],
        F.col("msg_ts").alias("last_msg_ts"), "msg_partition", "msg_offset"))


def track_current_status(stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True, every: str | None = None) -> StreamingQuery:
    """Keep ``table_path`` holding each flight's current status.

    A batch writes only the flights it reports on; every few batches their folders are merged.
    """
    table = current_table(table_path)

    def handle(batch: DataFrame, batch_id: str) -> None:
        table.write(latest_in_batch(batch), batch_id)
        table.merge(batch.sparkSession)

    return start_batches(stream, handle, checkpoint, available_now=available_now, every=every)


# -- incremental analytics -------------------------------------------------------

def _paths(work: str) -> dict[str, str]:
    root = work.rstrip("/")
    return {"ledger": f"{root}/records", **{name: f"{root}/{name}" for name in ANALYTICS}}


def analytics_batch(batch: DataFrame, batch_id: int | str, work: str,
                    outputs: tuple[str, ...]) -> None:
    """Record the batch's new accepted records in the ledger and write the
    chosen partial aggregates of just those records for batch ``batch_id``."""
    paths = _paths(work)
    accepted = accepted_records(batch).persist()
    try:
        fresh = position_ledger(paths["ledger"]).add_new(accepted, batch_id).drop("batch_id")
    finally:
        accepted.unpersist()
    if "clock" in outputs:
        write_batch(batch.agg(F.max("msg_ts").alias("latest")), paths["clock"], batch_id)
    if "counts_per_hour" in outputs:
        write_batch(sa.status_counts_per_hour(fresh), paths["counts_per_hour"], batch_id)
    if "cancellations" in outputs:
        per_flight = (sa.cancellations(fresh).groupBy("departure_date", "flight_key")
                      .agg(F.count(F.lit(1)).alias("messages")))
        write_batch(per_flight, paths["cancellations"], batch_id)
    if "distinct_flights" in outputs:
        sketches = (sa.departure_days(fresh).groupBy("departure_date")
                    .agg(F.hll_sketch_agg("flight_key", 14).alias("sketch")))
        write_batch(sketches, paths["distinct_flights"], batch_id)
    if "departure_slices" in outputs:
        write_batch(touched_slices(fresh, paths["ledger"]), paths["departure_slices"], batch_id)


def touched_slices(fresh: DataFrame, ledger_path: str) -> DataFrame:
    """Summaries of the time slices that ``fresh`` records fall in, from all their records.

    The ledger, which holds ``fresh`` already, is read only for the times of these slices.
    A late record thus costs no more than a new one: its own slice is summed up again.
    """
    announced = sa.announcements(fresh)
    first, last = announced.agg(F.min("slice"), F.max("slice")).first()
    if first is None:
        return sa.slice_summaries(announced)
    known = fresh.sparkSession.read.parquet(ledger_path).where(
        (F.col("msg_ts") >= first) & (F.col("msg_ts") < F.lit(last) + F.make_dt_interval(mins=F.lit(1))))
    touched = announced.select(*sa.SLICE_KEYS).distinct()
    return sa.slice_summaries(sa.announcements(known).join(touched, list(sa.SLICE_KEYS), "left_semi"))


def track_status_analytics(stream: DataFrame, work: str, checkpoint: str,
                           outputs: tuple[str, ...] = ANALYTICS, available_now: bool = True,
                           every: str | None = None) -> StreamingQuery:
    """Maintain the record ledger and the chosen partial aggregates under
    ``work``."""
    return start_batches(stream, lambda b, i: analytics_batch(b, i, work, outputs), checkpoint,
                         available_now=available_now, every=every)


def recorded(spark: SparkSession, work: str) -> DataFrame:
    """Accepted records seen so far, one per source position."""
    return spark.read.parquet(_paths(work)["ledger"]).drop("batch_id")


def counts_per_hour(spark: SparkSession, work: str) -> DataFrame:
    """``(window_start, status, messages)`` combined over all batches."""
    parts = spark.read.parquet(_paths(work)["counts_per_hour"])
    return (parts.groupBy("window_start", "status")
            .agg(F.sum("messages").cast("long").alias("messages")))


def cancelled_by_day(spark: SparkSession, work: str) -> DataFrame:
    """``(departure_date, cancelled_flights, cancellation_messages)``."""
    parts = spark.read.parquet(_paths(work)["cancellations"])
    return (parts.groupBy("departure_date")
            .agg(F.count_distinct("flight_key").alias("cancelled_flights"),
                 F.sum("messages").cast("long").alias("cancellation_messages")))


def distinct_flights_by_day(spark: SparkSession, work: str) -> DataFrame:
    """``(departure_date, distinct_flights)`` from merged HyperLogLog sketches."""
    parts = spark.read.parquet(_paths(work)["distinct_flights"])
    return (parts.groupBy("departure_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_flights")))


def departure_slips(spark: SparkSession, work: str) -> DataFrame:
    """How far each flight's announced departure has moved, combined over all batches."""
    return sa.departure_slips(spark.read.parquet(_paths(work)["departure_slices"]))


def gate_changes(spark: SparkSession, work: str) -> DataFrame:
    """Gate changes per flight over the recorded history, in event-time order."""
    return sa.gate_change_events(recorded(spark, work))


def overdue(spark: SparkSession, work: str) -> DataFrame:
    """Alerts for overdue flights, as of the latest record of any kind."""
    now = spark.read.parquet(_paths(work)["clock"]).agg(F.max("latest")).first()[0]
    return overdue_alerts(recorded(spark, work), now)


def change_events(spark: SparkSession, work: str) -> DataFrame:
    """Status changes per flight over the recorded history, in event-time
    order, so a late record lands where it belongs instead of raising a
    spurious change."""
    return sa.status_change_events(recorded(spark, work))
