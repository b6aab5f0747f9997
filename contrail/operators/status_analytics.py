"""Analytics over accepted status records.

Input rows are accepted, flattened records with their source position and
produce time: ``msg_partition, msg_offset, msg_ts`` plus the seven fields, one
row per position. One flight number may carry a large share of all records, so
nothing here gathers a flight's records into one task: latest-record and count
queries are plain aggregates with map-side combining, and change detection
splits each flight's history into time slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.dates import seconds_between, start_of
from contrail.schemas import STATUS_FIELDS

_WS = r"^[\s]+|[\s]+$"


def flight_key(c: Column | str = "flight_number") -> Column:
    """Flight number trimmed of white space; NULL when blank."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, _WS, "")
    return F.when(trimmed != "", trimmed)


def normalized_status(c: Column | str = "status") -> Column:
    """Status trimmed of white space and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _WS, ""))


def keyed(records: DataFrame) -> DataFrame:
    """Records with ``flight_key``; records without a usable key are dropped."""
    return records.withColumn("flight_key", flight_key()).where(F.col("flight_key").isNotNull())


def status_counts_per_hour(records: DataFrame) -> DataFrame:
    """``(window_start, status, messages)``: records per hour of produce time
    and normalized status. Late records count in their own hour."""
    return (records.groupBy(start_of("hour", "msg_ts").alias("window_start"),
                            normalized_status().alias("status"))
            .agg(F.count(F.lit(1)).alias("messages")))


def latest_by_flight(records: DataFrame) -> DataFrame:
    """The current status per flight: its record latest by ``msg_ts``, then
    partition, then offset. A max over a struct is an ordinary aggregate, so
    the busiest flight is combined map-side like any other."""
    order_and_fields = F.struct("msg_ts", "msg_partition", "msg_offset",
                                *[F.col(c) for c in STATUS_FIELDS if c != "flight_number"])
    latest = keyed(records).groupBy("flight_key").agg(F.max(order_and_fields).alias("r"))
    return latest.select(
        F.col("flight_key").alias("flight_number"),
        *[F.col(f"r.{c}").alias(c) for c in STATUS_FIELDS if c != "flight_number"],
        F.col("r.msg_ts").alias("last_msg_ts"), F.col("r.msg_partition").alias("msg_partition"),
        F.col("r.msg_offset").alias("msg_offset"))


def cancellations(records: DataFrame) -> DataFrame:
    """Cancellation records with a departure day: ``(departure_date,
    flight_key)`` per record."""
    return (keyed(records)
            .where((normalized_status() == "cancelled") & F.col("departure_time").isNotNull())
            .select(F.to_date("departure_time").alias("departure_date"), "flight_key"))


def cancelled_flights_by_day(records: DataFrame) -> DataFrame:
    """``(departure_date, cancelled_flights, cancellation_messages)``."""
    return (cancellations(records).groupBy("departure_date")
            .agg(F.count_distinct("flight_key").alias("cancelled_flights"),
                 F.count(F.lit(1)).alias("cancellation_messages")))


def departure_days(records: DataFrame) -> DataFrame:
    """``(departure_date, flight_key)`` for keyed records with a departure time."""
    return (keyed(records).where(F.col("departure_time").isNotNull())
            .select(F.to_date("departure_time").alias("departure_date"), "flight_key"))


def approx_distinct_flights(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(departure_date, distinct_flights)``: HyperLogLog++ estimate of the
    distinct flights reported per departure day (1% standard error)."""
    return (departure_days(records).groupBy("departure_date")
            .agg(F.approx_count_distinct("flight_key", rsd).alias("distinct_flights")))


def _carry_between_slices(closing: DataFrame, field: str) -> DataFrame:
    """For each flight and slice, the ``field`` that closes the flight's nearest
    earlier slice (``_carried``) and whether no earlier slice exists
    (``_first_slice``).

    ``closing`` holds one row per flight and slice. The carry runs first
    within each day (at most one row per minute of it) and then across days
    (one row per day), so no task orders a flight's whole history.
    """
    by_day = closing.withColumn("_day", F.to_date("_slice"))
    in_day = Window.partitionBy("flight_key", "_day").orderBy("_slice")
    within = by_day.select(
        "flight_key", "_slice", "_day", field,
        F.lag(field).over(in_day).alias("_prev_in_day"),
        (F.row_number().over(in_day) == 1).alias("_first_of_day"),
        F.lead(F.lit(1)).over(in_day).isNull().alias("_last_of_day"))
    across = Window.partitionBy("flight_key").orderBy("_day")
    days = within.where("_last_of_day").select(
        "flight_key", "_day",
        F.lag(field).over(across).alias("_prev_day"),
        F.lag("_day").over(across).isNull().alias("_first_day"))
    return within.join(days, ["flight_key", "_day"]).select(
        "flight_key", "_slice",
        F.when(F.col("_first_of_day"), F.col("_prev_day"))
         .otherwise(F.col("_prev_in_day")).alias("_carried"),
        (F.col("_first_of_day") & F.col("_first_day")).alias("_first_slice"))


def status_change_events(records: DataFrame, slice_unit: str = "minute") -> DataFrame:
    """An event for each record that changes its flight's status; see ``field_changes``."""
    return field_changes(records, "status", slice_unit)


def gate_change_events(records: DataFrame, slice_unit: str = "minute") -> DataFrame:
    """An event for each record that changes its flight's gate; see ``field_changes``."""
    return field_changes(records, "gate", slice_unit)


def field_changes(records: DataFrame, field: str, slice_unit: str = "minute") -> DataFrame:
    """An event for each record whose text ``field`` differs from the flight's
    previous record (trimmed, case ignored, NULL equal only to NULL), and for
    each flight's first record.

    Each flight's records are ordered by ``(msg_ts, msg_partition,
    msg_offset)``. The ordering window runs per flight and time slice
    (``slice_unit`` of ``msg_ts``), so even a flight holding a third of all
    records is spread over many tasks, and one task only ever holds a flight's
    records of one minute (by default). The first record of a slice takes its
    previous value from the last record of the flight's nearest earlier
    slice, carried through one summary row per flight and slice.
    """
    base = keyed(records).select(
        "flight_key", "msg_partition", "msg_offset", "msg_ts", field,
        start_of(slice_unit, "msg_ts").alias("_slice"))
    order = ["msg_ts", "msg_partition", "msg_offset"]
    in_slice = Window.partitionBy("flight_key", "_slice").orderBy(*order)
    # One sort serves both: the previous value inside the slice, and which
    # record closes the slice (it has no successor).
    with_prev = base.withColumns({
        "_prev": F.lag(field).over(in_slice),
        "_first_in_slice": F.row_number().over(in_slice) == 1,
        "_last_in_slice": F.lead(F.lit(1)).over(in_slice).isNull(),
    })
    carried = _carry_between_slices(with_prev.where("_last_in_slice").select("flight_key", "_slice", field), field)
    joined = with_prev.join(carried, ["flight_key", "_slice"], "left")
    previous = F.when(F.col("_first_in_slice"), F.col("_carried")).otherwise(F.col("_prev"))
    is_first = F.col("_first_in_slice") & F.col("_first_slice")
    changed = is_first | ~normalized_status(previous).eqNullSafe(normalized_status(field))
    return (joined.withColumn(f"previous_{field}", F.when(~is_first, previous))
            .where(changed)
            .select(F.col("flight_key").alias("flight_number"), "msg_partition", "msg_offset",
                    "msg_ts", f"previous_{field}", field))


#: What identifies one slice of the announcements for a flight on a departure day.
SLICE_KEYS = ("flight_key", "departure_date", "slice")


def announcements(records: DataFrame, slice_unit: str = "minute") -> DataFrame:
    """Records with a flight and a departure time, with the day and time slice they belong to."""
    return keyed(records).where(F.col("departure_time").isNotNull()).select(
        "flight_key", F.to_date("departure_time").alias("departure_date"), start_of(slice_unit, "msg_ts").alias("slice"),
        F.struct("msg_ts", "msg_partition", "msg_offset").alias("at"), "departure_time")


def slice_summaries(announced: DataFrame) -> DataFrame:
    """The first and last departure time of each slice, how often it was revised, and its records.

    Summaries of slices in order add up to that of a longer time, see ``departure_slips``.
    Of two summaries of one slice the one with more records is the newer.
    """
    in_order = Window.partitionBy(*SLICE_KEYS).orderBy("at")
    revised = F.lag("departure_time").over(in_order) != F.col("departure_time")
    return announced.withColumn("revised", revised).groupBy(*SLICE_KEYS).agg(
        F.min_by("departure_time", "at").alias("first"), F.max_by("departure_time", "at").alias("last"),
        F.count_if("revised").alias("revisions"), F.count("*").alias("records"))


def departure_slips(summaries: DataFrame) -> DataFrame:
    """How far each flight's announced departure moved on each departure day.

    ``summaries`` may hold a slice more than once, as it was after different batches; the
    one with most records counts. ``slip_minutes`` leads from the first announced time to
    the last, ``revisions`` is how often it changed from one record to the next.
    """
    newest = summaries.groupBy(*SLICE_KEYS).agg(
        F.max_by(F.struct("first", "last", "revisions"), "records").alias("s")).select(*SLICE_KEYS, "s.*")
    in_order = Window.partitionBy("flight_key", "departure_date").orderBy("slice")
    moved = F.coalesce(F.lag("last").over(in_order) != F.col("first"), F.lit(False)).cast("bigint")
    whole = newest.withColumn("revisions", F.col("revisions") + moved).groupBy("flight_key", "departure_date").agg(
        F.min_by("first", "slice").alias("first_departure_time"), F.max_by("last", "slice").alias("last_departure_time"),
        F.sum("revisions").alias("revisions"))
    slip = seconds_between(F.col("first_departure_time"), F.col("last_departure_time")) / 60
    return whole.select(F.col("flight_key").alias("flight_number"), "departure_date", "first_departure_time",
                        "last_departure_time", slip.alias("slip_minutes"), "revisions")


def late_records(feed: DataFrame, slice_size: int = 100_000) -> DataFrame:
    """``(msg_partition, records, late_records, max_lateness_seconds)``: per
    topic partition, records produced earlier than some record at a lower
    offset of the same partition, and by how much at most.

    A running maximum of ``msg_ts`` in offset order would put each topic
    partition into one task. Instead offsets are cut into slices of
    ``slice_size``: the running maximum runs per slice, and each slice starts
    from the maximum of all earlier slices (one row per slice, ordered per
    topic partition). One row per source position; copies count once.
    """
    recs = (feed.select("msg_partition", "msg_offset", "msg_ts").distinct()
            .withColumn("_slice", F.floor(F.col("msg_offset") / slice_size)))
    before = Window.partitionBy("msg_partition", "_slice").orderBy("msg_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    in_slice = recs.withColumn("_max_before", F.max("msg_ts").over(before))
    slices = recs.groupBy("msg_partition", "_slice").agg(F.max("msg_ts").alias("_slice_max"))
    earlier_slices = Window.partitionBy("msg_partition").orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("msg_partition", "_slice",
                            F.max("_slice_max").over(earlier_slices).alias("_carried"))
    joined = in_slice.join(carried, ["msg_partition", "_slice"], "left")
    earlier = F.greatest("_max_before", "_carried")
    lateness = seconds_between(F.col("msg_ts"), earlier)
    late = F.coalesce(F.col("msg_ts") < earlier, F.lit(False))
    return (joined.groupBy("msg_partition")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"),
                 F.max(F.when(late, lateness)).alias("max_lateness_seconds")))
