"""Queries and jobs over the status topic and the status table.

The topic capture ``status_feed`` is read as a batch for the decoding queries
and as a stream (from its earliest record) for the ingest and live views. Each
stream job runs to the end of the available records in a fresh folder under
the session's checkpoint root and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import messages, status_analytics
from contrail.operators.status_audit import audit_table
from contrail.schemas import POSITION, STATUS_FIELDS, STATUS_TOPIC
from contrail.session import work_dir
from contrail.sources.status_table import (ParquetTarget, StatusTarget, append_rows,
                                           create_table_if_absent)
from contrail.sources.status_topic import read_status_batch
from contrail.schemas import STATUS_FEED_SCHEMA
from contrail.sources.tables import read_table, stream_table, table_path
from contrail.streaming import ingest, publish, status_views, tail
from contrail.streaming.runner import run_to_end
from contrail.streaming.status_lake import StatusLake

STATUS_FEED = "status_feed"
STATUS_STORE = "status_store"
STATUS_UPDATES = "status_updates"


def feed_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_status_batch(spark, table_path(base_dir, STATUS_FEED))


#: Files per micro-batch when streaming a captured folder: a backlog is
#: worked off in bounded, restartable steps.
FILES_PER_TRIGGER = 1000


def feed_stream(spark: SparkSession, base_dir: str,
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The captured topic in ``base_dir`` as a stream from its first record."""
    return stream_table(spark, base_dir, STATUS_FEED, STATUS_FEED_SCHEMA,
                        max_files_per_trigger=files_per_trigger).select(*STATUS_FEED_SCHEMA.fieldNames())


# -- batch decoding --------------------------------------------------------------

def decode_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct topic record decoded into the envelope's seven fields."""
    return messages.distinct_positions(messages.decode_status(feed_batch(spark, base_dir).select(*POSITION, "value")))


READ_STATUS_FEED_SQL = """
SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, msg_ts, value FROM status_feed
"""


def flatten_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct record validated and flattened, with its reject reason."""
    return messages.distinct_positions(messages.flatten_status(feed_batch(spark, base_dir)))


def status_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per reason, all four reasons present."""
    return messages.reject_summary(flatten_status(spark, base_dir))


def encode_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status table rows encoded as status messages."""
    store = read_table(spark, base_dir, STATUS_STORE)
    return messages.encode_status(store).select(*POSITION, "value")


def late_status_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition, records produced earlier than a record at a lower
    offset, and the greatest such lateness in seconds."""
    return status_analytics.late_records(feed_batch(spark, base_dir))


LATE_STATUS_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM status_feed),
marked AS (
  SELECT *, max(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM recs)
SELECT msg_partition, count(*) AS records,
       count(*) FILTER (WHERE msg_ts < earlier) AS late_records,
       max(CASE WHEN msg_ts < earlier THEN date_diff('microsecond', msg_ts, earlier) / 1e6 END)
         AS max_lateness_seconds
FROM marked GROUP BY ALL
"""


ENCODE_STATUS_SQL = """
SELECT msg_partition, msg_offset,
       to_json({'data': {'flight_number': flight_number, 'departure_city': departure_city,
                         'arrival_city': arrival_city,
                         'departure_time': strftime(departure_time, '%Y-%m-%d %H:%M:%S'),
                         'arrival_time': strftime(arrival_time, '%Y-%m-%d %H:%M:%S'),
                         'status': status, 'gate': gate}})::VARCHAR AS value
FROM status_store
"""


# -- status table jobs -----------------------------------------------------------

def create_status_table(spark: SparkSession, target: StatusTarget) -> DataFrame:
    """Create the status table when absent; return it as it is afterwards."""
    create_table_if_absent(spark, target)
    return target.read(spark)


def append_status_rows(spark: SparkSession, batch: DataFrame, target: StatusTarget) -> DataFrame:
    """Plain parallel append of a batch's accepted records (one per
    position); no duplicate check. Returns the table afterwards."""
    flat = messages.distinct_positions(messages.flatten_status(batch))
    append_rows(messages.to_status_rows(flat), target)
    return target.read(spark)


def repair_status_table(spark: SparkSession, target: StatusTarget,
                        staging: str | None = None) -> DataFrame:
    """Rewrite the table in place without extra copies of a source position.

    The repaired rows are first written to ``staging`` (by default a new
    folder under the session's checkpoint root), which also cuts their
    lineage to the table; the table is then replaced from that copy. Should
    the replacement fail, the staging copy holds the complete repaired table.
    """
    from contrail.operators.status_table import without_position_copies

    staging = staging or f"{work_dir(spark, 'repair_status_table')}/repaired"
    without_position_copies(target.read(spark)).write.parquet(staging)
    target.overwrite(spark.read.parquet(staging))
    return target.read(spark)


def run_ingest(spark: SparkSession, stream: DataFrame, target: StatusTarget,
               work: str) -> DataFrame:
    """Run the ingest of ``stream`` into ``target`` to the end of the
    available records; return the table."""
    run_to_end(ingest.ingest_status(stream, target, f"{work}/checkpoint",
                                    rejects_path=f"{work}/rejected"))
    return target.read(spark)


def ingest_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the status topic into a new status table."""
    work = work_dir(spark, "ingest_status_feed")
    return run_ingest(spark, feed_stream(spark, base_dir), ParquetTarget(f"{work}/flights"), work)


def compact_status_table(stream: DataFrame, work: str, fan_in: int = 8) -> DataFrame:
    """Ingest ``stream`` and merge small files between its batches.

    Returns all records of table and quarantine: those accepted with their fields, the
    others with their reason.
    """
    spark, lake = stream.sparkSession, StatusLake(f"{work}/status", fan_in)
    run_to_end(lake.ingest(stream, f"{work}/checkpoint"))
    for ledger in (lake.table, lake.quarantine):
        ledger.folders.remove_replaced(spark)
    accepted = lake.rows(spark).select(*POSITION, *STATUS_FIELDS)
    return accepted.unionByName(lake.rejected(spark).select(*POSITION, "reject_reason"), allowMissingColumns=True)


def recover_rejected_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status table after records that lacked only their envelope are taken back."""
    work = work_dir(spark, "recover_rejected_status")
    lake = StatusLake(f"{work}/status")
    run_to_end(lake.ingest(feed_stream(spark, base_dir), f"{work}/checkpoint"))
    lake.recover(spark)
    return lake.rows(spark)


# -- stream queries --------------------------------------------------------------

def read_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic from its earliest record, one row per source position."""
    work = work_dir(spark, "read_status_feed")
    run_to_end(ingest.land_status(feed_stream(spark, base_dir), f"{work}/landed",
                                  f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/landed").select("msg_partition", "msg_offset", "msg_ts", "value")


def rejected_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine: each rejected record with raw bytes and reason."""
    work = work_dir(spark, "rejected_status")
    run_to_end(ingest.quarantine_status(feed_stream(spark, base_dir), f"{work}/rejected",
                                        f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/rejected").select(*POSITION, "value", "reject_reason")


def tail_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record decoded as it arrives, shown on the console."""
    work = work_dir(spark, "tail_status_feed")
    run_to_end(tail.tail_status(feed_stream(spark, base_dir), f"{work}/checkpoint",
                                sink_path=f"{work}/decoded"))
    return spark.read.parquet(f"{work}/decoded").select(*POSITION, "msg_ts", "data")


def current_flight_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current status of every flight, merged on the flight number."""
    work = work_dir(spark, "current_flight_status")
    run_to_end(status_views.track_current_status(feed_stream(spark, base_dir), f"{work}/current",
                                                 f"{work}/checkpoint"))
    return status_views.current_status(spark, f"{work}/current")


def _analytics(spark: SparkSession, base_dir: str, name: str, outputs: tuple[str, ...]) -> str:
    work = work_dir(spark, name)
    run_to_end(status_views.track_status_analytics(feed_stream(spark, base_dir), work,
                                                   f"{work}/checkpoint", outputs))
    return work


def status_counts_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status messages per hour of produce time and normalized status."""
    work = _analytics(spark, base_dir, "status_counts_per_hour", ("counts_per_hour",))
    return status_views.counts_per_hour(spark, work)


def cancelled_flights_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights reported cancelled per departure day."""
    work = _analytics(spark, base_dir, "cancelled_flights_by_day", ("cancellations",))
    return status_views.cancelled_by_day(spark, work)


def approx_distinct_flight_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct flights reported per departure day."""
    work = _analytics(spark, base_dir, "approx_distinct_flight_numbers", ("distinct_flights",))
    return status_views.distinct_flights_by_day(spark, work)


def status_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """An event for every change of a flight's status."""
    work = _analytics(spark, base_dir, "status_change_events", ())
    return status_views.change_events(spark, work)


def gate_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """An event for every change of a flight's gate."""
    work = _analytics(spark, base_dir, "gate_change_events", ())
    return status_views.gate_changes(spark, work)


def departure_time_slips(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each flight's announced departure moved, per departure day."""
    work = _analytics(spark, base_dir, "departure_time_slips", ("departure_slices",))
    return status_views.departure_slips(spark, work)


def overdue_flight_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """An alert for each announced arrival that passed without further news of the flight."""
    work = _analytics(spark, base_dir, "overdue_flight_alerts", ("clock",))
    return status_views.overdue(spark, work)


def status_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the status table made of the topic's records, per topic partition."""
    records = messages.distinct_positions(messages.flatten_status(feed_batch(spark, base_dir)))
    return audit_table(records, read_table(spark, base_dir, STATUS_STORE))


def update_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fetched flight details as a stream from the first one."""
    source = read_table(spark, base_dir, STATUS_UPDATES)
    return stream_table(spark, base_dir, STATUS_UPDATES, source.schema,
                        max_files_per_trigger=FILES_PER_TRIGGER).select("update_id", *STATUS_FIELDS)


def publish_status_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched flight details published to the status topic once each."""
    work = work_dir(spark, "publish_status_updates")
    updates = update_stream(spark, base_dir)
    sink = publish.FolderTopic(f"{work}/topic", STATUS_TOPIC)
    run_to_end(publish.publish_status(updates, sink, f"{work}/published", f"{work}/checkpoint"))
    return publish.sent_ledger(f"{work}/published").recorded(spark).select("update_id", "topic", "value")


PUBLISH_STATUS_UPDATES_SQL = """
SELECT DISTINCT update_id, 'flight_delay_updates' AS topic,
       to_json({'data': {'flight_number': flight_number, 'departure_city': departure_city,
                         'arrival_city': arrival_city, 'departure_time': departure_time,
                         'arrival_time': arrival_time, 'status': status, 'gate': gate}})::VARCHAR AS value
FROM status_updates
"""


# -- reference SQL (DuckDB) ----------------------------------------------------------
# The flattening rules stated once as a CTE chain over a view of status_feed:
# `flat` holds one row per distinct position with its reject reason and typed
# fields, `accepted` the accepted ones with their produce time.

_FIELDS_SQL = ("flight_number", "departure_city", "arrival_city", "departure_time",
               "arrival_time", "status", "gate")
_TIME_PATTERN_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?'"


def _text_sql(name: str) -> str:
    return f"json_extract_string(data, '$.{name}') AS {name}_text"


def _time_sql(name: str) -> str:
    return (f"CASE WHEN regexp_full_match({name}_text, {_TIME_PATTERN_SQL}) "
            f"THEN TRY_CAST({name}_text AS TIMESTAMP) END AS {name}_ts")


_KEYS_SQL = "[" + ", ".join(f"'{f}'" for f in _FIELDS_SQL) + "]"

FLAT_STATUS_CTE = f"""
feed AS (SELECT DISTINCT msg_partition, msg_offset, msg_ts, value FROM status_feed),
body AS (SELECT *, try(decode(value)) AS body FROM feed),
checked AS (SELECT *, coalesce(json_valid(body), false) AS valid FROM body),
enveloped AS (
  SELECT *, CASE WHEN valid AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'OBJECT'
                 THEN json_extract(body, '$.data') END AS data
  FROM checked),
texts AS (
  SELECT *, list_has_all(json_keys(data), {_KEYS_SQL}) AS has_all,
         {', '.join(_text_sql(f) for f in _FIELDS_SQL)}
  FROM enveloped),
typed AS (SELECT *, {_time_sql('departure_time')}, {_time_sql('arrival_time')} FROM texts),
flat AS (
  SELECT *, CASE WHEN NOT valid THEN 'malformed_json'
                 WHEN data IS NULL THEN 'missing_envelope'
                 WHEN NOT has_all THEN 'missing_field'
                 WHEN (departure_time_text IS NOT NULL AND departure_time_ts IS NULL)
                   OR (arrival_time_text IS NOT NULL AND arrival_time_ts IS NULL) THEN 'bad_timestamp'
            END AS reject_reason
  FROM typed),
accepted AS (
  SELECT msg_partition, msg_offset, msg_ts, flight_number_text AS flight_number,
         departure_city_text AS departure_city, arrival_city_text AS arrival_city,
         departure_time_ts AS departure_time, arrival_time_ts AS arrival_time,
         status_text AS status, gate_text AS gate,
         NULLIF(regexp_replace(flight_number_text, '^\\s+|\\s+$', '', 'g'), '') AS flight_key,
         lower(regexp_replace(status_text, '^\\s+|\\s+$', '', 'g')) AS status_norm
  FROM flat WHERE reject_reason IS NULL)
"""

FLATTEN_STATUS_SQL = f"""
WITH {FLAT_STATUS_CTE}
SELECT msg_partition, msg_offset,
       {', '.join(f"CASE WHEN reject_reason IS NULL THEN {f}_{'ts' if f.endswith('_time') else 'text'} END AS {f}" for f in _FIELDS_SQL)},
       reject_reason
FROM flat
"""

STATUS_REJECT_SUMMARY_SQL = f"""
WITH {FLAT_STATUS_CTE}
SELECT r.reject_reason, count(f.reject_reason) AS records
FROM (VALUES ('malformed_json'), ('missing_envelope'), ('missing_field'), ('bad_timestamp')) AS r(reject_reason)
LEFT JOIN flat f ON f.reject_reason = r.reject_reason
GROUP BY r.reject_reason
"""

REJECTED_STATUS_SQL = f"""
WITH {FLAT_STATUS_CTE}
SELECT msg_partition, msg_offset, value, reject_reason FROM flat WHERE reject_reason IS NOT NULL
"""

INGESTED_STATUS_SQL = f"""
WITH {FLAT_STATUS_CTE}
SELECT CAST(NULL AS INTEGER) AS id, flight_number, departure_city, arrival_city, departure_time,
       arrival_time, status, gate, msg_partition, msg_offset
FROM accepted
"""

RECOVERED_STATUS_SQL = f"""
WITH {FLAT_STATUS_CTE},
bare AS (SELECT msg_partition, msg_offset, {', '.join(f"json_extract_string(body, '$.{f}') AS {f}_text" for f in _FIELDS_SQL)}
         FROM flat WHERE reject_reason = 'missing_envelope' AND json_type(body) = 'OBJECT'
           AND list_has_all(json_keys(body), {_KEYS_SQL})),
timed AS (SELECT *, {_time_sql('departure_time')}, {_time_sql('arrival_time')} FROM bare)
SELECT CAST(NULL AS INTEGER) AS id, flight_number, departure_city, arrival_city, departure_time, arrival_time, status, gate,
       msg_partition, msg_offset
FROM accepted
UNION ALL
SELECT NULL, flight_number_text, departure_city_text, arrival_city_text, departure_time_ts, arrival_time_ts, status_text,
       gate_text, msg_partition, msg_offset
FROM timed
WHERE (departure_time_text IS NULL OR departure_time_ts IS NOT NULL) AND (arrival_time_text IS NULL OR arrival_time_ts IS NOT NULL)
"""

CURRENT_FLIGHT_STATUS_SQL = f"""
WITH {FLAT_STATUS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flight_key
                               ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS rn
  FROM accepted WHERE flight_key IS NOT NULL)
SELECT flight_key AS flight_number, departure_city, arrival_city, departure_time, arrival_time,
       status, gate, msg_ts AS last_msg_ts, msg_partition, msg_offset
FROM ranked WHERE rn = 1
"""

STATUS_COUNTS_PER_HOUR_SQL = f"""
WITH {FLAT_STATUS_CTE}
SELECT date_trunc('hour', msg_ts) AS window_start, status_norm AS status, count(*) AS messages
FROM accepted GROUP BY ALL
"""

STATUS_CHANGE_EVENTS_SQL = f"""
WITH {FLAT_STATUS_CTE},
ordered AS (
  SELECT *, lag(status) OVER w AS previous_status, lag(status_norm) OVER w AS previous_norm,
         row_number() OVER w AS seq
  FROM accepted WHERE flight_key IS NOT NULL
  WINDOW w AS (PARTITION BY flight_key ORDER BY msg_ts, msg_partition, msg_offset))
SELECT flight_key AS flight_number, msg_partition, msg_offset, msg_ts,
       CASE WHEN seq > 1 THEN previous_status END AS previous_status, status
FROM ordered
WHERE seq = 1 OR previous_norm IS DISTINCT FROM status_norm
"""

GATE_CHANGE_EVENTS_SQL = f"""
WITH {FLAT_STATUS_CTE},
normal AS (SELECT *, lower(regexp_replace(gate, '^\\s+|\\s+$', '', 'g')) AS gate_norm FROM accepted),
ordered AS (
  SELECT *, lag(gate) OVER w AS previous_gate, lag(gate_norm) OVER w AS previous_norm, row_number() OVER w AS seq
  FROM normal WHERE flight_key IS NOT NULL
  WINDOW w AS (PARTITION BY flight_key ORDER BY msg_ts, msg_partition, msg_offset))
SELECT flight_key AS flight_number, msg_partition, msg_offset, msg_ts, previous_gate, gate
FROM ordered
WHERE seq = 1 OR previous_norm IS DISTINCT FROM gate_norm
"""

OVERDUE_FLIGHT_ALERTS_SQL = f"""
WITH {FLAT_STATUS_CTE},
ordered AS (
  SELECT *, lead(msg_ts) OVER (PARTITION BY flight_key ORDER BY msg_ts, msg_partition, msg_offset) AS heard_again_at
  FROM accepted WHERE flight_key IS NOT NULL)
SELECT flight_key AS flight_number, msg_partition, msg_offset, arrival_time, status, heard_again_at
FROM ordered
WHERE arrival_time < coalesce(heard_again_at, (SELECT max(msg_ts) FROM status_feed))
  AND (status_norm IS NULL OR status_norm NOT IN ('landed', 'cancelled', 'diverted'))
"""

DEPARTURE_TIME_SLIPS_SQL = f"""
WITH {FLAT_STATUS_CTE},
ordered AS (
  SELECT *, CAST(departure_time AS DATE) AS departure_date, row_number() OVER w AS seq,
         lag(departure_time) OVER w AS previous
  FROM accepted WHERE flight_key IS NOT NULL AND departure_time IS NOT NULL
  WINDOW w AS (PARTITION BY flight_key, CAST(departure_time AS DATE) ORDER BY msg_ts, msg_partition, msg_offset))
SELECT flight_key AS flight_number, departure_date, arg_min(departure_time, seq) AS first_departure_time,
       arg_max(departure_time, seq) AS last_departure_time,
       date_diff('microsecond', arg_min(departure_time, seq), arg_max(departure_time, seq)) / 6e7 AS slip_minutes,
       count(*) FILTER (WHERE departure_time <> previous) AS revisions
FROM ordered GROUP BY ALL
"""

STATUS_TABLE_AUDIT_SQL = f"""
WITH {FLAT_STATUS_CTE},
fields AS (SELECT msg_partition, msg_offset, row(flight_number, departure_city, arrival_city, departure_time,
                                                 arrival_time, status, gate) AS fields FROM accepted),
stored AS (SELECT msg_partition, msg_offset, row(flight_number, departure_city, arrival_city, departure_time,
                                                 arrival_time, status, gate) AS fields
           FROM status_store),
placed AS (SELECT * FROM stored WHERE msg_partition IS NOT NULL AND msg_offset IS NOT NULL),
last AS (SELECT msg_partition, max(msg_offset) AS last FROM placed GROUP BY ALL),
records AS (
  SELECT a.msg_partition, count(s.copies) AS loaded,
         count(*) FILTER (WHERE s.copies IS NULL AND (l.last IS NULL OR a.msg_offset > l.last)) AS pending,
         count(*) FILTER (WHERE s.copies IS NULL AND a.msg_offset < l.last) AS lost, count(*) AS accepted,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM placed p
           WHERE p.msg_partition = a.msg_partition AND p.msg_offset = a.msg_offset
             AND p.fields IS DISTINCT FROM a.fields)) AS differing
  FROM fields a LEFT JOIN last l USING (msg_partition)
  LEFT JOIN (SELECT msg_partition, msg_offset, count(*) AS copies FROM placed GROUP BY ALL) s
    USING (msg_partition, msg_offset)
  GROUP BY ALL),
positions AS (
  SELECT p.msg_partition, sum(copies - 1) AS extra_copies, count(*) FILTER (WHERE a.msg_offset IS NULL) AS unexplained
  FROM (SELECT msg_partition, msg_offset, count(*) AS copies FROM placed GROUP BY ALL) p
  LEFT JOIN fields a USING (msg_partition, msg_offset) GROUP BY ALL),
partitions AS (SELECT msg_partition FROM status_feed UNION SELECT msg_partition FROM status_store),
unplaced AS (SELECT msg_partition, count(*) AS unplaced FROM stored
             WHERE msg_partition IS NULL OR msg_offset IS NULL GROUP BY ALL)
SELECT p.msg_partition, coalesce(accepted, 0) AS accepted, coalesce(loaded, 0) AS loaded, coalesce(pending, 0) AS pending,
       coalesce(lost, 0) AS lost, coalesce(extra_copies, 0) AS extra_copies, coalesce(differing, 0) AS differing,
       coalesce(unexplained, 0) AS unexplained, coalesce(unplaced, 0) AS unplaced
FROM partitions p LEFT JOIN records r ON r.msg_partition IS NOT DISTINCT FROM p.msg_partition
LEFT JOIN positions q ON q.msg_partition IS NOT DISTINCT FROM p.msg_partition
LEFT JOIN unplaced u ON u.msg_partition IS NOT DISTINCT FROM p.msg_partition
"""

DELIVERED_UPDATES_SQL = f"""
WITH fetched AS (SELECT DISTINCT update_id, {", ".join(_FIELDS_SQL)} FROM status_updates),
texts AS (SELECT *, departure_time AS departure_time_text,
                 arrival_time AS arrival_time_text FROM fetched),
typed AS (SELECT *, {_time_sql('departure_time')}, {_time_sql('arrival_time')} FROM texts)
SELECT CAST(NULL AS INTEGER) AS id, flight_number, departure_city, arrival_city, departure_time_ts AS departure_time,
       arrival_time_ts AS arrival_time, status, gate
FROM typed
WHERE (departure_time IS NULL OR departure_time_ts IS NOT NULL) AND (arrival_time IS NULL OR arrival_time_ts IS NOT NULL)
"""

CANCELLED_FLIGHTS_BY_DAY_SQL = f"""
WITH {FLAT_STATUS_CTE}
SELECT CAST(departure_time AS DATE) AS departure_date, count(DISTINCT flight_key) AS cancelled_flights,
       count(*) AS cancellation_messages
FROM accepted
WHERE flight_key IS NOT NULL AND status_norm = 'cancelled' AND departure_time IS NOT NULL
GROUP BY ALL
"""
