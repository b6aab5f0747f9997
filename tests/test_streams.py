"""Streaming jobs: ingest, resume, live views, publish and tail, checked
against brute-force results, in one micro-batch and in many."""

import json
import os
import tempfile
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.operators import status_analytics as sa
from contrail.operators.messages import decode_status
from contrail.sources.status_topic import read_status_stream
from contrail.streaming import  status_views, tail
from contrail.streaming.ledger import read_batches
from contrail.streaming.runner import run_to_end
from tests import status_reference as ref


def feed_rows(base):
    t = pq.read_table(os.path.join(base, "status_feed.parquet")).to_pylist()
    return [(r["msg_partition"], r["msg_offset"], r["msg_ts"], r["value"]) for r in t]


@pytest.fixture(scope="module")
def accepted(odd):
    return ref.accepted_records(feed_rows(odd))


@pytest.fixture(scope="module")
def split_feed(spark, odd):
    """The odd feed cut into five files, so a stream reading one file per
    trigger sees late records and second copies in later micro-batches."""
    folder = tempfile.mkdtemp(prefix="contrail-feed-")
    feed = spark.read.parquet(os.path.join(odd, "status_feed.parquet"))
    rows = feed.withColumn("_n", F.monotonically_increasing_id())
    for i in range(5):
        rows.where(F.col("_n") % 5 == i).drop("_n").coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _stream(spark, odd, split_feed, kind):
    if kind == "one":
        return read_status_stream(spark, odd, file_glob="status_feed.parquet")
    return (spark.readStream.schema(spark.read.parquet(odd + "/status_feed.parquet").schema)
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .parquet(split_feed))


def table_rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


COLS = ("flight_number", "departure_city", "arrival_city", "departure_time", "arrival_time",
        "status", "gate", "msg_partition", "msg_offset")


def _latest(accepted):
    best = {}
    for r in accepted:
        key = ref.flight_key(r["flight_number"])
        if key is None:
            continue
        order = (r["msg_ts"], r["msg_partition"], r["msg_offset"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    return best


@pytest.mark.parametrize("kind", ["one", "many"])
def test_current_status_keeps_latest_record_per_flight(spark, odd, split_feed, accepted, kind):
    work = tempfile.mkdtemp(prefix="contrail-current-")
    run_to_end(status_views.track_current_status(_stream(spark, odd, split_feed, kind),
                                                 f"{work}/current", f"{work}/ck"))
    got = {r["flight_number"]: r for r in status_views.current_status(spark, f"{work}/current").collect()}
    want = _latest(accepted)
    assert set(got) == set(want)
    for key, (_, r) in want.items():
        g = got[key]
        assert (g["last_msg_ts"], g["msg_partition"], g["msg_offset"], g["status"], g["gate"]) == \
               (r["msg_ts"], r["msg_partition"], r["msg_offset"], r["status"], r["gate"])


def _changes(accepted):
    per_key = defaultdict(list)
    for r in accepted:
        key = ref.flight_key(r["flight_number"])
        if key is not None:
            per_key[key].append(r)
    events = set()
    for key, rows in per_key.items():
        rows.sort(key=lambda r: (r["msg_ts"], r["msg_partition"], r["msg_offset"]))
        prev = None
        for i, r in enumerate(rows):
            if i == 0 or ref.norm_status(r["status"]) != ref.norm_status(prev["status"]):
                events.add((key, r["msg_partition"], r["msg_offset"], r["msg_ts"],
                            None if i == 0 else prev["status"], r["status"]))
            prev = r
    return events


@pytest.mark.parametrize("kind", ["one", "many"])
def test_views_match_brute_force(spark, odd, split_feed, accepted, kind):
    work = tempfile.mkdtemp(prefix="contrail-views-")
    run_to_end(status_views.track_status_analytics(_stream(spark, odd, split_feed, kind), work,
                                                   f"{work}/ck"))
    # counts per hour and status
    counts = defaultdict(int)
    for r in accepted:
        hour = r["msg_ts"].replace(minute=0, second=0, microsecond=0)
        counts[(hour, ref.norm_status(r["status"]))] += 1
    got = {(r[0], r[1]): r[2] for r in status_views.counts_per_hour(spark, work).collect()}
    assert got == dict(counts)
    # status changes
    got_events = {tuple(r) for r in status_views.change_events(spark, work).collect()}
    assert got_events == _changes(accepted)
    # cancellations per departure day
    flights, msgs = defaultdict(set), defaultdict(int)
    exact = defaultdict(set)
    for r in accepted:
        key = ref.flight_key(r["flight_number"])
        if key is None or r["departure_time"] is None:
            continue
        day = r["departure_time"].date()
        exact[day].add(key)
        if ref.norm_status(r["status"]) == "cancelled":
            flights[day].add(key)
            msgs[day] += 1
    got = {r[0]: (r[1], r[2]) for r in status_views.cancelled_by_day(spark, work).collect()}
    assert got == {d: (len(flights[d]), msgs[d]) for d in flights}
    # approximate distinct flights per departure day
    approx = {r[0]: r[1] for r in status_views.distinct_flights_by_day(spark, work).collect()}
    assert set(approx) == set(exact)
    for day, keys in exact.items():
        n = len(keys)
        assert abs(approx[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_change_events_split_a_hot_flight_across_slices(spark):
    # Made up for the test: one flight reporting every 20 minutes over a day,
    # one late record, a case-only change and NULL statuses.
    import datetime as dt
    t0 = dt.datetime(2024, 4, 1)
    statuses = ["scheduled", "Scheduled ", "boarding", None, None, "departed", "landed", "LANDED"]
    rows = [(0, i, t0 + dt.timedelta(minutes=20 * i), " QK100 ", statuses[i % len(statuses)])
            for i in range(72)]
    rows.append((1, 999, t0 + dt.timedelta(minutes=20 * 5 + 1), "QK100", "delayed"))
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_ts timestamp, "
                                     "flight_number string, status string") \
        .withColumn("msg_ts", F.col("msg_ts").cast("timestamp_ntz"))
    for unit in ("hour", "day", "minute"):
        got = {tuple(r) for r in sa.status_change_events(df, unit).collect()}
        recs = [dict(msg_partition=p, msg_offset=o, msg_ts=t, flight_number=f, status=s)
                for p, o, t, f, s in rows]
        assert got == _changes(recs)


@pytest.mark.parametrize("kind", ["one", "many"])
def test_departure_slips_do_not_depend_on_arrival_order(spark, odd, split_feed, accepted, kind):
    work = tempfile.mkdtemp(prefix="contrail-slips-")
    run_to_end(status_views.track_status_analytics(_stream(spark, odd, split_feed, kind), work, f"{work}/ck",
                                                   ("departure_slices",)))
    told = defaultdict(list)
    for r in accepted:
        flight = ref.flight_key(r["flight_number"])
        if flight and r["departure_time"]:
            told[flight, r["departure_time"].date()].append(
                (r["msg_ts"], r["msg_partition"], r["msg_offset"], r["departure_time"]))
    expected = {}
    for key, records in told.items():
        times = [time for *_, time in sorted(records)]
        expected[key] = (times[0], times[-1], (times[-1] - times[0]).total_seconds() / 60,
                         sum(a != b for a, b in zip(times, times[1:])))
    found = status_views.departure_slips(spark, work).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected and len(found) == len(expected)


def test_unreadable_output_is_not_taken_for_absent(spark):
    folder = tempfile.mkdtemp(prefix="contrail-unreadable-")
    assert read_batches(spark, f"{folder}/none") is None
    assert read_batches(spark, folder) is None
    spark.range(1).write.parquet(f"{folder}/batch_id=0")
    spark.range(1).write.parquet(f"{folder}/part/other=0")
    with pytest.raises(Exception):
        read_batches(spark, folder)


def test_tail_decodes_every_record(spark, odd):
    work = tempfile.mkdtemp(prefix="contrail-tail-")
    lines = []
    run_to_end(tail.tail_status(read_status_stream(spark, odd, file_glob="status_feed.parquet"),
                                f"{work}/ck", sink_path=f"{work}/decoded", out=lines.append))
    got = spark.read.parquet(f"{work}/decoded").collect()
    rows = feed_rows(odd)
    assert len(got) == len(rows)
    assert len([line for line in lines if not line.startswith("--")]) == len(rows)
    want = sorted((p, o, repr(ref.decode(v))) for p, o, _, v in rows)
    assert sorted((r["msg_partition"], r["msg_offset"],
                   repr(None if r["data"] is None else tuple(r["data"]))) for r in got) == want


def test_tail_sends_little_to_the_driver(spark, sf001):
    decoded = decode_status(spark.read.parquet(os.path.join(sf001, "status_feed.parquet"))).collect()
    blocks = list(tail.packed_lines(decoded, lines=1000))
    assert [line for block in blocks for line in zlib.decompress(block).decode().split("\n")] == list(map(tail.format_record, decoded))
    assert sum(map(len, blocks)) < 45 * len(decoded)


def test_tail_keeps_a_record_with_line_breaks_on_one_line(spark):
    # Made up for this test: a gate that holds line breaks, and a body that isn't JSON.
    bodies = [json.dumps({"data": {"gate": "A\n1\r\u2028é"}}).encode(), b"\n"]
    rows = decode_status(spark.createDataFrame([(0, k, body) for k, body in enumerate(bodies)], "msg_partition int, msg_offset long, value binary")
                         .selectExpr("*", "TIMESTAMP_NTZ '2024-04-01 00:00:00' AS msg_ts")).collect()
    assert zlib.decompress(*tail.packed_lines(rows)).decode().split("\n") == list(map(tail.format_record, rows))


def test_stream_views_equal_batch_operators(spark, odd, split_feed):
    from contrail.operators.messages import flatten_status
    work = tempfile.mkdtemp(prefix="contrail-batch-")
    run_to_end(status_views.track_status_analytics(_stream(spark, odd, split_feed, "many"), work,
                                                   f"{work}/ck"))
    run_to_end(status_views.track_current_status(_stream(spark, odd, split_feed, "many"),
                                                 f"{work}/current", f"{work}/ck2"))
    feed = spark.read.parquet(os.path.join(odd, "status_feed.parquet")).distinct()
    records = (flatten_status(feed, keep=("msg_partition", "msg_offset", "msg_ts"))
               .where("reject_reason IS NULL").drop("reject_reason"))
    same = lambda a, b: Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))
    assert same(sa.status_counts_per_hour(records), status_views.counts_per_hour(spark, work))
    assert same(sa.cancelled_flights_by_day(records), status_views.cancelled_by_day(spark, work))
    assert same(sa.status_change_events(records), status_views.change_events(spark, work))
    assert same(sa.latest_by_flight(records), status_views.current_status(spark, f"{work}/current"))
    batch = {r[0]: r[1] for r in sa.approx_distinct_flights(records).collect()}
    stream = {r[0]: r[1] for r in status_views.distinct_flights_by_day(spark, work).collect()}
    assert set(batch) == set(stream)
    assert all(abs(batch[d] - stream[d]) <= max(1, 0.05 * stream[d]) for d in batch)


def test_replayed_analytics_batch_counts_once(spark, odd, accepted):
    from contrail.streaming.status_views import analytics_batch, counts_per_hour
    work = tempfile.mkdtemp(prefix="contrail-replay-views-")
    feed = spark.read.parquet(os.path.join(odd, "status_feed.parquet"))
    first, second = feed.randomSplit([0.5, 0.5], seed=7)
    analytics_batch(first, 0, work, ("counts_per_hour",))
    analytics_batch(first, 0, work, ("counts_per_hour",))
    analytics_batch(second, 1, work, ("counts_per_hour",))
    analytics_batch(feed, 2, work, ("counts_per_hour",))
    total = sum(r["messages"] for r in counts_per_hour(spark, work).collect())
    assert total == len(accepted)


def test_tables_stored_as_folders_stream_too(spark, odd):
    from contrail.plans import status as plans
    base = tempfile.mkdtemp(prefix="contrail-folders-")
    spark.read.parquet(os.path.join(odd, "status_feed.parquet")).repartition(3) \
        .write.parquet(os.path.join(base, "status_feed.parquet"))
    landed = plans.read_status_feed(spark, base)
    assert landed.count() == len({(p, o) for p, o, _, _ in feed_rows(odd)})


def test_late_records_do_not_depend_on_slicing(spark, odd):
    feed = spark.read.parquet(os.path.join(odd, "status_feed.parquet"))
    whole = sorted(map(tuple, sa.late_records(feed, slice_size=10**12).collect()))
    sliced = sorted(map(tuple, sa.late_records(feed, slice_size=7).collect()))
    assert whole == sliced
    assert sum(r[2] for r in whole) > 0



def test_change_events_carry_across_empty_days(spark):
    # Made up for the test: one flight over five days with a silent day, and a
    # second flight whose first record comes late.
    import datetime as dt
    t0 = dt.datetime(2024, 4, 1, 22, 0)
    statuses = ["scheduled", "boarding", "boarding", "departed", "landed"]
    rows = []
    for day in (0, 1, 3, 4):
        for i, st_ in enumerate(statuses):
            rows.append((0, len(rows), t0 + dt.timedelta(days=day, hours=i), "QK1", st_))
    rows.append((1, 500, t0 + dt.timedelta(days=2), "QK1", "LANDED "))
    rows.append((1, 501, t0 - dt.timedelta(days=3), "ZB9", None))
    rows.append((1, 502, t0, "ZB9", None))
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_ts timestamp, "
                                     "flight_number string, status string") \
        .withColumn("msg_ts", F.col("msg_ts").cast("timestamp_ntz"))
    recs = [dict(msg_partition=p, msg_offset=o, msg_ts=t, flight_number=f, status=s)
            for p, o, t, f, s in rows]
    for unit in ("minute", "hour", "day"):
        assert {tuple(r) for r in sa.status_change_events(df, unit).collect()} == _changes(recs)
