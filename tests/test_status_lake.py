"""Merging the files of a stream, and taking records back from the quarantine."""

import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.schemas import POSITION, STATUS_FEED_SCHEMA
from contrail.streaming import folders as folders_module
from contrail.streaming.folders import BatchFolders
from contrail.streaming.ledger import batch_ids
from contrail.streaming.runner import run_to_end
from contrail.streaming.status_lake import StatusLake
from tests import status_reference as ref
from tests.test_streams import COLS, feed_rows, table_rows


def numbers(spark, rows):
    return spark.createDataFrame([(n,) for n in rows], "n int")


def held(table, spark):
    return sorted(row.n for row in table.read(spark).collect())


def test_merges_keep_every_row_and_few_folders(spark):
    table = BatchFolders(tempfile.mkdtemp(prefix="contrail-merge-"), fan_in=2)
    for k in range(12):
        table.write(numbers(spark, [k, k]), f"stream-{k}")
        before = table.read(spark)
        table.merge(spark)
        # A reader that began before the merge still finds its files.
        assert sorted(row.n for row in before.collect()) == held(table, spark) == sorted([*range(k + 1)] * 2)
    table.remove_replaced(spark)
    assert table.replaced(spark) == []
    assert len(batch_ids(spark, table.path)) <= 6


def test_interrupted_merge_changes_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="contrail-merge-")
    table = BatchFolders(path, fan_in=2)
    for k in range(3):
        table.write(numbers(spark, [k]), f"stream-{k}")
    write = folders_module.write_batch

    def fail(rows, target, batch_id):
        if target == path:
            raise OSError("stopped for the test")
        write(rows, target, batch_id)

    monkeypatch.setattr(folders_module, "write_batch", fail)
    with pytest.raises(OSError):
        table.merge(spark)
    monkeypatch.undo()
    assert held(table, spark) == [0, 1, 2]
    assert table.merge(spark) and held(table, spark) == [0, 1, 2]
    # Another process sees the same rows, removes nothing of the first one's, and can merge on.
    other = BatchFolders(path, fan_in=2)
    for k in range(3, 6):
        other.write(numbers(spark, [k]), f"stream-{k}")
        other.merge(spark)
    assert held(other, spark) == held(table, spark) == [*range(6)]
    assert {"stream-0", "stream-1"} <= set(other.replaced(spark))


def test_replayed_batch_after_a_merge_adds_nothing(spark):
    lake = StatusLake(tempfile.mkdtemp(prefix="contrail-lake-"), fan_in=2)
    rows = [spark.createDataFrame([(0, k)], "msg_partition int, msg_offset long") for k in range(3)]
    for k in range(3):
        lake.table.add_new(rows[k], f"stream-{k}")
    assert lake.table.folders.merge(spark)
    for k in range(3):
        lake.table.add_new(rows[k], f"stream-{k}")
    assert sorted(row.msg_offset for row in lake.table.recorded(spark).collect()) == [0, 1, 2]


#: Made-up messages: complete without envelope, with a number, with a null, a key missing, a bad time, no object.
FIELDS = dict(flight_number="T 1", departure_city="A", arrival_city="B", departure_time="2024-04-01 10:00:00",
              arrival_time="2024-04-01T11:00:00.5", status=None, gate="1")
BODIES = [json.dumps({"data": FIELDS}), json.dumps(FIELDS), json.dumps(FIELDS | {"flight_number": 12, "data": 3, "more": []}),
          json.dumps({k: v for k, v in FIELDS.items() if k != "gate"}), json.dumps(FIELDS | {"arrival_time": "soon"}),
          "[1]", '"text"', '{"flight_number": ', ""]


def test_recovery_moves_complete_records_once(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="contrail-recover-")
    feed = spark.createDataFrame([(0, k, None, bytearray(body.encode())) for k, body in enumerate(BODIES)], STATUS_FEED_SCHEMA)
    feed.write.parquet(f"{work}/feed")
    lake = StatusLake(f"{work}/status")
    run_to_end(lake.ingest(spark.readStream.schema(STATUS_FEED_SCHEMA).parquet(f"{work}/feed"), f"{work}/checkpoint"))
    untouched = {(row.msg_offset, bytes(row.value), row.reject_reason) for row in lake.rejected(spark).collect()}

    # Stopped after the table has them, before they leave the quarantine.
    with monkeypatch.context() as stop:
        stop.setattr(BatchFolders, "rewrite", lambda *_: (_ for _ in ()).throw(OSError("stopped for the test")))
        with pytest.raises(OSError):
            lake.recover(spark)
    for _ in range(2):
        lake = StatusLake(f"{work}/status")
        lake.recover(spark)
        rows = {row.msg_offset: row for row in lake.rows(spark).collect()}
        assert lake.rows(spark).count() == 3 and set(rows) == {0, 1, 2}
        assert rows[2].flight_number == "12" and rows[1].status is None
        assert rows[1].arrival_time == rows[0].arrival_time
        assert ({(row.msg_offset, bytes(row.value), row.reject_reason) for row in lake.rejected(spark).collect()}
                == {record for record in untouched if record[0] > 2})


def test_merging_ingest_holds_every_record(spark, odd):
    work = tempfile.mkdtemp(prefix="contrail-lake-")
    feed = spark.read.parquet(f"{odd}/status_feed.parquet")
    feed.repartition(5).write.parquet(f"{work}/feed")
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/feed")
    lake = StatusLake(f"{work}/status", fan_in=2)
    run_to_end(lake.ingest(stream, f"{work}/checkpoint"))
    assert table_rows(lake.rows(spark), COLS) == Counter(
        tuple(r[c] for c in COLS) for r in ref.accepted_records(feed_rows(odd)))
    want = {(p, o, ref.flatten(v)[0]) for p, o, _, v in feed_rows(odd) if ref.flatten(v)[0]}
    found = [tuple(row) for row in lake.rejected(spark).select(*POSITION, F.col("reject_reason")).collect()]
    assert set(found) == want and len(found) == len(want)
