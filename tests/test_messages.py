"""Status message decoding, validation, flattening and encoding, checked
against the plain-Python rules in status_reference on whole tables."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contrail.operators import messages
from contrail.plans import status as plans
from tests import status_reference as ref


def feed_rows(base):
    t = pq.read_table(os.path.join(base, "status_feed.parquet")).to_pylist()
    return [(r["msg_partition"], r["msg_offset"], r["msg_ts"], r["value"]) for r in t]


# Bodies made up for the test, covering each reject reason and odd valid forms.
MADE_UP_BODIES = [
    b'{"data": {"flight_number": "QK1", "departure_city": "A", "arrival_city": "B", '
    b'"departure_time": "2024-04-01 10:00:00", "arrival_time": "2024-04-01T12:00:00.250", '
    b'"status": "On Time", "gate": null}}',
    b'  {"data":{"flight_number":77,"departure_city":"Caf\\u00e9","arrival_city":"\xc3\x85","departure_time":null,'
    b'"arrival_time":"2024-04-01 12:00:00","status":"x","gate":"G","extra":{"a":[1,2]}}}\n',
    b'{"data": {"flight_number": "QK1"}}',
    b'{"data": null}',
    b'{"data": "text"}',
    b'[{"data": {}}]',
    b'{"flight_number": "QK1"}',
    b'',
    b'   ',
    b'{"data": {"flight_number": "',
    b'{"data": {"flight_number": "Q\xff"}}',
    b'{"data": {}} trailing',
    b'{"data": {}}{"data": {}}',
    b'{"data": {"a": 1}}] [1',
    b"{'data': {}}",
    b'{"data": {"flight_number": NaN}}',
    b'{"data": {"flight_number": "1", "departure_city": "A", "arrival_city": "B", '
    b'"departure_time": "2024-04-31 10:00:00", "arrival_time": null, "status": "s", "gate": "g"}}',
    b'{"data": {"flight_number": "1", "departure_city": "A", "arrival_city": "B", '
    b'"departure_time": "2024-04-05", "arrival_time": null, "status": "s", "gate": "g"}}',
    b'{"data": {"flight_number": "1", "departure_city": "A", "arrival_city": "B", '
    b'"departure_time": " 2024-04-05 10:00:00", "arrival_time": "soon", "status": "s", "gate": "g"}}',
    b'{"data": {"flight_number": "1", "departure_city": "A", "arrival_city": "B", '
    b'"departure_time": "", "arrival_time": null, "status": "s", "gate": "g"}}',
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(0, i, None, bytearray(b)) for i, b in enumerate(MADE_UP_BODIES)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_ts timestamp_ntz, value binary")


def test_made_up_bodies_follow_the_rules(made_up):
    got = {r["msg_offset"]: r for r in messages.flatten_status(made_up).collect()}
    for i, body in enumerate(MADE_UP_BODIES):
        reason, fields = ref.flatten(body)
        assert got[i]["reject_reason"] == reason, (i, body)
        if fields is not None:
            assert tuple(got[i][k] for k in ref.FIELDS) == fields


def test_made_up_bodies_decode(made_up):
    got = {r["msg_offset"]: r["data"] for r in messages.decode_status(made_up).collect()}
    for i, body in enumerate(MADE_UP_BODIES):
        want = ref.decode(body)
        assert (None if got[i] is None else tuple(got[i])) == want, (i, body)


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_flatten_matches_reference_on_whole_feed(spark, request, table):
    base = request.getfixturevalue(table)
    want = {}
    for part, off, _, value in feed_rows(base):
        want[(part, off)] = ref.flatten(value)
    got = plans.flatten_status(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        reason, fields = want[(r["msg_partition"], r["msg_offset"])]
        assert r["reject_reason"] == reason
        if fields is not None:
            assert tuple(r[k] for k in ref.FIELDS) == fields
        else:
            assert all(r[k] is None for k in ref.FIELDS)


def test_decode_matches_reference_on_whole_feed(spark, odd):
    want = {(p, o): ref.decode(v) for p, o, _, v in feed_rows(odd)}
    got = plans.decode_status(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        data = None if r["data"] is None else tuple(r["data"])
        assert data == want[(r["msg_partition"], r["msg_offset"])]


def test_reject_summary_has_four_reasons_adding_up(spark, odd):
    summary = {r["reject_reason"]: r["records"] for r in plans.status_reject_summary(spark, odd).collect()}
    assert set(summary) == set(messages.REJECT_REASONS)
    want = {}
    for (p, o), (reason, _) in {(p, o): ref.flatten(v) for p, o, _, v in feed_rows(odd)}.items():
        if reason:
            want[reason] = want.get(reason, 0) + 1
    assert summary == {k: want.get(k, 0) for k in messages.REJECT_REASONS}


def test_encode_then_flatten_gives_back_the_row(spark, odd):
    store = spark.read.parquet(os.path.join(odd, "status_store.parquet"))
    encoded = plans.encode_status(spark, odd)
    assert encoded.count() == store.count()
    for row in encoded.limit(500).collect():
        obj = json.loads(row["value"])
        assert list(obj) == ["data"] and set(obj["data"]) == set(ref.FIELDS)
    flat = messages.flatten_status(
        store.select("msg_partition", "msg_offset",
                     messages.status_json().cast("binary").alias("value"),
                     *[F.col(c).alias(f"orig_{c}") for c in ref.FIELDS]),
        keep=("msg_partition", "msg_offset", *[f"orig_{c}" for c in ref.FIELDS]))
    bad = flat.where(F.col("reject_reason").isNotNull()).count()
    assert bad == 0
    mismatched = flat.where(~F.expr(" AND ".join(
        f"orig_{c} <=> {c}" for c in ("flight_number", "departure_city", "arrival_city", "status", "gate"))))
    assert mismatched.count() == 0
    # Times round-trip at whole seconds, the message's precision.
    for c in ("departure_time", "arrival_time"):
        assert flat.where(~F.date_trunc("second", F.col(f"orig_{c}")).eqNullSafe(F.col(c))).count() == 0


def test_explicit_null_is_accepted_and_missing_key_rejected(spark):
    # Made up for the test: the same record with gate null and without gate.
    with_null = b'{"data": {"flight_number": "1", "departure_city": "A", "arrival_city": "B", ' \
                b'"departure_time": null, "arrival_time": null, "status": "s", "gate": null}}'
    without = with_null.replace(b', "gate": null', b"")
    df = spark.createDataFrame([(0, 1, bytearray(with_null)), (0, 2, bytearray(without))],
                               "msg_partition int, msg_offset bigint, value binary")
    reasons = {r["msg_offset"]: r["reject_reason"] for r in messages.flatten_status(df).collect()}
    assert reasons == {1: None, 2: "missing_field"}


def test_numbers_keep_the_text_they_were_written_in(spark):
    fields = {"flight_number": "1.50", "departure_city": "1e3", "arrival_city": "-0", "status": "12.0E-1",
              "gate": '{"x":"2.50 - 0.10","y":[7]}', "departure_time": "null", "arrival_time": "null"}
    body = '{"n": 0.10, "data": {' + ", ".join(f'"{k}" : {v}' for k, v in fields.items()) + ', "more": "a\\" 1.50, "}}'
    bad = ['{"data": {"flight_number": 1.50, "gate": 01}}', '{"data": {1.50: 2}}', '{"data": {"gate": 1.}}', "[1.5 2.5]"]
    rows = [(k, text.encode()) for k, text in enumerate([body, *bad])]
    found = messages.decode_status(spark.createDataFrame(rows, "k int, value binary")).orderBy("k").collect()
    expected = {k: None if v == "null" else v for k, v in fields.items()}
    assert found[0].data.asDict() == expected
    assert [row.data for row in found[1:]] == [None] * len(bad)
