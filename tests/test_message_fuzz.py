"""Property test: randomly damaged message bodies are classified and
flattened exactly as the plain-Python statement of the rules says."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.operators import messages
from tests import status_reference as ref

# A valid body made up for the test, and fragments to damage it with.
BASE = (b'{"data": {"flight_number": "QK7", "departure_city": "Caf\\u00e9", "arrival_city": "\xc3\x85s",'
        b' "departure_time": "2024-04-01 10:00:00", "arrival_time": "2024-04-01T12:30:00.5",'
        b' "status": "On Time ", "gate": null, "remarks": {"a": [1, 2.50, true]}}}')
FRAGMENTS = [b"{", b"}", b"[", b"]", b'"', b",", b":", b" ", b"\t", b"\n", b"\x00", b"\xff", b"null",
             b"1", b"-", b"e", b"x", b"\\", b'"data"', b'{"data": {}}', b"NaN"]

edit = st.one_of(
    st.tuples(st.just("cut"), st.integers(0, len(BASE))),
    st.tuples(st.just("insert"), st.integers(0, len(BASE)), st.sampled_from(FRAGMENTS)),
    st.tuples(st.just("delete"), st.integers(0, len(BASE) - 1)),
    st.tuples(st.just("append"), st.sampled_from(FRAGMENTS)),
    st.tuples(st.just("wrap"), st.sampled_from([(b"[", b"]"), (b" ", b"\n"), (b'{"x": ', b"}")])),
)


def apply(body: bytes, ops) -> bytes:
    for op in ops:
        if op[0] == "cut":
            body = body[:op[1]]
        elif op[0] == "insert":
            body = body[:op[1]] + op[2] + body[op[1]:]
        elif op[0] == "delete":
            body = body[:op[1]] + body[op[1] + 1:]
        elif op[0] == "append":
            body = body + op[1]
        else:
            body = op[1][0] + body + op[1][1]
    return body


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(edit, min_size=0, max_size=3), min_size=150, max_size=150))
def test_damaged_bodies_follow_the_rules(spark, edits):
    bodies = [apply(BASE, ops) for ops in edits]
    df = spark.createDataFrame([(0, i, bytearray(b)) for i, b in enumerate(bodies)],
                               "msg_partition int, msg_offset bigint, value binary")
    got = {r["msg_offset"]: r for r in messages.flatten_status(df).collect()}
    decoded = {r["msg_offset"]: r["data"] for r in messages.decode_status(df).collect()}
    for i, body in enumerate(bodies):
        reason, fields = ref.flatten(body)
        assert got[i]["reject_reason"] == reason, body
        if fields is not None:
            assert tuple(got[i][k] for k in ref.FIELDS) == fields, body
        want = ref.decode(body)
        assert (None if decoded[i] is None else tuple(decoded[i])) == want, body
