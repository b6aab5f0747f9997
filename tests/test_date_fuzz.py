"""Property test: flight date texts are readable exactly when the plain
statement of the rule says so, and then parse to the same value."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.dates import readable_date_time, readable_message_time

PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")
MESSAGE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")


def expected_flight_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not PATTERN.fullmatch(t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S" if len(t) > 10 else "%Y-%m-%d")
    except ValueError:
        return None


def expected_message_time(text):
    if text is None or not MESSAGE.fullmatch(text):
        return None
    try:
        base = dt.datetime.strptime(text[:10] + " " + text[11:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = text[20:]
    return base.replace(microsecond=int((frac + "000000")[:6]) if frac else 0)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


date_text = st.builds(
    lambda pad1, y, m, d, sep, h, mi, s, frac, pad2: pad1 + f"{y:04d}-{m}-{d}" + sep + (
        f"{h}:{mi}:{s}{frac}" if sep else "") + pad2,
    st.sampled_from(["", " ", "  ", "\t"]), st.integers(1, 9999), two(0, 13), two(0, 32),
    st.sampled_from(["", " ", "T", "  "]), two(0, 25), two(0, 61), two(0, 61),
    st.sampled_from(["", ".5", ".123456", ".1234567"]), st.sampled_from(["", " ", "x"]))
texts = st.one_of(date_text, st.text(max_size=12), st.none())


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example])
@given(st.lists(texts, min_size=300, max_size=300))
def test_readable_dates_follow_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: (r["f"], r["m"]) for r in df.select(
        "i", readable_date_time("t").alias("f"), readable_message_time(F.col("t")).alias("m")).collect()}
    for i, text in enumerate(values):
        assert got[i][0] == expected_flight_date(text), text
        assert got[i][1] == expected_message_time(text), text
