"""Physical plan shapes: one scan per profile, top-k instead of sorts,
filters and column pruning at the Parquet scan, and no Python in the plans."""

import contextlib
import io
import re

import pytest

from contrail.plans import history
from contrail.plans import status as plans


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_null_profile_scans_once(spark, sf001):
    text = plan(history.null_counts(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


@pytest.mark.parametrize("name", ["longest_flight", "peak_departure_hour", "peak_arrival_hour",
                                  "best_departure_time", "preview_flight_log"])
def test_top_k_without_full_sort(spark, sf001, name):
    text = plan(getattr(history, name)(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_filter_reaches_the_scan(spark, sf001):
    text = plan(history.drop_outliers(spark, sf001))
    assert "PushedFilters: [IsNotNull(DEP_DELAY), LessThan(DEP_DELAY,100)]" in text


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(history.avg_delays(spark, sf001))
    assert "ReadSchema: struct<DEP_DELAY:int,ARR_DELAY:int>" in text
    text = plan(history.route_delay_stats(spark, sf001))
    assert "ReadSchema: struct<ORIGIN:string,DEST:string,DEP_DELAY:int,ARR_DELAY:int>" in text


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    text = plan(history.route_delay_stats(spark, sf001))
    assert text.count("HashAggregate") >= 2 and "Exchange" in text


@pytest.mark.parametrize("query", sorted(n[:-4].lower() for n in dir(history)
                                         if n.endswith("_SQL") and hasattr(history, n[:-4].lower())
                                         and n != "SORTED_FLIGHT_LOG_SQL"))
def test_no_python_in_history_plans(spark, sf001, query):
    text = plan(getattr(history, query)(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_message_parsing_stays_in_the_jvm(spark, sf001):
    text = plan(plans.flatten_status(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text
