"""Regression against numpy least squares, quantile accuracy, and the
writing jobs read back from storage."""

import csv
import glob
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from contrail.operators import metrics, regression
from contrail.plans import history, jobs


def _training(base):
    t = pq.read_table(os.path.join(base, "flight_log.parquet")).to_pandas()
    t = t.dropna(subset=["DISTANCE", "AIR_TIME", "DEP_DELAY", "ARR_DELAY"])
    x = np.column_stack([np.ones(len(t)), t.DISTANCE, t.AIR_TIME, t.DEP_DELAY]).astype(float)
    return x, t.ARR_DELAY.to_numpy(dtype=float)


def test_coefficients_equal_least_squares(spark, odd):
    x, y = _training(odd)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r["term"]: r["coefficient"] for r in history.arrival_delay_regression(spark, odd).collect()}
    assert list(got) == list(regression.TERM_NAMES)
    assert np.allclose([got[t] for t in regression.TERM_NAMES], beta, rtol=1e-6, atol=1e-6)


def test_fit_quality_and_predictions(spark, odd):
    x, y = _training(odd)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    q = history.arrival_delay_fit_quality(spark, odd).first()
    assert q["rows"] == len(y)
    assert q["rmse"] == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=1e-6)
    assert q["mae"] == pytest.approx(np.mean(np.abs(resid)), rel=1e-6)
    assert q["r2"] == pytest.approx(1 - np.sum(resid ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)
    preds = history.arrival_delay_predictions(spark, odd)
    t = pq.read_table(os.path.join(odd, "flight_log.parquet")).to_pandas()
    known = t.dropna(subset=["DISTANCE", "AIR_TIME", "DEP_DELAY"])
    assert preds.count() == len(known)
    row = known.iloc[0]
    want = beta @ [1, row.DISTANCE, row.AIR_TIME, row.DEP_DELAY]
    got = preds.where(f"flight_id = {int(row.FLIGHT_ID)}").first()["predicted_arr_delay"]
    assert got == pytest.approx(want, rel=1e-6)


def test_too_few_rows_give_no_model(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)] * 3,
                               "FLIGHT_ID bigint, DISTANCE int, AIR_TIME int, DEP_DELAY int, ARR_DELAY int")
    assert regression.coefficients(spark, regression.fit_delay_model(df)).count() == 0


def test_quantiles_within_rank_error(spark, odd):
    t = pq.read_table(os.path.join(odd, "flight_log.parquet")).to_pandas()
    from contrail.plans.history import flight_log
    months = {r["month"]: r["m"] for r in flight_log(spark, odd)
              .select(metrics.flight_month().alias("month"), "FLIGHT_ID", "DEP_DELAY")
              .groupBy("month").agg({"DEP_DELAY": "collect_list"}).withColumnRenamed("collect_list(DEP_DELAY)", "m")
              .collect()}
    got = history.approx_delay_quantiles(spark, odd).collect()
    assert len(got) == len(months) and len(t) > 0
    for r in got:
        values = np.sort(np.array(months[r["month"]], dtype=float))
        n = len(values)
        for q, col in ((0.5, "p50_dep_delay"), (0.9, "p90_dep_delay"), (0.99, "p99_dep_delay")):
            ranks = np.nonzero(values == r[col])[0] + 1
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_clean_job_profiles_fills_and_splits(spark, odd):
    out = tempfile.mkdtemp(prefix="contrail-clean-")
    written = jobs.clean_history_job(spark, os.path.join(odd, "flight_log.parquet"), out)
    profile = {r[0]: r[1] for r in written["null_counts"].collect()}
    assert profile["FL_DATE"] > 0 and profile["FLIGHT_ID"] == 0
    cleaned = written["cleaned"]
    assert cleaned.columns[-2:] == ["date", "time"]
    assert cleaned.where("CARRIER IS NULL OR FL_DATE IS NULL OR DEP_DELAY IS NULL").count() == 0
    assert cleaned.where("FL_DATE = 'Unknown'").count() == profile["FL_DATE"]
    assert cleaned.count() == spark.read.parquet(os.path.join(odd, "flight_log.parquet")).count()


def test_report_export_writes_two_named_sections(spark, odd):
    out = tempfile.mkdtemp(prefix="contrail-report-")
    got = {r[0]: (r[1], r[2]) for r in jobs.delay_report_job(
        spark, os.path.join(odd, "flight_log.parquet"), out).collect()}
    ext = history.departure_delay_extremes(spark, odd).first()
    arr = history.arrival_delay_extremes(spark, odd).first()
    assert got == {"Extreme Departure Delay": tuple(ext), "Extreme Arrival Delay": tuple(arr)}
    for folder in ("Extreme_Departure_Delay", "Extreme_Arrival_Delay"):
        files = glob.glob(os.path.join(out, folder, "*.csv"))
        assert len(files) == 1
        with open(files[0]) as fh:
            assert next(csv.reader(fh)) == ["max_delay", "min_delay"]
