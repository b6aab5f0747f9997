"""Aggregate expressions that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: str, y: str) -> Column:
    """Pearson correlation over rows where both columns are non-NULL.

    NULL for fewer than two such rows or a constant column, where Spark's
    ``corr`` would divide by zero under ANSI mode. Built from the regression
    aggregates so it keeps partial (map-side) aggregation.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    n = F.regr_count(F.col(y), F.col(x))
    denom = F.sqrt(sxx * syy)
    return F.when((n >= 2) & (denom > 0), F.try_divide(sxy, denom))
