"""Labels derived from delays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Severity classes by departure delay in minutes: at most 15 is Minor,
#: at most 30 is Moderate, anything later (or unknown) is Major.
SEVERITY_LABELS = ("Minor", "Moderate", "Major")


def severity_label(delay: Column | str, minor: int = 15, moderate: int = 30,
                   null_label: str = "Major") -> Column:
    """Minor up to ``minor`` minutes, Moderate up to ``moderate``, else Major.

    Early departures are Minor; a NULL delay gets ``null_label``.
    """
    d = F.col(delay) if isinstance(delay, str) else delay
    return (F.when(d.isNull(), F.lit(null_label))
            .when(d <= minor, F.lit("Minor"))
            .when(d <= moderate, F.lit("Moderate"))
            .otherwise(F.lit("Major")))
