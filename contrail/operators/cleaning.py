"""Profiling and cleaning of the flight history.

Each step is independent and chainable with ``DataFrame.transform``; none
cleans implicitly, because dropping or filling rows changes every metric
computed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.dates import readable_date_time
from contrail.schemas import DEP_DELAY, FL_DATE, FLIGHT_ID

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _field(df: DataFrame, name: str) -> T.StructField:
    lowered = name.lower()
    for f in df.schema.fields:
        if f.name.lower() == lowered:
            return f
    raise ValueError(f"no column {name!r}")


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column, in one scan.

    Only NULL counts: NaN and empty or blank strings are values. A column
    without NULLs gives 0.
    """
    cols = df.columns
    counts = df.agg(*[F.count_if(_c(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], [_c(c) for c in cols], "column_name", "null_count")


def _present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL for floating columns."""
    f = _field(df, name)
    c = _c(f.name)
    return F.when(~F.isnan(c), c) if isinstance(f.dataType, _FRACTIONAL) else c


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _INTEGRAL + _FRACTIONAL + (T.DecimalType,))]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Mean of the present values of each column, all in one aggregate.

    The result is a single row, so it is fetched to the driver and used as
    literals; NaN does not count as present.
    """
    if not cols:
        return {}
    row = df.agg(*[F.avg(_present(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def profile_and_means(df: DataFrame) -> tuple[dict[str, int], dict[str, float | None]]:
    """NULL count of every column and mean of every numeric column, from one
    aggregate over the table (one scan instead of two)."""
    cols, numeric = df.columns, numeric_columns(df)
    row = df.agg(*[F.count_if(_c(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
                 *[F.avg(_present(df, c)).alias(f"m{i}") for i, c in enumerate(numeric)]).first()
    return ({c: row[f"n{i}"] for i, c in enumerate(cols)},
            {c: row[f"m{i}"] for i, c in enumerate(numeric)})


def impute_mean(df: DataFrame, cols: list[str] | None = None,
                means: dict[str, float | None] | None = None) -> DataFrame:
    """Fill missing numeric values with the column mean, keeping each type.

    Integer columns get the mean truncated toward zero; in floating columns a
    NaN is missing too. A column with no present value is left as it is.
    Present values never change, so applying it twice changes nothing more.
    """
    cols = numeric_columns(df) if cols is None else [_field(df, c).name for c in cols]
    means = column_means(df, cols) if means is None else means
    filled = {}
    for name in cols:
        mean = means.get(name)
        if mean is None:
            continue
        f = _field(df, name)
        c = _c(f.name)
        if isinstance(f.dataType, _FRACTIONAL):
            filled[f.name] = F.when(c.isNull() | F.isnan(c), F.lit(mean).cast(f.dataType)).otherwise(c)
        else:
            filled[f.name] = F.coalesce(c, F.lit(mean).cast(f.dataType))
    return df.withColumns(filled) if filled else df


def impute_constant(df: DataFrame, value: str = "Unknown",
                    cols: list[str] | None = None) -> DataFrame:
    """Replace NULL in string columns with ``value``; empty and blank strings
    stay, and other columns are untouched."""
    cols = string_columns(df) if cols is None else [_field(df, c).name for c in cols]
    return df.withColumns({c: F.coalesce(_c(c), F.lit(value)) for c in cols}) if cols else df


def drop_null_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows with no NULL (and no NaN in floating columns)."""
    return df.dropna(how="any", subset=cols)


def drop_blank_dates(df: DataFrame, col: str = FL_DATE) -> DataFrame:
    """Remove rows whose date is NULL or, for text, empty after trimming
    spaces. Unreadable text stays; that is a different concern."""
    f = _field(df, col)
    c = _c(f.name)
    if isinstance(f.dataType, T.StringType):
        return df.where(c.isNotNull() & (F.trim(c) != ""))
    return df.where(c.isNotNull())


def split_date_time(df: DataFrame, col: str = FL_DATE, date_col: str = "date",
                    time_col: str = "time") -> DataFrame:
    """Add the first and second pieces of the date text split at every single
    space. Pieces may be empty; a missing piece is NULL."""
    parts = F.split(_c(_field(df, col).name).cast("string"), " ")
    return df.withColumns({date_col: F.get(parts, 0), time_col: F.get(parts, 1)})


def drop_outliers(df: DataFrame, col: str = DEP_DELAY, below: int = 100) -> DataFrame:
    """Keep rows whose value is strictly below ``below``; NULL is dropped too."""
    return df.where(_c(_field(df, col).name) < below)


def cast_timestamp(df: DataFrame, col: str = FL_DATE) -> DataFrame:
    """Replace the date text, in place, by its timestamp (NULL when unreadable)."""
    name = _field(df, col).name
    return df.withColumn(name, readable_date_time(_c(name)))


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None,
                   keep_position: bool = True) -> DataFrame:
    """Rename columns, matching the old names without regard to case.

    Renamed columns keep their position, or move to the end, in mapping
    order, when ``keep_position`` is false.
    """
    mapping = {DEP_DELAY: "departure_delay"} if mapping is None else mapping
    resolved = {_field(df, old).name: new for old, new in mapping.items()}
    renamed = df.withColumnsRenamed(resolved)
    if keep_position:
        return renamed
    moved = list(resolved.values())
    return renamed.select(*[_c(c) for c in renamed.columns if c not in moved], *[_c(c) for c in moved])


def dedupe_flights(df: DataFrame, key: str = FLIGHT_ID, copies_identical: bool = True) -> DataFrame:
    """One row per ``key``.

    In the exports, rows sharing a leg id are copies of one row, so removing
    repeated whole rows keeps exactly one row per key; that runs as a hash
    aggregate combined map-side. When rows sharing a key may differ, pass
    ``copies_identical=False`` to keep an arbitrary one per key instead (a
    sort-based aggregate, since it carries the other columns along).
    """
    if copies_identical:
        return df.distinct()
    return df.dropDuplicates([_field(df, key).name])


def date_quality(df: DataFrame, col: str = FL_DATE) -> Column:
    """NULL for a readable date, else ``missing`` (NULL, empty or blank) or
    ``unreadable``."""
    c = _c(_field(df, col).name)
    return (F.when(readable_date_time(c).isNotNull(), F.lit(None).cast("string"))
            .when(c.isNull() | (F.trim(c.cast("string")) == ""), F.lit("missing"))
            .otherwise(F.lit("unreadable")))


def quarantine_bad_dates(df: DataFrame, col: str = FL_DATE,
                         key: str = FLIGHT_ID) -> tuple[DataFrame, DataFrame]:
    """Split rows by date quality: ``(clean, quarantine)``.

    ``clean`` keeps rows with a readable date, all columns as stored;
    ``quarantine`` holds ``(flight_id, fl_date, reason)`` for the rest.
    """
    tagged = df.withColumn("_date_reason", date_quality(df, col))
    clean = tagged.where(F.col("_date_reason").isNull()).drop("_date_reason")
    quarantine = tagged.where(F.col("_date_reason").isNotNull()).select(
        _c(_field(df, key).name).alias("flight_id"),
        _c(_field(df, col).name).alias("fl_date"),
        F.col("_date_reason").alias("reason"))
    return clean, quarantine
