"""Status messages: encoding, decoding, validation and flattening.

All of it runs as JVM expressions on the executors, on batch and streaming
DataFrames alike. A bad record never stops a job: it gets a reject reason and
travels on to its own sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.dates import readable_message_time
from contrail.functions.json import (closes_after_one_value, envelope_fields,
                                     is_single_json_value, parse_envelopes, utf8_text,
                                     with_written_numbers, written_numbers)
from contrail.schemas import POSITION, STATUS_FIELDS, STATUS_TIME_FIELDS

#: Reject reasons, in the order they are tested.
REJECT_REASONS = ("malformed_json", "missing_envelope", "missing_field", "bad_timestamp")

_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def status_json(times_typed: bool = True) -> Column:
    """JSON text ``{"data": {...seven fields...}}`` of the row's status fields.

    NULL fields are written as JSON ``null`` (never left out), so a decoder can
    tell an explicit null from a missing key. Typed times are written as
    ``yyyy-MM-dd HH:mm:ss``; text fields are written exactly as stored.
    """
    fields = [F.col(name) if times_typed and name in STATUS_TIME_FIELDS else F.col(name).cast("string").alias(name)
              for name in STATUS_FIELDS]
    return F.to_json(F.struct(F.struct(*fields).alias("data")),
                     {"ignoreNullFields": "false", "timestampNTZFormat": _TEXT_FORMAT})


def encode_status(df: DataFrame, times_typed: bool = True) -> DataFrame:
    """Add ``value``: each row's seven status fields as a status message."""
    return df.withColumn("value", status_json(times_typed))


def parse_envelope(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_valid`` (the body is UTF-8 holding exactly one JSON value),
    ``_object`` (that value is an object) and ``_data`` (its ``data`` object as
    a map, NULL when absent or not an object).

    A well-formed envelope costs one full parse plus one token count; only
    bodies whose shape does not fit (rare) are parsed a second time to tell
    malformed JSON from JSON of the wrong shape.
    """
    text = F.col("_text")
    parsed = (df.withColumn("_text", utf8_text(value))
              .withColumn("_env", parse_envelopes(text))
              .withColumn("_fits", F.coalesce(F.col("_env").isNotNull() & (F.size("_env") == 1)
                                              & closes_after_one_value(text), F.lit(False))))
    first = F.col("_env").getItem(0)
    return parsed.withColumn("_written", F.when(F.col("_fits"), written_numbers(text))).withColumns({
        "_valid": F.when(F.col("_fits"), F.lit(True)).otherwise(is_single_json_value(text)),
        "_object": F.when(F.col("_fits"), first.isNotNull()).otherwise(F.lit(False)),
        "_data": F.when(F.col("_fits"), with_written_numbers(first.getField("data"), F.col("_written"))),
    }).drop("_env", "_fits", "_written")


def decode_status(df: DataFrame, value: str = "value") -> DataFrame:
    """Replace ``value`` by ``data``: the seven envelope fields as text, or
    NULL when the body is not one JSON object whose ``data`` is an object."""
    parsed = parse_envelope(df, value)
    ok = F.col("_valid") & F.col("_object") & F.col("_data").isNotNull()
    return (parsed.withColumn("data", F.when(ok, envelope_fields(F.col("_data"))))
            .drop(value, "_text", "_valid", "_object", "_data"))


def reject_reason(data: Column, valid: Column, is_object: Column,
                  times: dict[str, Column] | None = None) -> Column:
    """The first reason that applies, NULL for an acceptable record.

    ``times`` may carry already-parsed time columns to avoid parsing twice.
    """
    required = F.array(*[F.lit(name) for name in STATUS_FIELDS])
    missing = F.size(F.array_except(required, F.map_keys(data))) > 0
    bad_time = F.lit(False)
    for name in STATUS_TIME_FIELDS:
        text = data.getItem(name)
        parsed = times[name] if times else readable_message_time(text)
        bad_time = bad_time | (text.isNotNull() & parsed.isNull())
    return (F.when(~valid, F.lit("malformed_json"))
            .when(~is_object | data.isNull(), F.lit("missing_envelope"))
            .when(missing, F.lit("missing_field"))
            .when(bad_time, F.lit("bad_timestamp")))


def flatten_status(df: DataFrame, value: str = "value", keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Validate bodies and flatten them into typed status columns.

    Returns ``keep`` columns, the seven fields (times as TIMESTAMP_NTZ) and
    ``reject_reason``. Accepted records keep strings exactly as sent and JSON
    numbers as their text; rejected records carry NULL fields and a reason.
    """
    data = F.col("_data")
    parsed = parse_envelope(df, value).withColumns(
        {f"_ts_{name}": readable_message_time(data.getItem(name)) for name in STATUS_TIME_FIELDS})
    times = {name: F.col(f"_ts_{name}") for name in STATUS_TIME_FIELDS}
    staged = parsed.withColumn("reject_reason", reject_reason(data, F.col("_valid"), F.col("_object"), times))
    accepted = F.col("reject_reason").isNull()
    out = [F.when(accepted, times[name] if name in times else data.getItem(name)).alias(name)
           for name in STATUS_FIELDS]
    # As a generated row, the fields are computed once: a later filter on the
    # reason would otherwise repeat the whole parse.
    return staged.select(*keep, F.inline(F.array(F.struct(*out, "reject_reason"))))


def to_status_rows(flat: DataFrame) -> DataFrame:
    """Accepted flattened records in status table layout (``id`` NULL)."""
    return flat.where(F.col("reject_reason").isNull()).select(
        F.lit(None).cast("int").alias("id"), *STATUS_FIELDS,
        F.col("msg_partition").cast("int"), F.col("msg_offset").cast("long"))


def reject_summary(flat: DataFrame) -> DataFrame:
    """``(reject_reason, records)``: one row per reason, 0 when none, in one
    pass with a conditional count per reason."""
    counts = flat.agg(*[F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS])
    return counts.unpivot([], list(REJECT_REASONS), "reject_reason", "records")


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per source position. A position identifies one record, so rows
    sharing it are whole-row copies and a hash-based ``distinct`` removes
    them."""
    return df.distinct()
