"""Column expressions shared by the operators: all JVM-side, all null-safe."""

from contrail.functions.dates import (decimal_hour, readable_date_time,
                                      readable_message_time)
from contrail.functions.labels import severity_label
from contrail.functions.stats import safe_corr
from contrail.functions.json import (envelope_fields, is_single_json_value,
                                     parse_envelopes, utf8_text)

__all__ = [
    "decimal_hour", "readable_date_time", "readable_message_time",
    "severity_label", "safe_corr", "envelope_fields", "is_single_json_value",
    "parse_envelopes", "utf8_text",
]
