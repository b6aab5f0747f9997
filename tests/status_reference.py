"""Plain-Python statement of the status message rules, used as a brute-force
check of the Spark implementation on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = ("flight_number", "departure_city", "arrival_city", "departure_time",
          "arrival_time", "status", "gate")
TIMES = ("departure_time", "arrival_time")
_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")


def _no_constants(name):
    raise ValueError(f"non-standard constant {name}")


def field_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def parse_time(text):
    """(timestamp, readable) for a message time text."""
    if text is None:
        return None, True
    if not _TIME.fullmatch(text):
        return None, False
    try:
        base = dt.datetime.strptime(text[:10] + " " + text[11:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None, False
    frac = text[20:]
    return base.replace(microsecond=int((frac + "000000")[:6]) if frac else 0), True


def parse_body(body: bytes):
    """(reason, data dict or None). reason None means accepted."""
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return "malformed_json", None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict) or not isinstance(obj.get("data"), dict):
        return "missing_envelope", None
    data = obj["data"]
    if any(k not in data for k in FIELDS):
        return "missing_field", data
    for k in TIMES:
        if not parse_time(field_text(data[k]))[1]:
            return "bad_timestamp", data
    return None, data


def decode(body: bytes):
    """The decoded data fields as text, or None."""
    try:
        text = bytes(body).decode("utf-8")
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("data"), dict):
        return None
    return tuple(field_text(obj["data"].get(k)) for k in FIELDS)


def flatten(body: bytes):
    """(reason, typed fields tuple or None)."""
    reason, data = parse_body(body)
    if reason is not None:
        return reason, None
    out = []
    for k in FIELDS:
        text = field_text(data[k])
        out.append(parse_time(text)[0] if k in TIMES else text)
    return None, tuple(out)


def accepted_records(feed_rows):
    """Accepted records, one per position: dicts with position, msg_ts and fields."""
    seen = {}
    for part, off, ts, value in feed_rows:
        if (part, off) in seen:
            continue
        reason, fields = flatten(value)
        seen[(part, off)] = None if reason else dict(
            msg_partition=part, msg_offset=off, msg_ts=ts, **dict(zip(FIELDS, fields)))
    return [r for r in seen.values() if r is not None]


def flight_key(text):
    if text is None:
        return None
    stripped = text.strip(" \t\n\r\x0b\x0c")
    return stripped or None


def norm_status(text):
    return None if text is None else text.strip(" \t\n\r\x0b\x0c").lower()
