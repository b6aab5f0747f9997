"""Strict JSON checks for topic message bodies, as column expressions.

Spark's JSON readers stop after the first value and ignore what follows, so a
body such as ``{"data": {...}} junk`` would parse. A body is one JSON value
exactly when wrapping it as ``[body]`` gives an array of one element and
wrapping it as ``[body,0]`` gives two: any text left after the first value
would have to close the array early, and then the second wrapping cannot reach
its extra element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schemas import STATUS_FIELDS

#: Reader options that accept standard JSON only.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

_ENVELOPE_SCHEMA = "data map<string,string>"


def utf8_text(value: Column | str) -> Column:
    """The body as text when its bytes are valid UTF-8, else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _wrapped(text: Column, tail: str = "]") -> Column:
    return F.concat(F.lit("["), text, F.lit(tail))


def closes_after_one_value(text: Column) -> Column:
    """True when ``[text,0]`` holds two elements: no text after the first
    value closes the wrapping early. Counting skips nested values, so this
    tokenizes without building anything."""
    return F.json_array_length(_wrapped(text, ",0]")) == 2


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one standard JSON value (white space around
    it allowed); NULL text gives false."""
    one = F.from_json(_wrapped(text), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(one) == 1) & closes_after_one_value(text), F.lit(False))


def parse_envelopes(text: Column) -> Column:
    """``[text]`` parsed strictly as an array of ``{data: map}`` objects.

    One parse yields both the element count and the ``data`` object. It is
    NULL when the text is not standard JSON, and also when the value is JSON
    of another shape (an array, a string, a ``data`` that is not an object);
    ``is_single_json_value`` tells those two cases apart.
    """
    return F.from_json(_wrapped(text), f"array<struct<{_ENVELOPE_SCHEMA.replace(' ', ':', 1)}>>",
                       STRICT_JSON)


#: A JSON number, and text that may hold one whose value can be written in another way.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SEVERAL_FORMS = r"[0-9](?:\.[0-9]|[eE][0-9+-])|-0"
#: A number that a value may end with, after strings and other text without digits.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})(?=\s*+(?:[,}}\]]|\z))'


def written_numbers(text: Column) -> Column:
    """The envelope's fields with each number as a text field, exactly as written.

    Spark's reader gives a number's value, in which 1.50 becomes 1.5. Here numbers are
    put in quotes first. NULL when ``text`` has no number that can be written in several
    ways, so that few bodies are parsed again.
    """
    quoted = F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    return F.when(text.rlike(_SEVERAL_FORMS), parse_envelopes(quoted).getItem(0).getField("data"))


def with_written_numbers(data: Column, written: Column) -> Column:
    """``data`` with its numbers as in ``written``; nested values stay as they are."""
    return F.when(written.isNull(), data).otherwise(F.transform_values(
        data, lambda key, value: F.when(value.rlike(f"^{_NUMBER}\\z"), F.coalesce(written[key], value)).otherwise(value)))


def envelope_fields(data: Column) -> Column:
    """The seven status fields of an envelope map, as a struct of text."""
    return F.struct(*[data.getItem(name).alias(name) for name in STATUS_FIELDS])
