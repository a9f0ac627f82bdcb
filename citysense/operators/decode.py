"""Decoding feed messages into typed feed rows.

A message carries the event time as its key and a JSON array of the eleven
feed fields, all strings, as its value.  Decoding parses the JSON (any
spacing, `\\u` escapes, raw UTF-8), checks the array length, and types the
fields with the same rules as the raw tables.  A message that is not valid
UTF-8, or not exactly one such array of strings and nulls, is kept with `decode_ok = false` and NULL fields, so nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysense.functions.parsing import parse_number, parse_timestamp
from citysense.sources.tables import FEED_COLUMNS

_NUMERIC = {"value_hrf", "hrf_minval", "hrf_maxval", "latitude", "longitude"}

DECODED_COLUMNS = ["partition", "offset", "event_key", "decode_ok"] + FEED_COLUMNS


_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_ELEMENT = rf"{_SPACE}(?:{_STRING}|null){_SPACE}"
# One JSON array of eleven strings or nulls, and nothing else.
FEED_ARRAY_PATTERN = rf"^{_SPACE}\[{_ELEMENT}(?:,{_ELEMENT}){{{len(FEED_COLUMNS) - 1}}}\]{_SPACE}\z"


def feed_array(value: Column | str = "value") -> Column:
    """The eleven fields of a message value, NULL when it is not a JSON array of eleven strings or nulls."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text) & text.rlike(FEED_ARRAY_PATTERN), F.from_json(text, "array<string>"))


def decodable(value: Column | str = "value") -> Column:
    """True when the message value is a JSON array of exactly eleven fields, else false (never NULL)."""
    return F.coalesce(F.size(feed_array(value)) == 11, F.lit(False))


def decode_messages(messages: DataFrame, keep_value_text: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed feed rows of `messages` (columns key, value, partition, offset).

    With `keep_value_text`, the value element's text as sent is kept as
    `value_text`, for alert lines that print it unchanged.  Columns named in
    `carry` are passed on.
    """
    decoded = messages.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("event_key"),
        feed_array().alias("__fields"),
        *carry,
    ).withColumn("decode_ok", F.coalesce(F.size("__fields") == 11, F.lit(False)))

    def element(i: int):
        return F.when(F.col("decode_ok"), F.nullif(F.get(F.col("__fields"), i), F.lit("")))

    fields = []
    for i, name in enumerate(FEED_COLUMNS):
        text = element(i)
        if name == "timestamp":
            fields.append(parse_timestamp(text).alias(name))
        elif name in _NUMERIC:
            fields.append(parse_number(text).alias(name))
        else:
            fields.append(text.alias(name))
    extra = [element(4).alias("value_text")] if keep_value_text else []
    return decoded.select("partition", "offset", "event_key", "decode_ok", *fields, *extra, *carry)
