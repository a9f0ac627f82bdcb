"""Parsing CSV records held one per row, as a line-indexed table of export files.

Each line is one record; quoting never spans lines.  A field is either
quoted (`"..."`, with `""` standing for one quote, commas allowed inside) or
unquoted (no commas, not starting with a quote; a quote inside it is kept as
a character).  A line that cannot be read that way has unclosed quoting, or
text after a closing quote, and gets no field list.  Parsing is done with
built-in regular-expression functions, so it runs in the JVM on every
partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantifiers are possessive: a field never needs to give characters back,
# and without backtracking state a field or line of any length is matched
# without deep recursion in the regular-expression engine.
_QUOTED = r'"(?:[^"]++|"")*+"'
# An unquoted field does not start with a quote; a quote later in it is a literal character.
_UNQUOTED = r'[^,"][^,]*+'
_FIELD = rf"(?:{_QUOTED}|{_UNQUOTED})?+"
# A whole line of well-formed fields.
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+$"
# One field with the comma before it; lines are read with a comma prepended,
# so every match consumes at least that comma.
FIELD_PATTERN = rf',({_QUOTED}|{_UNQUOTED}|)'


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """The fields of a line as written (quotes kept), or NULL if its quoting is broken.

    An empty last field after a trailing comma counts as a field.
    """
    prefixed = F.concat(F.lit(","), line)
    return F.when(line.rlike(LINE_PATTERN), F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 1))


def unquote(field: Column) -> Column:
    """A field's value: quotes removed, `""` read as `"`, and empty text as NULL."""
    value = F.when(field.startswith('"'), _unquoted_inner(field)).otherwise(field)
    return F.nullif(value, F.lit(""))


def _unquoted_inner(field: Column) -> Column:
    return F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')


def field_values(fields: Column) -> Column:
    """Every field of a parsed line unquoted, empty fields as NULL."""
    return F.transform(fields, unquote)
