"""A CSV line tokenizer written as Spark regular expressions.

Rules: fields are comma separated; a field that starts with a double quote
runs to its closing quote, two quotes inside stand for one, and the closing
quote must be followed by a comma or the line end. Any other field runs to the
next comma and keeps its quotes as text. A trailing carriage return is not
part of the line.

The whole line is validated with one anchored pattern and the fields are
pulled out with one ``regexp_extract_all``, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field, or an unquoted run without commas that does not
# start with a quote (possibly empty).
_QUOTED = r'"(?:[^"]|"")*+"'
_UNQUOTED = r'(?:[^",][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"

# The pattern that pulls out fields one by one from a valid line with a comma
# put in front: every field is then introduced by a comma, so no match is
# empty and an empty first field is not skipped.
_EXTRACT = f',({_QUOTED}|[^",][^,]*+|)'


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def well_formed(line: Column, n_fields: int) -> Column:
    """True when the line parses into exactly ``n_fields`` fields."""
    return line.rlike(f"^{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}$")


def parses(line: Column) -> Column:
    """True when every quote is balanced and well placed (any field count)."""
    return line.rlike(f"^{_FIELD}(?:,{_FIELD})*+$")


def field_count(line: Column) -> Column:
    """Number of fields of a line that ``parses``."""
    return F.size(fields(line))


def fields(line: Column) -> Column:
    """Array of raw field texts of a well-formed line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_EXTRACT), 1)


def unquote(raw: Column) -> Column:
    """Field value: quoted fields lose their quotes and ``""`` becomes ``"``."""
    inner = F.regexp_replace(F.substr(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), inner).otherwise(raw)
