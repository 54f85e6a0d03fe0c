"""Column expressions that turn delivered text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every delivered text field.
WHITESPACE = " \t\r\n\f\u000b"

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Text without leading and trailing white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into null."""
    t = trim_text(c)
    return F.when(F.length(t) > 0, t)


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Trimmed text read as a whole number (optional sign, digits), else null.

    Text such as ``1.5``, ``1e3`` or ``-`` gives null rather than a rounded
    value, and an out-of-range number gives null rather than an error.
    """
    t = trim_text(c)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast(type_name))


def decimal_number(c: Column | str) -> Column:
    """Trimmed text read as a decimal number, else null.

    Accepts an optional sign, digits with an optional decimal point and an
    optional exponent. ``NaN``, ``Infinity``, placeholders such as ``-``,
    thousands separators and numbers beyond the range of a double give null.
    """
    t = trim_text(c)
    value = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def date_prefix(c: Column | str) -> Column:
    """The calendar date written in the first ten characters, else null."""
    return F.try_to_date(F.substr(trim_text(c), F.lit(1), F.lit(10)), "yyyy-MM-dd")


def time_of_day_seconds(c: Column | str) -> Column:
    """Seconds after midnight written in ``yyyy-MM-dd HH:mm:ss`` text; 0 when
    no valid time is written (a bare date means midnight)."""
    t = trim_text(c)
    h = F.substr(t, F.lit(12), F.lit(2)).try_cast("int")
    m = F.substr(t, F.lit(15), F.lit(2)).try_cast("int")
    s = F.substr(t, F.lit(18), F.lit(2)).try_cast("int")
    valid = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & (h < 24) & (m < 60) & (s < 60)
    return F.when(valid, h * 3600 + m * 60 + s).otherwise(F.lit(0))


def year_month(date_col: Column | str) -> Column:
    """Label ``yyyy-M`` with an unpadded month (``2024-9``, ``2024-10``)."""
    d = _col(date_col)
    return F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string"))


def round_to_week(date_col: Column | str, seconds: Column | str | None = None) -> Column:
    """The Sunday whose midnight is nearest to a date and time of day.

    Adding three and a half days and flooring to the Sunday at or before the
    result sends Sunday to Wednesday morning back and Wednesday from noon to
    Saturday forward; Wednesday 12:00 exactly goes forward. Computed on day
    numbers (1970-01-04 was a Sunday), so it does not depend on time zones.
    """
    days = F.unix_date(_col(date_col)).cast("long")
    secs = F.lit(0) if seconds is None else _col(seconds)
    # 302,400 seconds are three and a half days.
    shifted = days + F.floor((secs + F.lit(302_400)) / F.lit(86_400))
    week = shifted - F.pmod(shifted - F.lit(3), F.lit(7))
    return F.date_from_unix_date(week.cast("int"))


def level_text(c: Column | str) -> Column:
    """A factor level as text: integers in decimal, text unchanged, null kept."""
    return _col(c).cast("string")


def format_amount(c: Column | str, decimals: int = 0) -> Column:
    """Plain notation with comma thousands separators, e.g. ``5,183,251``."""
    return F.format_number(_col(c), decimals)


def plain_amount(c: Column | str, decimals: int = 4) -> Column:
    """Plain notation without separators or exponent, e.g. ``1587586.4496``."""
    return F.regexp_replace(F.format_number(_col(c), decimals), ",", "")


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as a double."""
    return F.round(_col(c).cast("double"), digits)
