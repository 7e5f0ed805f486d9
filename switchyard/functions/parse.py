"""Strict parsers for the text columns of the landing files.

Each parser first checks the exact textual shape with a regular expression and
only then converts with a ``try_`` function, so a bad value becomes NULL
whether or not ANSI mode is on, and the accepted shapes are the documented
ones rather than whatever a lenient parser happens to accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar dates written yyyy-MM-dd.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Plain decimal numbers with an optional sign: no exponent, no thousands separators.
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Call times written yyyy-MM-dd HH:mm:ss (UTC).
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, trim: bool = True) -> Column:
    """Text that is a valid calendar date ``yyyy-MM-dd`` (spaces around it
    ignored when ``trim``) becomes a DATE; anything else becomes NULL."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_number(c: str | Column, fill: float | None = None, trim: bool = True) -> Column:
    """Text that is a decimal number with an optional sign becomes a DOUBLE.

    Anything else (``'?'``, ``'N/A'``, empty, ``'1,200.00'``, NULL) becomes
    ``fill``: NULL by default, or e.g. ``0.0`` for a zero-filling cleaner.
    Numeric input columns are cast directly.
    """
    text = F.trim(_col(c).cast("string")) if trim else _col(c).cast("string")
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return parsed if fill is None else F.coalesce(parsed, F.lit(float(fill)))


def parse_utc_timestamp(c: str | Column) -> Column:
    """Text exactly ``yyyy-MM-dd HH:mm:ss``, read as UTC, becomes a TIMESTAMP.

    Once the shape is checked, the fields sit at fixed positions; they are
    cut out and rebuilt with an explicit ``'UTC'`` zone, so the result does
    not depend on the session time zone.  Impossible dates and any other
    shape give NULL.
    """
    text = _col(c)
    # (position, length) of year, month, day, hour, minute, second
    fields = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    parts = [F.substring(text, pos, length).try_cast("int") for pos, length in fields]
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp(*parts[:5], parts[5].cast("decimal(8,6)"), F.lit("UTC")),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.unix_seconds(end) - F.unix_seconds(start)
