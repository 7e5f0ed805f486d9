"""Validation and filling rules for subscriber and device text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The marker written in place of missing or invalid text.
NOT_AVAILABLE = "Not Available"

# An email address: local part, '@', domain; the whole value must match.
EMAIL_PATTERN = r"[a-zA-Z0-9+_.-]+@[a-zA-Z0-9.-]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_not_available(c: str | Column) -> Column:
    """NULL becomes ``'Not Available'``; every other value is kept as text.

    The cast to string keeps the column type uniform, so a numeric column
    can be filled without depending on ANSI casting rules.
    """
    return F.coalesce(_col(c).cast("string"), F.lit(NOT_AVAILABLE))


def email_or_not_available(c: str | Column) -> Column:
    """Keep a value that wholly matches ``EMAIL_PATTERN``, else ``'Not Available'``.

    ``\\A`` and ``\\z`` anchor the whole text, so a trailing line break fails
    (``$`` would accept it) and NULL maps to ``'Not Available'``.
    """
    v = _col(c)
    return F.when(v.rlike(r"\A" + EMAIL_PATTERN + r"\z"), v).otherwise(F.lit(NOT_AVAILABLE))


def phone_digits_or_not_available(c: str | Column) -> Column:
    """Keep the text as typed when it holds exactly ten ASCII digits, whatever
    formatting surrounds them; otherwise (NULL included) ``'Not Available'``."""
    v = _col(c).cast("string")
    return F.when(F.regexp_count(v, F.lit("[0-9]")) == 10, v).otherwise(F.lit(NOT_AVAILABLE))


def phone_length_or_not_available(c: str | Column, max_length: int = 10) -> Column:
    """Replace values longer than ``max_length`` characters; shorter and NULL pass."""
    v = _col(c).cast("string")
    return F.when(F.length(v) > max_length, F.lit(NOT_AVAILABLE)).otherwise(v)


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and line breaks stay."""
    return F.trim(_col(c))


def is_padded(c: str | Column) -> Column:
    """True when the value has a leading or trailing space; NULL for NULL."""
    v = _col(c)
    return F.trim(v) != v
