"""Column cleaning operators: ``DataFrame -> DataFrame``, one projection each.

Column names are matched without regard to case, so a cleaner asked for
``OTT`` cleans the column ``ott``.  A requested column that is absent (or of a
type the cleaner does not handle) is skipped with a warning, never an error,
because landing extracts change shape over time.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.functions import names as _names
from switchyard.functions import parse, validate


def resolve_columns(df: DataFrame, columns: Iterable[str], op: str,
                    accept: Callable[[T.DataType], bool] | None = None) -> list[str]:
    """Map requested names to the frame's own names, case-insensitively.

    Missing columns, and columns whose type ``accept`` rejects, are dropped
    from the result with a warning.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    found: list[str] = []
    for name in columns:
        field = by_lower.get(name.lower())
        if field is None:
            warnings.warn(f"{op}: column {name!r} not found; skipped", stacklevel=3)
        elif accept is not None and not accept(field.dataType):
            warnings.warn(f"{op}: column {name!r} has type {field.dataType.simpleString()}; skipped",
                          stacklevel=3)
        elif field.name not in found:
            found.append(field.name)
    return found


def _apply(df: DataFrame, columns: list[str], fn: Callable[[Column], Column]) -> DataFrame:
    if not columns:
        return df
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in columns})


def rename_columns(df: DataFrame, lower: bool = True, underscore: bool = True) -> DataFrame:
    """Normalise every header in one projection; collisions raise ``ValueError``."""
    return df.toDF(*_names.normalized_names(df.columns, lower=lower, underscore=underscore))


def names_underscore(df: DataFrame) -> DataFrame:
    """Replace each space in every column name with ``_``."""
    return rename_columns(df, lower=False, underscore=True)


def names_lowercase(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return rename_columns(df, lower=True, underscore=False)


def strings_to_date(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Text columns to DATE: valid ``yyyy-MM-dd`` text (surrounding spaces
    ignored) becomes the date, anything else NULL.  Date columns pass."""
    cols = resolve_columns(df, columns, "strings_to_date",
                           lambda t: isinstance(t, (T.StringType, T.DateType)))
    typed = {f.name: f.dataType for f in df.schema.fields}
    todo = [c for c in cols if isinstance(typed[c], T.StringType)]
    return _apply(df, todo, parse.parse_date)


def strings_to_number(df: DataFrame, columns: Iterable[str], fill: float | None = 0.0) -> DataFrame:
    """Text columns to DOUBLE.  Text that is not a plain decimal number, and
    NULL, become ``fill`` (0.0 by default; ``None`` leaves them NULL)."""
    cols = resolve_columns(df, columns, "strings_to_number",
                           lambda t: isinstance(t, (T.StringType, T.NumericType)))
    return _apply(df, cols, lambda c: parse.parse_number(c, fill=fill))


def cast_or_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Amount text to DOUBLE, leaving unreadable values NULL."""
    return strings_to_number(df, columns, fill=None)


def numbers_to_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Numeric columns to their text form; other types are skipped."""
    cols = resolve_columns(df, columns, "numbers_to_string",
                           lambda t: isinstance(t, T.NumericType))
    return _apply(df, cols, lambda c: c.cast("string"))


def fill_not_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """NULL becomes ``'Not Available'``; empty strings stay."""
    cols = resolve_columns(df, columns, "fill_not_available")
    return _apply(df, cols, validate.fill_not_available)


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is NULL (or NaN)."""
    cols = resolve_columns(df, [column], "drop_null_rows")
    return df.dropna(subset=cols) if cols else df


def trim_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing spaces from text columns (all of them when
    ``columns`` is None).  Tabs and line breaks stay; NULL stays NULL."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cols = resolve_columns(df, columns, "trim_columns", lambda t: isinstance(t, T.StringType))
    return _apply(df, cols, validate.trim_spaces)


def validate_email(df: DataFrame, column: str) -> DataFrame:
    """Keep wholly valid email addresses, replace the rest with ``'Not Available'``."""
    return _apply(df, resolve_columns(df, [column], "validate_email"),
                  validate.email_or_not_available)


def validate_phone_digits(df: DataFrame, column: str) -> DataFrame:
    """Keep phones holding exactly ten digits (formatting ignored), else ``'Not Available'``."""
    return _apply(df, resolve_columns(df, [column], "validate_phone_digits"),
                  validate.phone_digits_or_not_available)


def validate_phone_length(df: DataFrame, column: str, max_length: int = 10) -> DataFrame:
    """Replace phones longer than ``max_length`` characters with ``'Not Available'``."""
    return _apply(df, resolve_columns(df, [column], "validate_phone_length"),
                  lambda c: validate.phone_length_or_not_available(c, max_length))
