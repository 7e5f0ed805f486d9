"""Column expressions shared by the operators and jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation and needs no Python
on the executors.
"""

from switchyard.functions.names import normalize_name, normalized_names
from switchyard.functions.parse import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    parse_date,
    parse_number,
    parse_utc_timestamp,
    seconds_between,
)
from switchyard.functions.validate import (
    EMAIL_PATTERN,
    NOT_AVAILABLE,
    email_or_not_available,
    fill_not_available,
    is_padded,
    phone_digits_or_not_available,
    phone_length_or_not_available,
    trim_spaces,
)

__all__ = [
    "DATE_PATTERN", "NUMBER_PATTERN", "TIMESTAMP_PATTERN", "EMAIL_PATTERN", "NOT_AVAILABLE",
    "normalize_name", "normalized_names", "parse_date", "parse_number", "parse_utc_timestamp",
    "seconds_between", "email_or_not_available", "fill_not_available", "is_padded",
    "phone_digits_or_not_available", "phone_length_or_not_available", "trim_spaces",
]
