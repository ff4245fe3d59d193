"""Strict parsers for string columns. Each takes a column name and returns null for invalid input.

Spark's casts are too permissive for dirty input: they accept ``NaN``, ``1d``, padded values and
timestamps with a time zone. Values are therefore validated against a regex before casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_TIME_PATTERN = r"[ T]\d{1,2}:\d{1,2}:\d{1,2}"
_FRACTIONAL_SECONDS_PATTERN = r"(?:\.\d+)?"


def _cast_if_matching(col_name: str, pattern: str, data_type: str) -> str:
    return rf"CASE WHEN `{col_name}` RLIKE r'\A{pattern}\z' THEN try_cast(`{col_name}` AS {data_type}) END"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Predicate pushdown inlines a projected expression at every reference, which would parse a
    record once per field. Filters on a generator's output are not pushed below it.
    """
    return F.explode(F.array(expr))


def null_if_token(col_name: str, null_tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``null_tokens`` with null."""
    tokens_sql = ", ".join(f"r'{token}'" for token in null_tokens)
    return F.expr(f"CASE WHEN `{col_name}` NOT IN ({tokens_sql}) THEN `{col_name}` END")


def parse_double(col_name: str) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = _cast_if_matching(col_name, _DECIMAL_PATTERN, "double")
    return F.expr(
        f"CASE WHEN abs({number}) < double('inf') THEN try_cast(`{col_name}` AS double) END"
    )


def parse_truncated_int(col_name: str) -> Column:
    """Parse a decimal number and truncate it toward zero: ``46.0`` is 46 and ``-2.9`` is -2."""
    return F.expr(
        f"try_cast({_cast_if_matching(col_name, _DECIMAL_PATTERN, 'double')} AS int)"
    )


def parse_exact_int(col_name: str) -> Column:
    """Parse an optionally signed 32-bit integer; ``2.0`` is invalid."""
    return F.expr(_cast_if_matching(col_name, _INTEGER_PATTERN, "int"))


def parse_time(col_name: str, allow_fractions: bool = True) -> Column:
    """Parse a year-month-day date, optionally followed by a space or ``T`` and the time of day."""
    time_pattern = (
        _TIME_PATTERN + _FRACTIONAL_SECONDS_PATTERN
        if allow_fractions
        else _TIME_PATTERN
    )
    return F.expr(
        _cast_if_matching(
            col_name, f"{_DATE_PATTERN}(?:{time_pattern})?", "timestamp_ntz"
        )
    )
