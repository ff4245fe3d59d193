"""Parse raw string columns into typed columns using source- and sink-specific rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from salesmart.datasets import DOUBLE, INT, TEXT, TIME, Field
from salesmart.functions import parsing


@dataclass(frozen=True)
class ParsingRules:
    """Rules for parsing a source's raw string values.

    Attributes:
        null_tokens: Strings treated as null, matched exactly.
        fractions: Whether timestamps may have fractional seconds.
        truncate_integers: Whether a decimal such as ``2.0`` is truncated to an integer.
    """

    null_tokens: tuple[str, ...]
    fractions: bool = True
    truncate_integers: bool = True

    def parse(self, field: Field) -> Column:
        """Parse the field as its declared type. Missing or malformed values become null."""
        if field.kind == TIME:
            return parsing.parse_time(field.name, self.fractions)
        if field.kind == DOUBLE:
            return parsing.parse_double(field.name)
        if field.kind == INT and self.truncate_integers:
            return parsing.parse_truncated_int(field.name)
        if field.kind == INT:
            return parsing.parse_exact_int(field.name)
        return parsing.null_if_token(field.name, self.null_tokens)


# Parsing rules for CSV files, messages for bronze and messages for the constrained tables.
CSV_RULES = ParsingRules(null_tokens=("nan", "None", ""))
BRONZE_MESSAGE_RULES = ParsingRules(
    null_tokens=("nan", "None", "NaT", ""), fractions=False
)
CONSTRAINED_MESSAGE_RULES = ParsingRules(
    null_tokens=("nan", "NaN", "None", "NaT", "none", "null", "NULL", ""),
    truncate_integers=False,
)

# Placeholders for null strings in the bronze layer, for CSV and message sources respectively.
CSV_PLACEHOLDER = "Unknown"
MESSAGE_PLACEHOLDER = ""


def normalize_nulls(
    df: DataFrame, fields: Sequence[Field], rules: ParsingRules
) -> DataFrame:
    """Replace null tokens with nulls, leaving all other strings unchanged."""
    return df.withColumns(
        {
            field.name: parsing.null_if_token(field.name, rules.null_tokens)
            for field in fields
        }
    )


def cast_fields(
    df: DataFrame, fields: Sequence[Field], rules: ParsingRules
) -> DataFrame:
    """Cast string columns to their declared types. Missing or malformed values become null."""
    return df.withColumns({field.name: rules.parse(field) for field in fields})


def fill_defaults(
    df: DataFrame, fields: Sequence[Field], placeholder: str
) -> DataFrame:
    """Fill null strings with the placeholder and null numbers with 0. Timestamps stay null."""
    defaults = {TEXT: placeholder, INT: 0, DOUBLE: 0.0}
    return df.fillna(
        {field.name: defaults[field.kind] for field in fields if field.kind != TIME}
    )
