"""Key, not-null, length and foreign key checks, implemented as column expressions and joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import Dataset
from salesmart.operators.joins import flag_matches

REJECT_REASON = "reject_reason"
PASSED, QUARANTINED = "passed", "quarantined"


def _any_true(conditions: Iterable[str]) -> Column:
    return F.expr(f"coalesce({' OR '.join(conditions) or 'false'}, false)")


def any_null(columns: Iterable[str]) -> Column:
    return _any_true(f"`{name}` IS NULL" for name in columns)


def exceeds_max_length(dataset: Dataset) -> Column:
    """Check whether any string field exceeds its maximum length, measured in code points."""
    bounded_fields = (field for field in dataset.fields if field.max_length)
    return _any_true(
        f"length(`{field.name}`) > {field.max_length}" for field in bounded_fields
    )


def first_matching_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if there is none."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def row_violation(dataset: Dataset) -> Column:
    """Return the first violated row-level constraint, or null if there is none."""
    return first_matching_reason(
        {
            "null_key": any_null(dataset.key),
            "null_required": any_null(dataset.not_null),
            "too_long": exceeds_max_length(dataset),
        }
    )


def with_reject_reason(df: DataFrame, reason: Column) -> DataFrame:
    """Set the reject reason on rows not already rejected. A null reason leaves a row accepted."""
    return df.withColumn(REJECT_REASON, F.coalesce(REJECT_REASON, reason))


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.where(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON)


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.where(f"{REJECT_REASON} IS NOT NULL")


def with_validation_status(df: DataFrame, is_invalid: Column) -> DataFrame:
    """Add a partition column so that a single write separates passed and quarantined rows."""
    return df.withColumn("verdict", F.when(is_invalid, QUARANTINED).otherwise(PASSED))


def orphan_flag_name(parent: Dataset) -> str:
    """Return the name of the flag column that ``flag_orphans`` adds for this parent."""
    return f"{parent.id_column}_is_broken"


def flag_orphans(df: DataFrame, parents: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Add a foreign key violation flag for each parent table. Null foreign keys are valid."""
    flagged_df = df
    for parent, parent_df in parents.items():
        foreign_key = parent.id_column
        flag = orphan_flag_name(parent)
        flagged_df = flag_matches(
            flagged_df, parent_df, foreign_key, flag=flag, like=df
        )
        flagged_df = flagged_df.withColumn(
            flag, F.col(foreign_key).isNotNull() & ~F.col(flag)
        )
    return flagged_df
