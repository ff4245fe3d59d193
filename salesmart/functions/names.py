"""Helpers for quoting column names and avoiding collisions with input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
