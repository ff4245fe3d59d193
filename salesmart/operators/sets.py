"""Union DataFrames and count rows across multiple tables in a single query."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame], *aggregates: Column) -> DataFrame:
    """Return ``table_name``, ``row_count`` and any aggregates for each table, even if empty."""
    agg_exprs = [F.count("*").alias("row_count"), *aggregates]
    return union_with_label(
        {name: df.agg(*agg_exprs) for name, df in tables.items()}, "table_name"
    )


def row_counts_wide(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts pivoted into a single row, with one column named after each table."""
    return (
        row_counts(tables).groupBy().pivot("table_name", list(tables)).sum("row_count")
    )
