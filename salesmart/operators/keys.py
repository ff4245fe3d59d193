"""Deduplicate rows by key.

These operators use aggregations rather than window functions. With map-side partial aggregation,
each task shuffles one row per key, regardless of how many duplicates the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.names import unique_column_name
from salesmart.operators.joins import fits_broadcast, flag_possible_matches


def _min_row(order_by: Sequence[str]) -> Column:
    """Build an aggregate returning the first row by ``order_by`` (nulls last) as a struct."""
    sort_fields = (
        f"isnull(`{name}`) AS `{name} is null`, `{name}`" for name in order_by
    )
    return F.expr(f"min(struct({', '.join(sort_fields)}))").alias("_least")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` and then the other columns, nulls last.

    The result is deterministic regardless of input order or partitioning.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    first_rows_df = df.groupBy(*keys).agg(_min_row(sort_cols))
    return first_rows_df.selectExpr(
        *(f"`{name}`" if name in keys else f"_least.`{name}`" for name in df.columns)
    )


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``first_per_key``, counting each key's ``copies`` and distinct ``versions``."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*keys)
        .agg(
            _min_row(value_cols),
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
        )
        .selectExpr(
            *keys, *(f"_least.`{name}`" for name in value_cols), "copies", "versions"
        )
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with guaranteed unique keys and those that may be duplicates.

    Only key hashes are shuffled here, and later deduplication only needs to shuffle the candidates.
    Hash collisions just add extra candidates. Null is treated as a regular key value.
    """
    if fits_broadcast(df):
        return df.limit(0), df
    hash_col, flag = (
        unique_column_name(name, df) for name in ("_key_hash", "_may_repeat")
    )
    hashed_df = df.withColumn(hash_col, F.xxhash64(*keys))
    duplicate_hashes_df = hashed_df.groupBy(hash_col).count().where("count > 1")
    flagged_df = flag_possible_matches(
        hashed_df, duplicate_hashes_df, hash_col, flag=flag
    ).drop(hash_col)
    return flagged_df.where(~F.col(flag)).drop(flag), flagged_df.where(
        F.col(flag)
    ).drop(flag)


def filter_new_rows(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each key not in ``existing_df``, as in an insert-only merge."""
    deduplicated_df = first_per_key(df, keys, order_by)
    existing_keys_df = existing_df.select(*keys).distinct()
    return deduplicated_df.join(existing_keys_df, list(keys), "left_anti").select(
        *df.columns
    )
