"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a shuffle,
which is not true of a side just aggregated by the join key. Nearly every join here has such a side,
so hot keys are detected by sampling and salted: their rows are spread across tasks and the matching
rows are replicated to each. Sampling only affects partitioning, never the join result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.names import quoted, unique_column_name
from salesmart.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
WELL_SAMPLED_ROWS = 400
SALTS_PER_PARTITION = 8
BLOOM_FILTER_WORDS = 1 << 22

SaltCounts = Mapping[int, int]
"""Maps each hot key's hash to its number of salt buckets."""

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, SaltCounts]] = (
    WeakKeyDictionary()
)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> SaltCounts:
    """Return salt counts for keys, including null, that fill at least half a shuffle partition.

    Results are cached, so a DataFrame used for several joins on the same keys is sampled only once.
    """
    cache = _hot_key_cache.setdefault(df, {})
    if tuple(keys) not in cache:
        cache[tuple(keys)] = {} if fits_broadcast(df) else _sample_hot_keys(df, keys)
    return cache[tuple(keys)]


def _next_power_of_two(minimum: float) -> int:
    return 1 << max(0, math.ceil(math.log2(minimum)))


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> SaltCounts:
    """Estimate salt counts by sampling. The half-partition cutoff caps keys at two per partition."""
    sample_df = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.groupBy(_key_hash(keys).alias("key_hash")).count()
    rows_per_partition = counts_df.agg(
        F.sum("count") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    key_sizes_df = counts_df.where(F.col("count") >= MIN_SAMPLED_ROWS).select(
        "key_hash",
        "count",
        (F.col("count") / rows_per_partition).alias("partitions_filled"),
    )
    hot_keys = key_sizes_df.where(F.col("partitions_filled") >= 0.5).collect()
    key_skew = {row.key_hash: row.partitions_filled for row in hot_keys}
    # With so few sampled rows, the sampling error exceeds 5%. If such a key is still hot, the
    # DataFrame has under 80,000 rows per partition and is cheap to rescan for exact counts.
    if any(row["count"] < WELL_SAMPLED_ROWS for row in hot_keys):
        key_skew = _measure_key_skew(df, keys, list(key_skew))
    return {
        key_hash: _next_power_of_two(SALTS_PER_PARTITION * n)
        for key_hash, n in key_skew.items()
    }


def _measure_key_skew(
    df: DataFrame, keys: Sequence[str], hashes: list[int]
) -> dict[int, float]:
    """Compute how many shuffle partitions each given key would fill, using exact counts."""
    hot_key_hash = F.when(_key_hash(keys).isin(hashes), _key_hash(keys)).alias(
        "key_hash"
    )
    counts = dict(df.groupBy(hot_key_hash).count().collect())
    rows_per_partition = sum(counts.values()) / get_shuffle_partitions(df.sparkSession)
    return {
        key_hash: n / rows_per_partition
        for key_hash, n in counts.items()
        if key_hash is not None
    }


def _cap_shared_salts(salt_counts: SaltCounts, other_counts: SaltCounts) -> SaltCounts:
    """Reduce one side's salt counts for keys hot on both sides, to limit the number of salt pairs."""
    return {
        key_hash: _next_power_of_two(
            count / math.sqrt(min(count, other_counts.get(key_hash, 1)))
        )
        for key_hash, count in salt_counts.items()
    }


def _salt_count(keys: Sequence[str], salt_counts: SaltCounts) -> Column:
    hashes_by_count = defaultdict(list)
    for key_hash, count in salt_counts.items():
        hashes_by_count[count].append(key_hash)
    count_exprs = (
        F.when(_key_hash(keys).isin(hashes), n) for n, hashes in hashes_by_count.items()
    )
    return F.coalesce(*count_exprs, F.lit(1))


def _assign_salt(df: DataFrame, keys: Sequence[str], salt_counts: SaltCounts) -> Column:
    """Return an expression that assigns each row to a salt bucket.

    The salt depends only on the row's values and partition ID, so it is deterministic across task
    retries while still spreading identical rows from different partitions. Unhashable types are
    excluded, as are doubles, because floating-point sums can differ slightly between retries.
    """
    hash_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if not any(excluded in dtype for excluded in ("double", "map<", "variant"))
    ]
    return F.pmod(
        F.hash(*hash_cols, F.spark_partition_id()), _salt_count(keys, salt_counts)
    )


def _explode_salts(keys: Sequence[str], salt_counts: SaltCounts) -> Column:
    return F.explode(F.sequence(F.lit(0), _salt_count(keys, salt_counts) - 1))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys unless a broadcast join is possible.

    Each hot key gets salt buckets in proportion to its row count. A key that is hot on both sides
    is salted on both, and its work is distributed by (left salt, right salt) pair.

    Args:
        left_like: A DataFrame that is cheap to scan and has the same hot keys as ``left``, usually
            its source table. Omit it if ``left`` cannot have hot keys.
        right_like: The equivalent for ``right``. Only supported for inner joins.
    """
    if how not in ("inner", "left") or (how == "left" and right_like is not None):
        raise ValueError(
            "Only inner joins, and the left side of left joins, can be balanced"
        )
    keys = list(keys)
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return left.join(right, keys, how)
    hot_left = {} if left_like is None else detect_hot_keys(left_like, keys)
    hot_right = {} if right_like is None else detect_hot_keys(right_like, keys)
    hot_left, hot_right = _cap_shared_salts(hot_left, hot_right), _cap_shared_salts(
        hot_right, hot_left
    )
    left_salt = _assign_salt(left, keys, hot_left)
    right_salt = _assign_salt(right, keys, hot_right)
    salt_cols = []
    if hot_left:
        salt_cols.append(salt_col := unique_column_name("_left_salt", left, right))
        left = left.withColumn(salt_col, left_salt)
        right = right.withColumn(salt_col, _explode_salts(keys, hot_left))
    if hot_right:
        salt_cols.append(salt_col := unique_column_name("_right_salt", left, right))
        left = left.withColumn(salt_col, _explode_salts(keys, hot_right))
        right = right.withColumn(salt_col, right_salt)
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Enrich ``df`` with the columns of a lookup table that is unique on the join keys.

    Args:
        how: ``left`` keeps unmatched rows, ``inner`` drops them.
        like: A proxy DataFrame to sample for hot keys if ``df`` is expensive to compute.
    """
    return skew_join(df, lookup_df, keys, how, left_like=df if like is None else like)


def flag_matches(
    df: DataFrame,
    other_df: DataFrame,
    *keys: str,
    flag: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row's keys exist in ``other_df``."""
    keys_df = other_df.select(*keys).distinct().withColumn(flag, F.lit(True))
    return lookup_join(df, keys_df, *keys, like=like).fillna({flag: False})


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return rows whose keys exist in ``other_df``, without fan-out from its duplicate keys."""
    keys_df = other_df.select(*keys).distinct()
    return lookup_join(df, keys_df, *keys, how="inner").selectExpr(*df.columns)


def bloom_prefilter(table_df: DataFrame, batch_df: DataFrame, *keys: str) -> DataFrame:
    """Prefilter a stored table to rows that may match a batch, with no false negatives.

    A left join can't broadcast its left side, so even a tiny batch would shuffle a large table.
    This only scans the table, applying a Bloom filter of the batch's keys. Each key sets three bits
    in one of ``BLOOM_FILTER_WORDS`` words, and only non-zero words are broadcast. The broadcast is
    therefore small for small batches and always bounded. With ten million keys, the false positive
    rate is still below 1%.
    """
    if fits_broadcast(table_df):
        return table_df
    bloom_df, word_matches, bits_match = _build_bloom_filter(table_df, batch_df, keys)
    return table_df.join(bloom_df, word_matches & bits_match, "left_semi")


def flag_possible_matches(
    table_df: DataFrame, batch_df: DataFrame, *keys: str, flag: str
) -> DataFrame:
    """Flag rows using the same Bloom filter as ``bloom_prefilter``, without shuffling the table.

    The flag is true for all rows whose keys (including null) are in the batch, plus a few false
    positives.
    """
    bloom_df, word_matches, bits_match = _build_bloom_filter(table_df, batch_df, keys)
    flagged_df = table_df.join(bloom_df, word_matches, "left").withColumn(
        flag, bits_match.eqNullSafe(True)
    )
    return flagged_df.drop(*bloom_df.columns)


def _build_bloom_filter(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    """Return the batch's Bloom filter, the word index join condition and the membership test."""
    key_hash = _key_hash(keys)
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    )
    key_mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    index_col, bits_col = (
        unique_column_name(name, table_df) for name in ("_word_no", "_set_bits")
    )
    bloom_df = batch_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    bits_match = F.col(bits_col).bitwiseOR(key_mask) == F.col(bits_col)
    return F.broadcast(bloom_df), word_index == F.col(index_col), bits_match


def semi_join_batch(table_df: DataFrame, batch_df: DataFrame, *keys: str) -> DataFrame:
    """Perform an exact semi join of a stored table to a batch, prefiltering to reduce the shuffle."""
    return semi_join(bloom_prefilter(table_df, batch_df, *keys), batch_df, *keys)
