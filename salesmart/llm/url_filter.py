"""Allow and block rules for URLs, matched by a sort-merge range join.

A URL's sort key is its reversed host labels followed by its path: ``org.example.www./en/1``. The
keys a rule matches share a prefix and form a contiguous interval: ``org.example.`` covers a domain
and its subdomains, and ``org.example./en/`` covers one of its paths. Path rules also apply to
subdomains, so each URL is also looked up under every parent domain that could have a path rule.

Rules and URLs are range-partitioned and sorted together. Any two prefix intervals are either nested
or disjoint, so a single sweep with a stack tracks the active rules at every key. Neither side is
broadcast and a task's only state is the stack, so block lists can be as large as the crawl.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.names import unique_column_name
from salesmart.llm.frames import hash_sample, salted_lookup_join
from salesmart.session import get_shuffle_partitions, stored

VERDICTS = ("allow", "block")
SAMPLED_KEYS_PER_RANGE = 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_FINAL_DOT = r"(?s)^.*@|\.?(:[0-9]*)?\z"

_ENTRY_DDL = "key string, host string, path string, verdict string"
_MATCH_DDL = (
    "host string, path string, rule_host string, rule_path string, verdict string"
)


def _lower_ascii(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def parse_url_parts(bare_host: bool) -> Column:
    """Parse ``url`` into ``host`` and ``path``. Both are empty if it is null or lacks ``://``.

    Args:
        bare_host: Whether to strip the user info, port and trailing dot from the host.
    """
    url = F.coalesce("url", F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    if bare_host:
        host = F.regexp_replace(host, _USER_PORT_OR_FINAL_DOT, "")
    return F.struct(
        host.alias("host"), F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path")
    )


def _reversed_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."), path)


def _is_path_rule() -> Column:
    return ~F.col("path").isin("", "/")


def _rule_entries(rules: DataFrame) -> DataFrame:
    verdict_error = F.raise_error(F.lit(f"A rule's verdict must be one of {VERDICTS}"))
    normalized = rules.where(F.isnotnull("verdict")).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("said"),
    )
    is_valid = F.col("host").rlike(r"^[^/]+\z") & F.col("path").rlike(r"^(/|\z)")
    deduplicated = (
        normalized.where(is_valid)
        .groupBy("host", "path")
        .agg(F.max("said").alias("verdict"))
    )
    prefix = _key(
        _reversed_labels(), F.when(_is_path_rule(), F.col("path")).otherwise("")
    )
    return stored(
        deduplicated.select(prefix.alias("key"), "host", "path", "verdict"), "url-rules"
    )


def _url_entries(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Key each URL by its own host and by its parent domain at every depth that has path rules."""
    rule_depths = (
        rules.where(_is_path_rule()).select(F.size(_reversed_labels())).distinct()
    )
    depths = F.lit([depth for (depth,) in rule_depths.collect()]).cast("array<int>")
    labels = F.col("labels")
    lookup_depths = F.array_append(
        F.filter(depths, lambda n: n < F.size(labels)), F.size(labels)
    )
    return (
        urls.withColumn("labels", _reversed_labels())
        .withColumn("depth", F.explode(lookup_depths))
        .select(
            _key(F.slice(labels, 1, F.col("depth")), F.col("path")).alias("key"),
            "host",
            "path",
            F.lit(None).cast("string").alias("verdict"),
        )
    )


def _compute_range_boundaries(entries: DataFrame) -> list[str]:
    """Sample boundary keys for roughly equal range partitions, splitting large hosts if needed."""
    sample_size = get_shuffle_partitions(entries.sparkSession) * SAMPLED_KEYS_PER_RANGE
    sample = hash_sample(entries.select("key", "host"), sample_size)
    keys = sorted(key for (key,) in sample.select(F.left("key", F.lit(256))).collect())
    return sorted(set(keys[SAMPLED_KEYS_PER_RANGE::SAMPLED_KEYS_PER_RANGE]))


def _assign_to_ranges(
    batch: pa.RecordBatch, boundaries: Sequence[str]
) -> pa.RecordBatch:
    """Assign each URL to its key's range, and replicate each rule to every range it overlaps."""
    row_indices, range_ids = [], []
    is_rule = batch["verdict"].is_valid().to_pylist()
    for row_idx, key in enumerate(batch["key"].to_pylist()):
        first = last = bisect_right(boundaries, key)
        while (
            is_rule[row_idx]
            and last < len(boundaries)
            and boundaries[last].startswith(key)
        ):
            last += 1
        row_indices += [row_idx] * (last - first + 1)
        range_ids += range(first, last + 1)
    replicated = batch.take(pa.array(row_indices, pa.int32()))
    return replicated.append_column("range_no", pa.array(range_ids, pa.int32()))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each URL with its matching rules. Input must be sorted by key, rules before URLs."""
    column_names = ("host", "path", "rule_host", "rule_path", "verdict")
    schema = pa.schema([(name, pa.string()) for name in column_names])
    active_rules: list[tuple[str, str, str, str]] = []
    for batch in batches:
        matches = []
        for entry in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            key, host, path, verdict = entry
            while active_rules and not key.startswith(active_rules[-1][0]):
                active_rules.pop()
            if verdict:
                active_rules.append(entry)
            else:
                matches += [
                    (host, path, *rule[1:])
                    for rule in active_rules
                    if path.startswith(rule[2])
                ]
        if matches:
            yield pa.record_batch(
                [list(column) for column in zip(*matches, strict=True)], schema
            )


def _find_best_matching_rules(
    pages: DataFrame, rules: DataFrame, bare_host: bool
) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched (host, path) ``key``."""
    urls = stored(
        pages.select(parse_url_parts(bare_host).alias("u")).select("u.*").distinct(),
        "urls",
    )
    rules = _rule_entries(rules)
    entries = _url_entries(urls, rules).unionByName(rules)
    boundaries = _compute_range_boundaries(entries)
    matches = (
        entries.mapInArrow(
            lambda batches: (_assign_to_ranges(batch, boundaries) for batch in batches),
            f"{_ENTRY_DDL}, range_no int",
        )
        .repartitionById(len(boundaries) + 1, F.col("range_no"))
        .drop("range_no")
        .sortWithinPartitions("key", F.isnull("verdict"))
        .mapInArrow(_sweep, _MATCH_DDL)
    )
    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule), F.length("rule_host"), rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_matches.select(
        F.struct("host", "path").alias("key"), "best.rule", "best.verdict"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_host: bool = True
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``url``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    rule with the longest combined host and path takes precedence, with ties broken by the longer
    host. Unmatched URLs, including null and malformed ones, get a null rule and the default verdict.

    Args:
        rules: ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A null path is treated
            as empty and matches every path. Rules with no host or verdict, or whose non-empty path
            lacks a leading slash, are ignored. A rule listed with both verdicts blocks.
        bare_host: Whether to strip the user info, port and trailing dot from hosts. Otherwise
            hosts are compared as written, ignoring ASCII case.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}")
    parts = parse_url_parts(bare_host)
    parsed = pages.withColumns({"host": parts["host"], "path": parts["path"]})
    best_matches = _find_best_matching_rules(pages, rules, bare_host)
    classified = salted_lookup_join(parsed, F.struct("host", "path"), best_matches)
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_host: bool = True
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with only their original columns."""
    verdict_col = unique_column_name("_verdict", pages)
    verdicts = _find_best_matching_rules(pages, rules, bare_host).select(
        "key", F.col("verdict").alias(verdict_col)
    )
    classified = salted_lookup_join(pages, parse_url_parts(bare_host), verdicts)
    return classified.where(F.coalesce(verdict_col, F.lit(default)) == "allow").drop(
        verdict_col
    )
