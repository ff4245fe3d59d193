"""Deduplicate repeated runs of lines using a suffix array over line ids.

Suffixes starting with the same run are adjacent in a suffix array and form an interval in which
every longest common prefix (LCP) is at least as long as that run. In each interval whose run meets
the minimum length, the earliest suffix in the corpus is the original. Every other suffix matches it
for as many lines as the minimum LCP between the two. That maximal repeated run is removed.

A unique line cannot be part of a repeat, so the array is built only over the spans of repeated
lines between unique ones. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.frames import row_key, salted_lookup_join
from salesmart.llm.suffix_array import with_running_aggregate, suffix_array
from salesmart.operators.joins import lookup_join
from salesmart.operators.ordering import with_row_index
from salesmart.session import stored

MIN_RUN_CHARS = 40

_RUNS_TYPE = "array<struct<first_line: int, lines: int>>"


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return lines that occur more than once, each with its hash and length as ``symbol``."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line", "content")
    lines = stored(
        docs.select("doc_id", row_key().alias("row_key"), "text")
        .select("doc_id", "row_key", numbered_lines)
        .select(
            "doc_id",
            "row_key",
            "line",
            F.xxhash64("content").alias("hash"),
            (F.length("content") + 1).alias("chars"),
        ),
        "line-ids",
    )
    duplicate_keys = (
        lines.groupBy("hash", "chars").count().where(F.col("count") > 1).drop("count")
    )
    repeated_lines = lookup_join(lines, duplicate_keys, "hash", "chars", how="inner")
    return (
        repeated_lines.withColumn("symbol", F.struct("hash", "chars"))
        .drop("hash")
        .distinct()
    )


def _find_candidate_spans(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return spans of repeated lines totalling at least ``min_chars``, as ``suffix_array`` input.

    ``needed`` is the minimum line count of a run starting at a line; null if the span ends too soon.
    """
    line = F.col("line")
    chars = F.col("chars")
    start = F.col("start")
    doc_window = Window.partitionBy("row_key").orderBy("line")
    span_window = Window.partitionBy("row_key", "stretch")
    lookahead_window = span_window.orderBy("start").rangeBetween(0, min_chars - 1)
    span_lines = _find_repeated_lines(docs).withColumns(
        {
            "stretch": line - F.row_number().over(doc_window),
            "start": F.sum(chars).over(doc_window) - chars,
        }
    )
    has_min_chars = F.max(start + chars).over(span_window) - start >= min_chars
    with_lengths = span_lines.withColumns(
        {
            "stretch_chars": F.sum(chars).over(span_window),
            "lines_left": F.max(line).over(span_window) - line + 1,
            "needed": F.when(has_min_chars, F.count("*").over(lookahead_window)),
        }
    )
    candidates = with_lengths.where(F.col("stretch_chars") >= min_chars).select(
        "doc_id", "row_key", "line", "symbol", "lines_left", "needed"
    )
    indexed = with_row_index(
        candidates, [F.asc_nulls_last("doc_id"), "row_key", "line"], "position"
    )
    indexed = indexed.withColumn("stop", F.col("position") + F.col("lines_left"))
    return stored(indexed.drop("doc_id", "lines_left"), "line-stretches")


def _find_duplicate_suffixes(spans: DataFrame) -> DataFrame:
    """Return the ``position`` of each duplicate suffix and its match length in ``lines``."""
    n_lines = spans.count()
    rank = F.col("rank")
    original_rank = F.col("original")
    min_lengths = spans.select("position", "needed")
    suffixes = suffix_array(spans, n_lines).join(min_lengths, "position")
    is_interval_start = F.isnull("needed") | (F.col("lcp") < F.col("needed"))
    members = with_running_aggregate(
        suffixes, "max", F.when(is_interval_start, rank), [], "rank", n_lines
    )
    members = stored(members.withColumnRenamed("running", "interval"), "lcp-intervals")
    originals = members.groupBy("interval").agg(
        F.min_by("rank", "position").alias("original")
    )

    # The LCP of two adjacent suffixes bounds the match length of the one further from the original.
    is_above = rank > original_rank
    adjacent_lcps = lookup_join(
        members.where(rank > F.col("interval")), originals, "interval"
    ).select(
        "interval",
        is_above.alias("is_above"),
        F.abs(rank - original_rank).alias("distance"),
        F.when(is_above, F.col("position"))
        .otherwise(F.col("neighbour"))
        .alias("position"),
        "lcp",
    )
    duplicates = with_running_aggregate(
        adjacent_lcps,
        "min",
        F.col("lcp"),
        ["interval", "is_above"],
        "distance",
        n_lines,
    )
    return duplicates.select("position", F.col("running").alias("lines"))


def _find_runs_to_remove(docs: DataFrame, min_chars: int) -> DataFrame:
    """Merge duplicate runs into disjoint ``removed_runs`` for each affected document (``key``)."""
    spans = _find_candidate_spans(docs, min_chars)
    duplicates = _find_duplicate_suffixes(spans).join(spans, "position")
    line = F.col("line")
    end = F.col("line") + F.col("lines")
    doc_window = Window.partitionBy("row_key").orderBy("line")
    max_prev_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        duplicates.withColumn(
            "opening", F.when(max_prev_end.isNull() | (line > max_prev_end), line)
        )
        .withColumn("first_line", F.max("opening").over(doc_window))
        .groupBy("row_key", "first_line")
        .agg((F.max(end) - F.col("first_line")).cast("int").alias("lines"))
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first_line", "lines")))
    runs_by_doc = runs.groupBy("row_key").agg(sorted_runs.alias("removed_runs"))
    return stored(runs_by_doc.withColumnRenamed("row_key", "key"), "removed-runs")


def _text_without_runs(runs: Column) -> Column:
    """Return ``text`` with the given runs of lines removed."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform(runs, lambda r: r.first_line + r.lines)
        )
        ends = F.concat(runs["first_line"], F.array(F.size(lines)))
        slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(slices), "\n")

    # Wrap the lines in a one-element array so the text is split once instead of once per run.
    return F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]


def remove_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, adding ``removed_runs`` and ``n_removed``.

    Lines are split on line feeds and compared exactly. A run of at least ``min_chars`` that repeats
    an earlier one is removed, along with all following lines that still match the first occurrence.
    Occurrences are ordered by ``doc_id`` (nulls last) and then by line, so duplicates within a
    document are removed too. Texts sharing an id are ordered by hash; rows with the same id and
    text count as one document.

    No rows are dropped: a fully duplicated text becomes empty, and null stays null.
    ``removed_runs`` lists each run's zero-based ``first_line`` and length in ``lines``;
    ``n_removed`` is the total number of lines removed.

    Args:
        min_chars: Minimum run length, counting one character per line ending. Shorter repeats,
            such as a single heading or bracket, are kept.
    """
    if min_chars < 1:
        raise ValueError("A run must have at least one character")
    runs = F.col("removed_runs")
    runs_or_empty = F.coalesce(runs, F.array().cast(_RUNS_TYPE))
    # The runs grow with the corpus, so they aren't broadcast. A hash join avoids sorting the texts.
    runs_by_doc = _find_runs_to_remove(docs, min_chars).hint("shuffle_hash")
    return salted_lookup_join(docs, row_key(), runs_by_doc).withColumns(
        {
            "text": F.when(runs.isNull(), F.col("text")).otherwise(
                _text_without_runs(runs)
            ),
            "removed_runs": runs_or_empty,
            "n_removed": F.aggregate(
                runs_or_empty, F.lit(0), lambda total, run: total + run.lines
            ),
        }
    )
