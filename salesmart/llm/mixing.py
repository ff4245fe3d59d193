"""Mix sources to target weights by upsampling and downsampling their documents.

The first pass counts the words in each source. A source's sampling rate is its target divided by
that count. The second pass emits each document ``floor(rate)`` times, plus once more with
probability equal to the rate's fractional part. Sampling uses a hash of the document, so it is
deterministic across reruns and task retries.

Documents must have a ``source`` column; null is treated as a regular source. Sources are never
collected to the driver, so there is no limit on their number.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.names import quoted, unique_column_name
from salesmart.llm.frames import salted_lookup_join
from salesmart.llm.text import BLANKS, TextBuffer, make_text_udf
from salesmart.operators.ordering import with_row_index
from salesmart.session import stored

MAX_REPEATS = 3.0


def _count_words(column: pa.Array) -> pa.Array:
    texts = TextBuffer(column)
    normalized = texts.spelled(
        lambda character: " " if character in BLANKS else character
    )
    return pa.array(np.diff(texts.words(normalized).bounds))


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``, returning 0 for null."""
    return make_text_udf(_count_words, "long")("text")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``."""
    doc_sizes = docs.select("source", word_count().alias("size"))
    return stored(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    indexed = with_row_index(
        sizes.select("source"), [F.asc_nulls_last("source")], "number"
    )
    weight = F.lit([float(value) for value in cycle])[
        (F.col("number") % len(cycle)).cast("int")
    ]
    return indexed.select("source", weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, total_words: float) -> float:
    """Find the words per unit of weight at which the capped targets sum to ``total_words``.

    Uses water-filling: each iteration redistributes the remaining budget among the uncapped
    sources, until no more sources reach their limit.
    """
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("limit") <= F.col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("limit")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` word count and sampling ``rate``.

    The total is allocated by weight. Each target is capped at ``max_repeats`` times the source
    size; the excess is redistributed by weight, or left unallocated once all sources are capped.

    Args:
        sizes: The result of ``source_sizes``.
        weights: Rows of ``source`` and ``weight``. Weights of duplicate sources are summed. A
            source with no positive weight or no words gets a target and rate of 0.
        total_words: Target size of the mix. Defaults to the size of the corpus.
    """
    keyed_weights = weights.groupBy(F.array("source").alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = stored(
        salted_lookup_join(sizes, F.array("source"), keyed_weights).select(
            "source",
            "source_size",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
            (F.col("source_size") * float(max_repeats)).alias("limit"),
        ),
        "weighted-sources",
    )
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least(
        "limit", F.col("weight") * _solve_words_per_weight(sources, total_words)
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)), F.lit(max_repeats)
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    random_bits = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")
    uniform_draw = F.shiftrightunsigned(random_bits, 11) / 2.0**53
    return F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")


def with_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the plan's columns and ``copies``, the number of times each document is in the mix.

    Identical texts with different ids are sampled independently; rows with the same id and text
    share a random draw. Sources missing from the plan get zero copies.
    """
    keyed_plan = plan.withColumn("key", F.array("source")).drop("source")
    joined = salted_lookup_join(docs, F.array("source"), keyed_plan)
    return joined.withColumn(
        "copies", _sample_copy_count(F.coalesce("rate", F.lit(0.0)), seed)
    )


def mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document by its count from ``with_copy_counts``, keeping only input columns."""
    struct_name = unique_column_name("_document", docs)
    packed = docs.select(
        "doc_id",
        "text",
        "source",
        F.struct(*map(quoted, docs.columns)).alias(struct_name),
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        with_copy_counts(packed, plan, seed)
        .select(struct_name, repeats)
        .select(f"{struct_name}.*")
    )
