"""Pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input columns,
regardless of their names, and empty input yields empty output. Texts are never truncated, and ties
are broken by id and content, so the selected documents are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import decontamination, jaccard, mixing, quality, sharding
from salesmart.llm.queries import SHARDS, build_cyclic_mix_plan, read_table
from salesmart.session import new_scratch_path, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out documents it rejects.

    Null and empty texts are dropped. Only the text is scored, so duplicates get the same result.
    """
    labels = read_table(spark, sf_dir, "labels")
    return quality.train_classifier(
        quality.extract_document_features(docs), labels
    ).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of five-word shingles, with a threshold of 0.8.

    Each connected component keeps a single row, the one with the smallest id (nulls last). Texts
    with no words never match, so all of them are kept.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item.

    The latent space used for the search is fitted on this stage's full input. Null and empty texts
    are kept, as are clean texts that share an id with a contaminated document.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights.

    Copies keep their id, and duplicate rows are sampled equally often. Null is treated as a regular
    source. A source with no words contributes no rows.
    """
    return mixing.mix(docs, build_cyclic_mix_plan(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a position within it, balancing shards by byte size.

    Every row is kept and gets a unique position. Null texts are sized as empty strings.
    """
    store = sharding.SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    return sharding.assign_shards(docs, store, SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Outputs go to the shared directory, so losing an executor never recomputes an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
