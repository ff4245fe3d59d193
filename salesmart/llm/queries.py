"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    decontamination,
    embedding_dedup,
    jaccard,
    language,
    line_dedup,
    mixing,
    quality,
    sharding,
    url_filter,
)
from salesmart.llm.pii import detection
from salesmart.llm.pii.patterns import PATTERN_KINDS
from salesmart.session import new_scratch_path, create_small_dataframe
from salesmart.sources.history import table_path

SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold, based only on a hash of its id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, with the strongest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards and a position (``slot``) in it."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    )
    store = sharding.SlotMapStore(spark, new_scratch_path(spark, "slot-maps"))
    return sharding.assign_shards(docs, store, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class, training on three quarters of the labels."""
    doc_features = quality.extract_document_features(
        read_table(spark, data_dir, "documents")
    )
    labels = read_table(spark, data_dir, "labels")
    held_out = _in_fold(2, 4)
    classifier = quality.train_classifier(doc_features, labels.where(~held_out))
    score = classifier.score(F.col("features"))
    scored = doc_features.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.PASS_THRESHOLD).cast("int")
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences, and report each document's removals."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_repeated_runs(docs)
    return cleaned.select("doc_id", "n_removed", "removed_runs", "text")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = detection.detect_pii(docs, detection.train_tagger(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at cosine >= 0.98."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(
        vectors, threshold=0.98, within="label"
    )


def build_cyclic_mix_plan(docs: DataFrame) -> DataFrame:
    """Build a mix plan that preserves the corpus size and weights sources by ``SOURCE_WEIGHTS``."""
    sizes = mixing.source_sizes(docs)
    return mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn("size", mixing.word_count())
    return mixing.with_copy_counts(docs_with_size, build_cyclic_mix_plan(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.85 over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_jaccard_groups(docs, words=4, threshold=0.85, count_links=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(pages, rules, bare_host=False)
    return classified.select("page_id", "host", "path", "rule", "verdict")
