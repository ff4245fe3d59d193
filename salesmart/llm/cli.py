"""``python -m salesmart.llm JOB INPUT OUTPUT``: run one operator with Parquet input and output."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.options import Option, option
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
from salesmart.session import build_session


def _read(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def filter_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Keep the pages whose URL is allowed by the rules."""
    return url_filter.filter_allowed_pages(
        pages, _read(pages, args.rules), args.default
    )


def identify_languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's language and language spans."""
    examples = _read(docs, args.examples) if args.examples else docs
    return language.identify_languages(docs, language.train_language_model(examples))


def keep_good(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a quality classifier on labelled documents and keep the documents that pass it."""
    features = quality.extract_document_features(docs)
    labels = _read(docs, args.labels)
    return quality.train_classifier(features, labels, args.reject_share).keep_good(docs)


def redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Redact personally identifiable information (PII) from the documents."""
    annotated = _read(docs, args.annotated) if args.annotated else None
    return detection.redact(docs, detection.train_tagger(docs, annotated))


def deduplicate_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate runs of consecutive lines, keeping the first occurrence."""
    return line_dedup.remove_repeated_runs(docs, args.min_chars)


def drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs, args.words, args.threshold)


def group_vectors(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Group near-duplicate vectors and flag the one to keep in each group."""
    return embedding_dedup.find_near_duplicate_vectors(
        vectors, args.threshold, args.within, max_axis_gap=args.max_axis_gap
    )


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that leak a benchmark item."""
    return decontamination.decontaminate(docs, _read(docs, args.benchmark))


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Upsample and downsample the documents to match the given source weights."""
    sizes = mixing.source_sizes(docs)
    weights = _read(docs, args.weights)
    plan = mixing.plan_mix(sizes, weights, args.total_words, args.max_repeats)
    return mixing.mix(docs, plan, args.seed)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as shards of similar byte size, limiting data movement between runs."""
    store = sharding.SlotMapStore(docs.sparkSession, args.slot_maps)
    sharding.write_shards(
        sharding.assign_shards(docs, store, args.shards, args.slots), args.output
    )


JOBS: dict[Callable[[DataFrame, Namespace], DataFrame | None], list[Option]] = {
    filter_urls: [
        option("--rules", "table of host, path and verdict", required=True),
        option(
            "--default",
            "where no rule fits",
            choices=url_filter.VERDICTS,
            default="allow",
        ),
    ],
    identify_languages: [
        option("--examples", "table of text and lang; by default the input")
    ],
    keep_good: [
        option("--labels", "table of doc_id and quality", required=True),
        option(
            "--reject-share",
            "share of the corpus to drop; estimated by default",
            type=float,
        ),
    ],
    redact: [
        option("--annotated", "table of lines and their spans, to learn from as well")
    ],
    deduplicate_lines: [
        option(
            "--min-chars",
            "the least size of a run",
            type=int,
            default=line_dedup.MIN_RUN_CHARS,
        )
    ],
    drop_near_duplicates: [
        option(
            "--words", "words in a shingle", type=int, default=jaccard.SHINGLE_WORDS
        ),
        option(
            "--threshold", "the least similarity", type=float, default=jaccard.THRESHOLD
        ),
    ],
    group_vectors: [
        option(
            "--threshold",
            "the least cosine",
            type=float,
            default=embedding_dedup.THRESHOLD,
        ),
        option("--within", "compare only rows that agree in this column"),
        option("--max-axis-gap", "use a finer grid, which may miss links", type=float),
    ],
    decontaminate: [
        option("--benchmark", "table of item_id, text and any answer", required=True)
    ],
    mix: [
        option("--weights", "table of source and weight", required=True),
        option(
            "--total-words",
            "the size of the mix; by default that of the input",
            type=float,
        ),
        option(
            "--max-repeats", "the highest rate", type=float, default=mixing.MAX_REPEATS
        ),
        option(
            "--seed", "decides which documents get the extra copy", type=int, default=0
        ),
    ],
    shard: [
        option("--shards", "how many to write", type=int, required=True),
        option(
            "--slot-maps",
            "folder that keeps the versions of the slot map",
            required=True,
        ),
        option(
            "--slots",
            "virtual slots of a new map",
            type=int,
            default=sharding.VIRTUAL_SLOTS,
        ),
    ],
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="salesmart.llm", description="Jobs that prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="a new folder for the result")
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected job and write its result, unless the job writes its own output."""
    result = args.job(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with build_session(f"salesmart {args.job.__name__}") as spark:
        run(spark, args)
