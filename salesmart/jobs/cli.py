"""``python -m salesmart JOB --warehouse FOLDER ...``"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salesmart.jobs import batch, models, reports, streams
from salesmart.jobs.options import Job, option
from salesmart.session import build_session
from salesmart.sources.csv_files import export_csv
from salesmart.sources.history import create_history_reader
from salesmart.sources.warehouse import Warehouse

JOBS = [
    member
    for module in (batch, streams, models, reports)
    for member in vars(module).values()
    if isinstance(member, Job)
]

COMMON_OPTIONS = (
    option("--warehouse", "the warehouse's folder", required=True),
    option(
        "--history",
        "folder of <dataset>.parquet tables that count as bronze's first rows",
    ),
    option(
        "--output", "a new folder for the whole report as CSV, instead of printing it"
    ),
    option("--show", "how many rows of the report to print", type=int, default=60),
)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="salesmart", description="Jobs of the sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = job.action.__doc__
        help_text = description.replace("%", "%%")
        subparser = subparsers.add_parser(
            job.name, help=help_text, description=description
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in (*COMMON_OPTIONS, *job.options):
            subparser.add_argument(flag, **kwargs)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected job in the given session, and print or export its report."""
    history = create_history_reader(spark, args.history) if args.history else None
    report = args.job.action(
        Warehouse(spark, args.warehouse.rstrip("/"), history), args
    )
    if report is None:
        return
    if args.output:
        export_csv(report, args.output, mode="error")
    else:
        report.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    with build_session(f"salesmart {args.job.name}") as spark:
        run(spark, args)
