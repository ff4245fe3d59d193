"""CSV files with headers: ingesting delivered datasets, and exporting and reading back results.

The dialect follows RFC 4180: double-quoted fields may contain commas, line breaks and doubled
quotes, and a backslash is not an escape character.
"""

from __future__ import annotations

import csv
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.datasets import Dataset
from salesmart.functions.parsing import evaluate_once
from salesmart.operators.constraints import REJECT_REASON
from salesmart.operators.sets import union_all
from salesmart.sources import files
from salesmart.sources.csv_lines import FIELD, RECORD_DDL, records_of_blocks

log = logging.getLogger(__name__)

MALFORMED = "malformed_csv"

# Maps misspelled source column names to their correct spelling.
COLUMN_NAME_CORRECTIONS = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

RECORD_TABLE_DDL = "record_id bigint, dataset string, file_name string, is_header boolean, record_text string"

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_MAX_HEADER_CHARS = 65_536

# Spark reads "" as null unless nullValue is set to something else. Unicode reserves this
# code point for internal use.
_SENTINEL_CHAR = chr(0xFDD0)


def is_csv_record(text: Column, field_count: int) -> Column:
    """Check whether the text is a single well-formed CSV record with ``field_count`` fields."""
    return text.rlike(rf"\A{FIELD}(?:,{FIELD}){{{field_count - 1}}}\z")


class Delivery(Protocol):
    """A set of delivered CSV datasets."""

    def records(self, dataset: Dataset) -> DataFrame | None:
        """Return the dataset's records without headers, or None if it is known to be missing.

        Each record has its fields as raw strings, plus ``file_name``, ``arrival`` (which sorts in
        delivery order), ``record_text`` and a ``reject_reason`` that is set if it is malformed.
        """


def _parse_fields(
    records_df: DataFrame, columns: Sequence[str], dataset: Dataset
) -> DataFrame:
    """Validate and parse records with fields in ``columns`` order. Shared by all delivery types."""
    text = F.col("record_text")
    fields = F.from_csv(
        text, ", ".join(f"_{i} string" for i in range(len(columns))), _CSV_OPTIONS
    )
    return (
        records_df.withColumn("fields", evaluate_once(fields))
        .withColumn(
            REJECT_REASON, F.when(~is_csv_record(text, len(columns)), MALFORMED)
        )
        .selectExpr(
            *(f"fields._{columns.index(name)} AS {name}" for name in dataset.columns),
            "file_name",
            "arrival",
            "record_text",
            REJECT_REASON,
        )
    )


def _resolve_file_columns(header: str, dataset: Dataset) -> tuple[str, ...]:
    """Return the header's columns, falling back to the declared columns if any are missing."""
    (names,) = csv.reader(
        [header.removeprefix("\N{BYTE ORDER MARK}").replace("\r", "")]
    )
    columns = tuple(COLUMN_NAME_CORRECTIONS.get(name, name) for name in names)
    if set(dataset.columns) <= set(columns):
        return columns
    log.warning(
        "Unexpected header %.200r for %s; taking fields by position",
        header,
        dataset.name,
    )
    return tuple(dataset.columns)


def _assemble_records(lines_df: DataFrame, multiline_files: list[str]) -> DataFrame:
    """Assemble lines into records, first sorting each multiline file within a single partition."""
    is_multiline = F.col("file_name").isin(multiline_files)
    multiline_df = (
        lines_df.where(is_multiline)
        .repartition("file_name")
        .sortWithinPartitions("file_name", "block_start", "line_no")
        .withColumn("block_start", F.lit(0).cast("long"))
    )
    line_dfs = (
        [lines_df.where(~is_multiline), multiline_df] if multiline_files else [lines_df]
    )
    records_df = union_all(
        df.drop("line_no").mapInArrow(records_of_blocks, RECORD_DDL) for df in line_dfs
    )
    return records_df.withColumn(
        "arrival", F.struct("file_name", "block_start", "record_no")
    )


def read_csv_records(
    spark: SparkSession, path: str, dataset: Dataset, splittable: bool = False
) -> DataFrame:
    """Read a CSV file or directory into the format described by ``Delivery.records``.

    Each file is parsed using its own header. Every subsequent line belongs to exactly one record,
    valid or rejected. A first pass detects files that have a line with unbalanced quotes. Each such
    file is processed by a single task, so deliver multiline datasets as many files. Other files
    can be split across tasks.

    Args:
        splittable: Assume that no field contains a line break, so that an unbalanced quote doesn't
            force a large file into a single task.

    Raises:
        FileNotFoundError: If the path doesn't exist.
    """
    files.require_path(spark, path, f"CSV input for {dataset.name}")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    line_position = F.struct("block_start", "line_no")
    first_line = F.min_by(F.left("line", F.lit(_MAX_HEADER_CHARS)), line_position)
    file_stats = (
        lines_df.groupBy("file_name").agg(first_line, F.max(quote_count % 2)).collect()
    )
    multiline_files = [name for name, _, has_open_quote in file_stats if has_open_quote]
    records_df = _assemble_records(lines_df, [] if splittable else multiline_files)

    layouts = {
        header: _resolve_file_columns(header, dataset)
        for header in {row[1] for row in file_stats}
    }
    files_by_layout = defaultdict(list)
    for name, header, _ in file_stats:
        files_by_layout[layouts[header]].append(name)
    if len(files_by_layout) <= 1:
        return _parse_fields(
            records_df, next(iter(files_by_layout), dataset.columns), dataset
        )
    return union_all(
        _parse_fields(
            records_df.where(F.col("file_name").isin(file_names)), columns, dataset
        )
        for columns, file_names in files_by_layout.items()
    )


@dataclass(frozen=True)
class FolderDelivery:
    """A directory with a ``<dataset>.csv`` file or ``<dataset>`` subdirectory for each dataset.

    Attributes:
        entries: File or directory name overrides, keyed by dataset name.
        splittable: Names of the datasets whose fields contain no line breaks.
    """

    spark: SparkSession
    folder: str
    entries: Mapping[str, str] = field(default_factory=dict)
    splittable: Collection[str] = ()

    def records(self, dataset: Dataset) -> DataFrame | None:
        if path := self._path(dataset):
            return read_csv_records(
                self.spark, path, dataset, dataset.name in self.splittable
            )
        return None

    def _path(self, dataset: Dataset) -> str | None:
        files.require_path(self.spark, self.folder, "CSV delivery")
        if entry := self.entries.get(dataset.name):
            return f"{self.folder}/{entry}"
        paths = (f"{self.folder}/{dataset.name}{suffix}" for suffix in (".csv", ""))
        return next((path for path in paths if files.exists(self.spark, path)), None)


@dataclass(frozen=True)
class TableDelivery:
    """A Parquet table of raw records from all delivered files, with fields in schema order."""

    spark: SparkSession
    path: str

    def lines(self, dataset: Dataset) -> DataFrame:
        """Return the dataset's unparsed rows, including headers."""
        raw_df = self.spark.read.schema(RECORD_TABLE_DDL).parquet(self.path)
        return raw_df.where(F.col("dataset") == dataset.name)

    def records(self, dataset: Dataset) -> DataFrame:
        records_df = (
            self.lines(dataset)
            .where("NOT is_header")
            .selectExpr("*", "record_id AS arrival")
        )
        return _parse_fields(records_df, dataset.columns, dataset)


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV files with headers that round-trip through ``read_exported_csv``."""
    df.write.options(header=True, **_CSV_OPTIONS).csv(path, mode)


def read_exported_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read the declared columns of exported CSV files by name. A malformed value fails the job.

    Raises:
        FileNotFoundError: If the path doesn't exist.
        ValueError: If the header is missing a declared column.
    """
    files.require_path(spark, path, "result CSV")
    options = {
        "header": True,
        "multiLine": True,
        "nullValue": _SENTINEL_CHAR,
        **_CSV_OPTIONS,
    }
    header = spark.read.options(**options).csv(path).columns
    declared = {column.name: column for column in StructType.fromDDL(ddl)}
    if missing_columns := [name for name in declared if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    schema = StructType(
        [declared.get(name, StructField(name, StringType())) for name in header]
    )
    reader = spark.read.schema(schema).options(
        enforceSchema=False, mode="FAILFAST", **options
    )
    return reader.csv(path).selectExpr(*declared)
