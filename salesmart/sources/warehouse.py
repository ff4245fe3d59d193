"""A warehouse of Parquet tables under a single root directory.

A table is either fully refreshed or appended to in incremental loads.

A full refresh writes a new version alongside the old one. A release record then publishes it
atomically with all other tables in that release, so readers never see a partial refresh.

A load is one Parquet partition, identified by an ID that the writer chooses. Reusing an ID
overwrites only that load, so a stream can replay a batch after a crash without duplicating rows.
Small loads can be compacted into a larger one, which replaces them through a release record.

This module never deletes superseded data, as a reader may still be using it.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.datasets import Dataset
from salesmart.operators.joins import fits_broadcast, lookup_join
from salesmart.operators.ordering import range_sorted
from salesmart.session import run_in_parallel, new_scratch_path, create_small_dataframe
from salesmart.sources import catalog, files, releases
from salesmart.sources.history import Reader
from salesmart.tables import ALL_TABLES, BRONZE, CONSTRAINED, SILVER, Table

LOAD_COLUMN = "load"
MERGED = "merged"

# IDs and payloads make up most of the data, and Spark's default codec compresses IDs poorly.
CODEC = "zstd"

# Preserving a load's sort order takes one scan per file, so cap the size of the query plan.
MAX_ORDERED_FILES = 512

StagedTables = dict[Table, str]
"""Table versions that are written but not yet published."""


def new_load_id(source: str) -> str:
    """Generate a unique load ID from the source name, a UTC timestamp and a random suffix."""
    return f"{source}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def load_recency() -> Column:
    """Return a sort key that puts compacted loads first, oldest to newest, then uncompacted ones."""
    return F.struct(
        (~F.col(LOAD_COLUMN).startswith(f"{MERGED}-")).alias("is_unmerged"), LOAD_COLUMN
    )


def _filter_latest_load_per_key(df: DataFrame, table: Table) -> DataFrame:
    """Keep the rows from each key's most recent load. ``df`` must include the load column."""
    latest_loads_df = df.groupBy(*table.sort_by).agg(
        F.max(load_recency())[LOAD_COLUMN].alias("_latest")
    )
    joined_df = lookup_join(df, latest_loads_df, *table.sort_by)
    return joined_df.where(f"_latest IS NULL OR _latest = {LOAD_COLUMN}").select(
        *table.columns
    )


def _apply_sort_layout(
    df: DataFrame, table: Table, is_sorted: bool = False
) -> DataFrame:
    """Select the table's columns and order the rows by its sort key to enable data skipping."""
    df = df.selectExpr(*table.columns)
    if is_sorted or not table.sort_by:
        return df
    if fits_broadcast(df):
        return df.coalesce(1).sortWithinPartitions(*table.sort_by)
    return range_sorted(df, table.sort_by)


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``root``.

    Attributes:
        history: Reader for external historical tables that are prepended to bronze, so that a
            large history is read in place instead of being copied.
        pins: Release records to use instead of the latest ones; see ``pinned``.
    """

    spark: SparkSession
    root: str
    history: Reader | None = None
    pins: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, compare=False)

    @classmethod
    def scratch(cls, spark: SparkSession, history: Reader | None = None) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), history)

    def pinned(self, release: str) -> Warehouse:
        """Return a copy of this warehouse pinned to the current snapshot of a release."""
        return replace(self, pins={**self.pins, release: self._record(release)})

    def _release_folder(self, release: str) -> str:
        return f"{self.root}/releases/{release}"

    def _record(self, release: str) -> Mapping[str, Any]:
        if release in self.pins:
            return self.pins[release]
        return releases.latest(self.spark, self._release_folder(release))

    def _merge_release(self, table: Table) -> str:
        """Return the release name for a table's compactions: its relative path, dot-separated."""
        return self.path(table).removeprefix(f"{self.root}/").replace("/", ".")

    def _merges(self, table: Table) -> Mapping[str, list[str]]:
        """Return the current compacted loads (``merged``) and those they replaced (``absorbed``)."""
        record = self._record(self._merge_release(table)) if table.is_mergeable else {}
        return {"merged": [], "absorbed": [], **record}

    def path(self, table: Table, load_id: str | None = None) -> str:
        table_dir = f"{self.root}/{table.name}"
        if table.release:
            table_dir = f"{table_dir}/{self._record(table.release).get(table.name, 'unpublished')}"
        return f"{table_dir}/{LOAD_COLUMN}={load_id}" if load_id else table_dir

    def exists(self, table: Table, load_id: str | None = None) -> bool:
        return files.exists(self.spark, self.path(table, load_id))

    def _stored_loads(self, table_dir: str) -> list[str]:
        prefix = f"{LOAD_COLUMN}="
        entries = files.list_directory(self.spark, table_dir)
        return [
            entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
        ]

    def loads(self, table: Table) -> list[str]:
        """Return the sorted IDs of a table's active loads."""
        compactions = self._merges(table)
        stored_ids = self._stored_loads(self.path(table))
        appended_ids = {
            load_id for load_id in stored_ids if not load_id.startswith(f"{MERGED}-")
        }
        return sorted(
            appended_ids.difference(compactions["absorbed"]).union(
                compactions["merged"]
            )
        )

    def absorbed_loads(self, table: Table) -> list[str]:
        """Return the IDs of the loads that compaction has replaced."""
        return self._merges(table)["absorbed"]

    def _scan(self, path: str, ddl: str) -> DataFrame:
        if not files.exists(self.spark, path):
            return create_small_dataframe(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def _scan_loads(self, table: Table, load_ids: Sequence[str], ddl: str) -> DataFrame:
        reader = self.spark.read.schema(ddl).option("basePath", self.path(table))
        return reader.parquet(*(self.path(table, load_id) for load_id in load_ids))

    def _scan_current(self, table: Table, ddl: str) -> DataFrame:
        if table.is_mergeable and (load_ids := self.loads(table)):
            return self._scan_loads(table, load_ids, ddl)
        return self._scan(self.path(table), ddl)

    def read(self, table: Table, load_id: str | None = None) -> DataFrame:
        """Read a table or one of its loads, returning an empty DataFrame if it doesn't exist."""
        if load_id:
            return self._scan(self.path(table, load_id), table.ddl)
        return self._scan_current(table, table.ddl).drop(LOAD_COLUMN)

    def read_built(self, table: Table) -> DataFrame:
        """Read the current version of a table that an upstream job must have published.

        Raises:
            FileNotFoundError: If no version is published, so it isn't mistaken for an empty table.
        """
        if not files.exists(self.spark, path := self.path(table)):
            raise FileNotFoundError(
                f"No table {table.name} in {self.root}, or only an unfinished one"
            )
        return self.spark.read.schema(table.ddl).parquet(path)

    def read_with_load(self, table: Table) -> DataFrame:
        """Read a table, including the load partition column."""
        return self._scan_current(table, f"{table.ddl}, {LOAD_COLUMN} string")

    def read_except(self, table: Table, load_id: str) -> DataFrame:
        """Read a table without the given load, so a retry doesn't see its own earlier output."""
        return (
            self.read_with_load(table)
            .where(F.col(LOAD_COLUMN) != load_id)
            .drop(LOAD_COLUMN)
        )

    def read_latest(self, table: Table) -> DataFrame:
        """Read the latest rows for each key from a table whose loads are upserts."""
        return self._current_rows(table, self.loads(table))

    def _current_rows(self, table: Table, load_ids: Sequence[str]) -> DataFrame:
        """Read the given loads, dropping rows superseded by a later load among them."""
        if not load_ids:
            return create_small_dataframe(self.spark, [], table.ddl)
        df = self._scan_loads(table, load_ids, f"{table.ddl}, {LOAD_COLUMN} string")
        return (
            _filter_latest_load_per_key(df, table)
            if table.revises and len(load_ids) > 1
            else df.drop(LOAD_COLUMN)
        )

    def row_count(self, table: Table) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def bronze(self, dataset: Dataset) -> DataFrame:
        ingested_df = self.read(BRONZE[dataset]).selectExpr(*dataset.columns)
        return (
            self.history(dataset).unionByName(ingested_df)
            if self.history
            else ingested_df
        )

    def sorted_bronze(self, dataset: Dataset) -> DataFrame | None:
        """Return bronze in sort key order without a shuffle, or None unless it is one compacted load.

        Files are scanned separately, as one scan would bin-pack them by size and mix key ranges.
        """
        table = BRONZE[dataset]
        load_ids = [] if self.history else self.loads(table)
        if len(load_ids) != 1 or not load_ids[0].startswith(f"{MERGED}-"):
            return None
        load_dir = self.path(table, load_ids[0])
        part_files = [
            name
            for name in files.list_directory(self.spark, load_dir)
            if name.endswith(".parquet")
        ]
        if not 0 < len(part_files) <= MAX_ORDERED_FILES:
            return None
        scans = (
            self.spark.read.schema(dataset.ddl).parquet(f"{load_dir}/{part}")
            for part in part_files
        )
        return reduce(lambda acc, df: acc.union(df), scans)

    def constrained(self, dataset: Dataset) -> DataFrame:
        return self.read(CONSTRAINED[dataset])

    def silver(self, dataset: Dataset) -> DataFrame:
        return self.read_built(SILVER[dataset])

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it doesn't exist."""
        empty_df = create_small_dataframe(self.spark, [], table.ddl)
        if not table.release:
            empty_df.write.parquet(self.path(table), mode="ignore")
        elif not self.exists(table):
            self.replace(table, empty_df)

    def draft(
        self, tables: Mapping[Table, DataFrame], presorted: Collection[Table] = ()
    ) -> StagedTables:
        """Stage a new version of each table in parallel. Readers don't see them until ``publish``.

        Args:
            presorted: Tables whose rows are already ordered by their sort key.
        """
        version = new_load_id("version")

        def write_version(table: Table) -> None:
            df = _apply_sort_layout(tables[table], table, is_sorted=table in presorted)
            writer = df.write.partitionBy(*table.partition_by)
            writer.parquet(f"{self.root}/{table.name}/{version}", compression=CODEC)

        if incremental_tables := [table.name for table in tables if not table.release]:
            raise ValueError(
                f"Tables that grow by loads can't be replaced: {incremental_tables}"
            )
        run_in_parallel(self.spark, write_version, tables)
        return dict.fromkeys(tables, version)

    def publish(self, staged: StagedTables) -> None:
        """Make staged versions current, atomically within each release."""
        for release in {table.release for table in staged}:
            versions = {
                table.name: staged[table]
                for table in staged
                if table.release == release
            }
            releases.publish(self.spark, self._release_folder(release), versions)
        self._update_catalog(staged)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        self.publish(self.draft(tables))

    def replace(self, table: Table, df: DataFrame) -> None:
        self.replace_all({table: df})

    def append(self, table: Table, df: DataFrame, load_id: str) -> None:
        """Append the rows as a load, overwriting any existing load with the same ID.

        Raises:
            ValueError: If the load has been compacted or its ID is reserved for compaction.
        """
        if load_id.startswith(f"{MERGED}-") or load_id in self.absorbed_loads(table):
            raise ValueError(
                f"The load name {load_id} of {table.name} is taken by a compaction"
            )
        missing_optional = set(table.optional).difference(df.columns)
        df = df.selectExpr(
            *(name for name in table.columns if name not in missing_optional)
        )
        if table.sparse:
            df = df.hint("rebalance")
        df.write.parquet(self.path(table, load_id), mode="overwrite", compression=CODEC)

    def stored(self, table: Table, df: DataFrame, load_id: str) -> DataFrame:
        """Append the rows and read them back, so they are computed once and have size statistics."""
        self.append(table, df, load_id)
        return self.read(table, load_id)

    def append_all(self, tables: Mapping[Table, DataFrame], load_id: str) -> None:
        run_in_parallel(
            self.spark, lambda table: self.append(table, tables[table], load_id), tables
        )

    def merge(self, table: Table, load_ids: Sequence[str]) -> None:
        """Compact the given loads into one sorted load. Other loads may be appended concurrently.

        For tables whose loads are upserts, only the latest rows for each key are kept. The inputs
        must then be the newest of the compacted loads and the oldest of the uncompacted ones.
        """
        compacted_id = new_load_id(MERGED)
        previous_record = self._merges(table)
        self._update_catalog([table], also_hidden=[compacted_id])
        df = _apply_sort_layout(self._current_rows(table, load_ids), table)
        df.write.parquet(self.path(table, compacted_id), compression=CODEC)
        record = {
            "merged": sorted(
                {*previous_record["merged"], compacted_id}.difference(load_ids)
            ),
            "absorbed": sorted({*previous_record["absorbed"], *load_ids}),
        }
        releases.publish(
            self.spark, self._release_folder(self._merge_release(table)), record
        )
        self._update_catalog([table])

    def superseded_paths(self) -> list[str]:
        """List the paths of versions, loads and release records that new readers will never open."""
        paths = []
        for release in files.list_directory(self.spark, f"{self.root}/releases"):
            paths += releases.records(self.spark, self._release_folder(release))[:-1]
            record = self._record(release)
            if "absorbed" in record:
                table_dir = "/".join([self.root, *release.split(".")])
                stored_ids = set(self._stored_loads(table_dir))
                paths += [
                    f"{table_dir}/{LOAD_COLUMN}={load_id}"
                    for load_id in record["absorbed"]
                    if load_id in stored_ids
                ]
            elif "database" not in record:
                for name, current_version in record.items():
                    versions = files.list_directory(
                        self.spark, table_dir := f"{self.root}/{name}"
                    )
                    paths += [
                        f"{table_dir}/{version}"
                        for version in versions
                        if version < current_version
                    ]
        return paths

    def list_in_catalog(self, database: str) -> None:
        """Register the declared tables in a catalog database and keep the entries in sync."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        releases.publish(
            self.spark, self._release_folder("catalog"), {"database": database}
        )
        self._update_catalog(ALL_TABLES)

    def _update_catalog(
        self, changed_tables: Iterable[Table], also_hidden: Sequence[str] = ()
    ) -> None:
        database = self._record("catalog").get("database")
        if not database or not self.spark.catalog.databaseExists(database):
            return
        changed_names = {table.name for table in changed_tables}
        for table in (table for table in ALL_TABLES if table.name in changed_names):
            path = self.path(table)
            if table.is_mergeable:
                excluded_ids = {*self._stored_loads(path), *also_hidden}.difference(
                    self.loads(table)
                )
                excluded_dirs = [
                    f"{LOAD_COLUMN}={load_id}" for load_id in sorted(excluded_ids)
                ]
                catalog.register_view(self.spark, database, table, path, excluded_dirs)
            else:
                catalog.register_external_table(
                    self.spark, database, table.name, table.ddl, path
                )
