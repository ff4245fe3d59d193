"""Spark catalog registration for warehouse tables. Dropping an entry does not delete its data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from salesmart.functions.names import quoted
from salesmart.sources import files
from salesmart.tables import Table


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external_table(
    spark: SparkSession, database: str, name: str, ddl: str, path: str
) -> None:
    """Create an external table over all files under ``path``, or update its location."""
    qualified_name = f"{quoted(database)}.{name}"
    location = _quote_sql_literal(files.qualify_path(spark, path))
    if spark.catalog.tableExists(qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
    else:
        spark.sql(f"""CREATE TABLE {qualified_name} ({ddl}) USING parquet
            OPTIONS (recursiveFileLookup true) LOCATION {location}""")


def register_view(
    spark: SparkSession,
    database: str,
    table: Table,
    path: str,
    excluded_dirs: Sequence[str],
) -> None:
    """Create or replace a view of the files under ``path``, excluding the given subdirectories."""
    register_external_table(spark, database, f"{table.name}_files", table.ddl, path)
    qualified_name = f"{quoted(database)}.{table.name}"
    excluded_sql = ", ".join(map(_quote_sql_literal, ["", *excluded_dirs]))
    spark.sql(
        f"""CREATE OR REPLACE VIEW {qualified_name} AS SELECT * FROM {qualified_name}_files
        WHERE split_part(_metadata.file_path, '/', -2) NOT IN ({excluded_sql})"""
    )
