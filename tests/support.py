"""Helpers for building small test inputs and comparing results."""

import inspect
import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb

from salesmart.datasets import ALL_DATASETS
from salesmart.session import create_small_dataframe
from salesmart.sources.csv_files import RECORD_TABLE_DDL, FolderDelivery, TableDelivery
from salesmart.sql_checks import get_query_sql

TABLE_NAMES = [
    *(dataset.name for dataset in ALL_DATASETS),
    "csv_records",
    "order_messages",
]

# These settings force small tables to use the same physical plans as large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_OR_COALESCE = {
    **NO_BROADCAST,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_dataset_df(spark, dataset, rows):
    """Create a DataFrame with the dataset's schema from dicts, filling missing fields with null."""
    return create_small_dataframe(
        spark,
        [tuple(row.get(name) for name in dataset.columns) for row in rows],
        dataset.ddl,
    )


def create_reader(spark, **rows_by_dataset):
    """Create a reader backed by row dicts for each dataset name. Unspecified datasets are empty."""
    return lambda dataset: create_dataset_df(
        spark, dataset, rows_by_dataset.get(dataset.name, [])
    )


def folder_delivery(spark, folder, records):
    """Write each dataset's raw records to one CSV file with a header and return a FolderDelivery."""
    folder.mkdir(exist_ok=True)
    for dataset, raw_records in records.items():
        content = "\n".join([",".join(dataset.columns), *raw_records, ""])
        (folder / f"{dataset.name}.csv").write_bytes(content.encode())
    return FolderDelivery(spark, str(folder))


def table_delivery(spark, folder, records):
    """Write each dataset's raw records to a record table in reverse order and return a TableDelivery."""
    rows = [
        (index, dataset.name, f"{dataset.name}.csv", index == 0, text)
        for dataset, raw_records in records.items()
        for index, text in enumerate([",".join(dataset.columns), *raw_records])
    ]
    path = str(folder / "csv_records.parquet")
    create_small_dataframe(spark, reversed(rows), RECORD_TABLE_DDL).write.parquet(path)
    return TableDelivery(spark, path)


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a tolerance."""
    sides = (
        side.collect() if hasattr(side, "collect") else side
        for side in (actual, expected)
    )
    actual, expected = (sorted(map(tuple, side), key=_sort_key) for side in sides)
    assert len(actual) == len(expected), (
        len(actual),
        len(expected),
        actual[:20],
        expected[:20],
    )
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(map(_same_value, left, right)), (
            left,
            right,
        )


def discover_queries(*modules):
    """Return the public `(spark, data_dir) -> DataFrame` functions defined in the given modules."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and function.__annotations__["return"] == "DataFrame"
    ]


def run_sql(sql, data_dir):
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            if re.search(rf"\b{path.stem}\b", sql):
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(spark, query, data_dir):
    columns, expected = run_sql(get_query_sql(query), data_dir)
    result_df = query(spark, data_dir)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def measure_shuffle_bytes(df):
    """Execute a DataFrame and return the uncompressed bytes shuffled by its own physical plan."""

    def sum_shuffle_bytes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())
