"""Bronze data quality: column profiling, a quality gate before silver and foreign key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import (
    ALL_DATASETS,
    CUSTOMERS,
    ORDER_DATASETS,
    PRODUCTS,
    SELLERS,
    TEXT,
    TIME,
    Dataset,
    Field,
)
from salesmart.operators.cleaning import CSV_PLACEHOLDER
from salesmart.operators.constraints import (
    PASSED,
    QUARANTINED,
    REJECT_REASON,
    any_null,
    first_matching_reason,
    flag_orphans,
    orphan_flag_name,
    exceeds_max_length,
    with_validation_status,
)
from salesmart.operators.sets import union_with_label
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import Table, define_validation_table

QUALITY_REPORT = Table(
    "quality_report",
    """table_name string, row_count bigint, repeated_rows bigint, conflicting_keys bigint,
    missing_required bigint, too_long bigint""",
    release="gated",
)

GATED = {
    dataset: define_validation_table("gated", dataset, f"{REJECT_REASON} string")
    for dataset in (*ORDER_DATASETS, CUSTOMERS, SELLERS, PRODUCTS)
}

KEY_CHECKED = {
    dataset: define_validation_table(
        "key_checked", dataset, "broken_columns array<string>"
    )
    for dataset in ORDER_DATASETS
}


def _field_profile_sql(field: Field) -> str:
    name = field.name
    if field.kind == TIME:
        is_default = "false"
        value = "0"
        max_time = f"max({name})"
    elif field.kind == TEXT:
        is_default = f"{name} = '{CSV_PLACEHOLDER}'"
        value = f"length({name})"
        max_time = "NULL"
    else:
        is_default = f"{name} = 0"
        value = name
        max_time = "NULL"
    return f"""struct(
        '{name}' AS column_name,
        count(*) AS row_count,
        count_if({name} IS NULL OR {is_default}) AS default_count,
        coalesce(double(sum({value})), 0D) AS value_sum,
        CAST({max_time} AS timestamp_ntz) AS latest_time)"""


def profile_columns(
    read: Reader, datasets: Sequence[Dataset] = ALL_DATASETS
) -> DataFrame:
    """Return each column's row count, null or default count, checksum and latest timestamp.

    The checksum ``value_sum`` sums numeric values or string lengths. Each table is scanned once.
    """

    def profile(dataset: Dataset) -> DataFrame:
        column_stats = F.expr(
            f"array({', '.join(map(_field_profile_sql, dataset.fields))})"
        )
        return (
            read(dataset).agg(column_stats.alias("columns")).select(F.inline("columns"))
        )

    return union_with_label(
        {dataset.name: profile(dataset) for dataset in datasets}, "table_name"
    )


def _gate_rules(dataset: Dataset) -> dict[str, Column]:
    required = filter(None, [*dataset.not_null, dataset.event_time])
    return {
        "missing_required": any_null(required),
        "too_long": exceeds_max_length(dataset),
    }


def compute_quality_metrics(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row with counts of rows, duplicates, conflicting keys and violations per rule."""
    rules = _gate_rules(dataset)
    distinct_rows = df.groupBy(*dataset.columns).agg(F.count("*").alias("copies"))
    key_metrics = distinct_rows.groupBy(*dataset.key).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        F.expr("int(count(*) > 1) AS conflicting_keys"),
        *(
            F.sum(F.when(violated, F.col("copies"))).alias(name)
            for name, violated in rules.items()
        ),
    )
    metric_names = QUALITY_REPORT.columns[1:]
    return key_metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_names)
    )


def run_quality_gate(warehouse: Warehouse) -> DataFrame:
    """Split bronze into passed and quarantined rows, then return the stored report.

    Rows with a missing required value or text over the maximum length are quarantined. Duplicates
    and conflicting keys are only reported, since deduplication decides which version to keep.
    """
    bronze = {dataset: warehouse.bronze(dataset) for dataset in GATED}
    metrics = {
        dataset.name: compute_quality_metrics(df, dataset)
        for dataset, df in bronze.items()
    }
    outputs = {QUALITY_REPORT: union_with_label(metrics, "table_name")}
    for dataset, df in bronze.items():
        flagged = df.withColumn(
            REJECT_REASON, first_matching_reason(_gate_rules(dataset))
        )
        outputs[GATED[dataset]] = with_validation_status(
            flagged, F.col(REJECT_REASON).isNotNull()
        )
    warehouse.replace_all(outputs)
    return warehouse.read(QUALITY_REPORT)


def passed_rows(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Return the rows that passed the last quality gate, or all rows if the dataset isn't gated."""
    if dataset not in GATED:
        return warehouse.bronze(dataset)
    passed = warehouse.read(GATED[dataset]).where(F.col("verdict") == PASSED)
    return passed.selectExpr(*dataset.columns)


def split_orphans(warehouse: Warehouse) -> None:
    """Store bronze order tables split into valid and orphan rows, listing violated foreign keys."""
    outputs = {}
    for dataset, table in KEY_CHECKED.items():
        parents = {parent: warehouse.bronze(parent) for parent in dataset.parents}
        fk_violations = (
            F.when(F.col(orphan_flag_name(parent)), parent.id_column).otherwise("")
            for parent in parents
        )
        flagged = flag_orphans(warehouse.bronze(dataset), parents).withColumn(
            "broken_columns", F.array_remove(F.array(*fk_violations), "")
        )
        outputs[table] = with_validation_status(flagged, F.size("broken_columns") > 0)
    warehouse.replace_all(outputs)


def orphan_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored orphan and violated foreign key, with the missing parent id."""

    def get_violations(dataset: Dataset) -> DataFrame:
        fk_pairs = ", ".join(
            f"'{parent.id_column}', {parent.id_column}" for parent in dataset.parents
        )
        return (
            warehouse.read(KEY_CHECKED[dataset])
            .where(F.col("verdict") == QUARANTINED)
            .withColumn("column_name", F.explode("broken_columns"))
            .selectExpr(
                "order_id",
                f"string({dataset.child_key or 'NULL'}) AS child_key",
                "column_name",
                f"map({fk_pairs})[column_name] AS missing_id",
            )
        )

    return union_with_label(
        {dataset.name: get_violations(dataset) for dataset in KEY_CHECKED},
        "child_table",
    )
