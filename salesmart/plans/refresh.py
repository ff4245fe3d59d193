"""End-to-end jobs that build and refresh the warehouse's star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import money_sum
from salesmart.operators.cleaning import CSV_PLACEHOLDER, MESSAGE_PLACEHOLDER
from salesmart.operators.joins import (
    fits_broadcast,
    flag_matches,
    flag_possible_matches,
)
from salesmart.operators.sets import union_with_label
from salesmart.plans.bronze import load_bronze
from salesmart.plans.gold import build_dimensions_from_silver, read_fact, rebuild_gold
from salesmart.plans.quality import passed_rows, run_quality_gate
from salesmart.plans.silver import rebuild_silver, replace_master_data
from salesmart.session import stored
from salesmart.sources.csv_files import Delivery
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import Warehouse
from salesmart.tables import DIMENSIONS, GOLD_RELEASE, Table

PLACEHOLDER_IDS = (CSV_PLACEHOLDER, MESSAGE_PLACEHOLDER)

# Maps dimension attributes to their column names in the combined dimension report.
_ATTRIBUTE_NAMES = {
    "customer_unique_id": "customer_unique_id",
    "customer_city": "city",
    "customer_state": "state",
    "seller_city": "city",
    "seller_state": "state",
    "product_category_name_english": "category",
}


def _get_source_reader(warehouse: Warehouse, gated: bool) -> Reader:
    if not gated:
        return warehouse.bronze
    run_quality_gate(warehouse)
    return partial(passed_rows, warehouse)


def refresh_warehouse(
    warehouse: Warehouse,
    placeholder_ids: Sequence[str] = PLACEHOLDER_IDS,
    gated: bool = False,
    deduplicated: bool = False,
) -> None:
    """Rebuild silver from bronze and, if that succeeds, gold from silver.

    Each layer is published atomically, so dashboards keep reading the last complete star schema
    and an interrupted run can safely be retried.

    Args:
        placeholder_ids: Order IDs that the bronze loaders substituted for missing ones.
        gated: Run the quality gate first and build from the rows that pass it.
        deduplicated: Keep one row per primary key in the silver order tables.
    """
    rebuild_silver(warehouse, _get_source_reader(warehouse, gated), deduplicated)
    rebuild_gold(warehouse, placeholder_ids)


def refresh_dimensions(
    warehouse: Warehouse,
    placeholder_ids: Sequence[str] = PLACEHOLDER_IDS,
    gated: bool = False,
) -> DataFrame:
    """Refresh customers, sellers and products from bronze through silver to the gold dimensions.

    The fact table and its revisions are not modified, so this can run while a stream updates them.
    See ``refresh_warehouse`` for the arguments.

    Returns:
        One row per dimension member with its attributes, its fact row count (``line_count``) and
        its ``change`` type: ``added``, ``changed`` or ``same``.
    """
    before = warehouse.pinned(GOLD_RELEASE)
    replace_master_data(warehouse, _get_source_reader(warehouse, gated))
    warehouse.replace_all(build_dimensions_from_silver(warehouse, placeholder_ids))
    after = warehouse.pinned(GOLD_RELEASE)
    changes = {
        table.name.removeprefix("dim_"): _diff_dimension(before, after, table)
        for table in DIMENSIONS.values()
    }
    return union_with_label(changes, "dimension").select(
        "dimension",
        "member_id",
        *dict.fromkeys(_ATTRIBUTE_NAMES.values()),
        "change",
        "line_count",
    )


def _diff_dimension(before: Warehouse, after: Warehouse, table: Table) -> DataFrame:
    key, *attributes = table.columns
    previous_df = before.read(table).select(key, F.struct(*attributes).alias("earlier"))
    line_counts_df = read_fact(after).groupBy(key).count()
    change_type = (
        F.when(F.isnull("earlier"), "added")
        .when(F.col("earlier") == F.struct(*attributes), "same")
        .otherwise("changed")
    )
    return (
        after.read(table)
        .join(previous_df, key, "left")
        .join(line_counts_df, key, "left")
        .withColumns({"change": change_type, "line_count": F.zeroifnull("count")})
        .withColumnsRenamed({key: "member_id", **_ATTRIBUTE_NAMES})
        .drop("earlier", "count")
    )


def bootstrap_warehouse(warehouse: Warehouse, delivery: Delivery) -> None:
    """Run the initial load of bronze, silver and gold from a CSV delivery. Safe to rerun."""
    load_bronze(warehouse, delivery, load="bootstrap")
    rebuild_silver(warehouse)
    rebuild_gold(warehouse, [CSV_PLACEHOLDER], first_load=True)


def _find_orphan_lines(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Return the fact rows with a foreign key that is null or missing from its dimension.

    Only distinct keys are checked against the dimensions, and only candidate orphans are joined.
    """

    def find_unmatched_keys(key: str, table: Table) -> DataFrame:
        keys_df = (
            fact_df.select(key)
            .distinct()
            .join(warehouse.read(table).select(key), key, "left_anti")
        )
        return keys_df if fits_broadcast(fact_df) else stored(keys_df, "unknown-ids")

    unmatched = {
        dim.id_column: find_unmatched_keys(dim.id_column, DIMENSIONS[dim])
        for dim in DIMENSIONS
    }
    lines_df = fact_df
    if not fits_broadcast(fact_df):
        for key, keys_df in unmatched.items():
            lines_df = flag_possible_matches(
                lines_df, keys_df, key, flag=f"doubtful_{key}"
            )
        lines_df = lines_df.where(" OR ".join(f"doubtful_{key}" for key in unmatched))
    for key, keys_df in unmatched.items():
        lines_df = flag_matches(
            lines_df, keys_df, key, flag=f"unknown_{key}", like=fact_df
        )
    return lines_df.where(
        " OR ".join(f"unknown_{key} OR {key} IS NULL" for key in unmatched)
    )


def refresh_report(warehouse: Warehouse) -> DataFrame:
    """Summarize the fact table by purchase date, including how many rows match every dimension."""
    warehouse = warehouse.pinned(GOLD_RELEASE)
    fact_df = read_fact(warehouse)
    date_key = F.col("purchase_date_key")
    daily_df = fact_df.groupBy(date_key).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("price", "freight_value").alias("revenue"),
        F.count_if(F.col("review_score") > 0).alias("reviewed_lines"),
    )
    orphan_counts_df = (
        _find_orphan_lines(warehouse, fact_df).groupBy(date_key.alias("day")).count()
    )
    resolved_count = (F.col("line_count") - F.zeroifnull("count")).alias(
        "resolved_lines"
    )
    joined_df = daily_df.join(
        orphan_counts_df, date_key.eqNullSafe(F.col("day")), "left"
    )
    return joined_df.select(*daily_df.columns, resolved_count)
