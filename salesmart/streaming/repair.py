"""Replay dead letters after their missing parent records have been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.datasets import ORDER_CHILDREN, ORDERS, Dataset
from salesmart.operators.constraints import (
    first_matching_reason,
    flag_orphans,
    orphan_flag_name,
)
from salesmart.operators.joins import lookup_join, bloom_prefilter
from salesmart.operators.keys import filter_new_rows
from salesmart.operators.sets import union_all
from salesmart.session import checkpoint_dataframe, run_in_parallel
from salesmart.sources.history import Reader
from salesmart.sources.warehouse import Warehouse, new_load_id
from salesmart.streaming.constrained import (
    DEAD,
    DUPLICATE,
    STORED,
    read_dead_letter_messages,
    parent_name,
)
from salesmart.streaming.decoding import check_messages, parse_messages
from salesmart.tables import CONSTRAINED


def replay_dead_letters(
    warehouse: Warehouse, master_data: Reader | None = None
) -> DataFrame:
    """Insert dead letters whose parents now exist and return every dead letter's outcome.

    Orders are replayed first, so one run recovers both an order and its children. The outcome is
    ``stored`` if the message is in its table, ``duplicate`` if another row has the same key, and
    otherwise ``dead`` with a ``missing_parent``. The dead-letter table is kept as an audit trail,
    and reruns are idempotent. Stop the constrained consumer during the replay.

    Args:
        master_data: Reader for customers, products and sellers. Defaults to the constrained store.
    """
    read_master = master_data or warehouse.constrained
    load = new_load_id("replay")

    def replay_dataset(dataset: Dataset) -> DataFrame:
        parents = {
            parent: (
                warehouse.constrained(parent)
                if parent is ORDERS
                else read_master(parent)
            )
            for parent in dataset.parents
        }
        dead_letters = checkpoint_dataframe(
            _with_missing_parent(read_dead_letter_messages(warehouse), dataset, parents)
        )
        _insert_valid_rows(warehouse, dataset, dead_letters, load)
        return _get_replay_status(dead_letters, dataset, warehouse.constrained(dataset))

    order_outcomes = replay_dataset(ORDERS)
    return union_all(
        [
            order_outcomes,
            *run_in_parallel(warehouse.spark, replay_dataset, ORDER_CHILDREN),
        ]
    )


def _with_missing_parent(
    messages: DataFrame, dataset: Dataset, parents: dict[Dataset, DataFrame]
) -> DataFrame:
    columns = ["topic", *CONSTRAINED[dataset].columns]
    typed = check_messages(parse_messages(messages, [dataset]), dataset)
    dead_letters = checkpoint_dataframe(typed.selectExpr(*columns))
    parent_keys = {
        parent: bloom_prefilter(
            parent_df.select(*parent.key), dead_letters, *parent.key
        )
        for parent, parent_df in parents.items()
    }
    missing_parent = first_matching_reason(
        {parent_name(parent): F.col(orphan_flag_name(parent)) for parent in parents}
    )
    return flag_orphans(dead_letters, parent_keys).select(
        *columns, missing_parent.alias("missing_parent")
    )


def _insert_valid_rows(
    warehouse: Warehouse, dataset: Dataset, dead_letters: DataFrame, load: str
) -> None:
    table = CONSTRAINED[dataset]
    valid_rows = dead_letters.where("missing_parent IS NULL").selectExpr(*table.columns)
    existing_keys = bloom_prefilter(
        warehouse.read(table).select(*dataset.key), valid_rows, *dataset.key
    )
    arrival_order = ["logged_at", "message_id"]
    warehouse.append(
        table,
        filter_new_rows(valid_rows, existing_keys, dataset.key, arrival_order),
        load,
    )


def _get_replay_status(
    dead_letters: DataFrame, dataset: Dataset, stored_rows: DataFrame
) -> DataFrame:
    existing_keys = (
        bloom_prefilter(
            stored_rows.select(*dataset.key, "message_id"), dead_letters, *dataset.key
        )
        .groupBy(*dataset.key)
        .agg(F.max("message_id").alias("holder_id"), F.lit(True).alias("is_taken"))
    )
    return lookup_join(dead_letters, existing_keys, *dataset.key).selectExpr(
        "message_id",
        "topic",
        "order_id",
        f"""CASE WHEN holder_id = message_id THEN '{STORED}' WHEN is_taken THEN '{DUPLICATE}'
            ELSE '{DEAD}' END AS outcome""",
        "if(is_taken, NULL, missing_parent) AS missing_parent",
    )
