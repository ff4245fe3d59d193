"""Consumers that update the star schema from order messages, incrementally or by full refresh."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.datasets import ORDER_CHILDREN, ORDERS
from salesmart.operators.joins import semi_join_batch, bloom_prefilter
from salesmart.operators.sets import union_all
from salesmart.plans.gold import build_fact_order_items
from salesmart.plans.refresh import PLACEHOLDER_IDS, refresh_warehouse
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.bronze import BronzeConsumer
from salesmart.tables import BRONZE, FACT_REVISIONS, Table

REFRESH_SECONDS = 60

TOUCHED_ORDERS = Table("touched_orders", ORDERS.ddl)


class FactConsumer(BronzeConsumer):
    """Appends to bronze, then updates the fact rows of only the orders affected by the batch.

    Each affected order is recomputed from all its bronze rows, so arrival order doesn't matter.
    The new rows are stored as a revision that ``read_fact`` substitutes for the old ones
    (merge-on-read): late payments can affect any part of the history, and rewriting every file
    containing an affected order would cost nearly as much as a full rebuild.

    A full refresh merges the revisions into the fact table. Run one before the first start, and
    stop this consumer during later refreshes, which would discard concurrently written revisions.
    """

    def __init__(
        self, warehouse: Warehouse, placeholder_ids: Sequence[str] = PLACEHOLDER_IDS
    ) -> None:
        super().__init__(warehouse)
        self.placeholder_ids = placeholder_ids

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        warehouse = self.warehouse
        load = self.load_name(batch_id)
        batch_rows = union_all(
            warehouse.read(BRONZE[dataset], load) for dataset in self.datasets
        )
        affected_orders = semi_join_batch(
            warehouse.bronze(ORDERS), batch_rows, "order_id"
        )
        tables = {ORDERS: warehouse.stored(TOUCHED_ORDERS, affected_orders, load)}
        for child in ORDER_CHILDREN:
            tables[child] = bloom_prefilter(
                warehouse.bronze(child), tables[ORDERS], "order_id"
            )
        revisions = build_fact_order_items(tables.__getitem__, self.placeholder_ids)
        warehouse.append(FACT_REVISIONS, revisions, load)


class RefreshingConsumer(BronzeConsumer):
    """Appends to bronze and periodically rebuilds silver and gold.

    Refreshes run between batches, so they never see a partial batch. Call ``refresh`` once more
    after the stream ends.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        placeholder_ids: Sequence[str] = PLACEHOLDER_IDS,
        refresh_seconds: float = REFRESH_SECONDS,
    ) -> None:
        super().__init__(warehouse)
        self.placeholder_ids = placeholder_ids
        self.refresh_seconds = refresh_seconds
        self._next_refresh = time.monotonic()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        if time.monotonic() >= self._next_refresh:
            self.refresh()

    def refresh(self) -> None:
        refresh_warehouse(self.warehouse, self.placeholder_ids)
        self._next_refresh = time.monotonic() + self.refresh_seconds
