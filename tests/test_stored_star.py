from salesmart.dashboards.reports import CATEGORY
from salesmart.dashboards.star import Star, StoredStar
from salesmart.datasets import PRODUCTS
from salesmart.plans import gold
from salesmart.session import create_small_dataframe
from salesmart.tables import DIMENSIONS, FACT
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    settings,
    measure_shuffle_bytes,
)


def test_orders_by_category_shuffles_no_more_than_base_implementation(spark, warehouse):
    line_items = [
        {"order_id": str(n // 4), "product_id": str(n), "price": 1.0}
        for n in range(400)
    ]
    fact = create_small_dataframe(
        spark, (map(item.get, FACT.columns) for item in line_items), FACT.ddl
    )
    table = DIMENSIONS[PRODUCTS]
    products = create_small_dataframe(
        spark, [(str(n), "toys") for n in range(400) if n % 4], table.ddl
    )
    gold.store_fact(warehouse, fact, {table: products})
    star = StoredStar(warehouse)
    totals = [("toys", 3, 3.0, 3.0), ("Unknown", 1, 1.0, 1.0)]
    with settings(spark, NO_BROADCAST):
        orders = star.orders(CATEGORY)
        assert measure_shuffle_bytes(orders) <= measure_shuffle_bytes(
            Star.orders(star, CATEGORY)
        )
        assert_rows_equal(
            orders, [(str(n), *total) for n in range(100) for total in totals]
        )
