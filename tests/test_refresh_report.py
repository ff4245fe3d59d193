from salesmart.plans import gold, refresh
from salesmart.session import create_small_dataframe
from salesmart.tables import DIMENSIONS, FACT
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    settings,
    measure_shuffle_bytes,
)

KEYS = ("customer_id", "seller_id", "product_id")


def test_only_line_items_with_unmatched_keys_are_shuffled(spark, warehouse):
    def create_df(table, rows):
        return create_small_dataframe(
            spark, (map(row.get, table.columns) for row in rows), table.ddl
        )

    matched = dict.fromkeys(KEYS, "known") | {
        "order_id": "o",
        "purchase_date_key": 1,
        "price": 1.0,
    }
    unmatched = [matched | {key: value} for key in KEYS for value in ("other", None)]
    line_items = (
        [matched] * 5000
        + unmatched * 2
        + [{"order_id": "bare", "purchase_date_key": 0}]
    )
    dimensions = {
        table: create_df(table, [matched, matched, {}]) for table in DIMENSIONS.values()
    }
    gold.store_fact(warehouse, create_df(FACT, line_items), dimensions)
    expected = [(0, 1, 1, 0.0, 0, 0), (1, 5012, 1, 5012.0, 0, 5000)]
    with settings(spark, NO_BROADCAST):
        report = refresh.refresh_report(warehouse)
        assert measure_shuffle_bytes(report) < 8 * len(line_items)
        assert_rows_equal(report, expected)
    assert_rows_equal(refresh.refresh_report(warehouse), expected)
