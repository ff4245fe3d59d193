"""Check every report against hand-calculated results for a small dataset.

order  purchased                customer, state   items (price + freight)   payments       score
a      Tue 2023-01-10           c1, AA (and BB)   toys 10+2, books 20+0     card 30+2      4 (4, 5)
b      Sat 2023-02-11           c2, BB            toys 0+0                  none           none
c      Fri 2023-03-31 and, as a c2, BB            garden 9+1                voucher 10     2
       duplicate, Wed 2024-01-10
d      Sun 2024-02-11           unknown           unknown product 7+1       card 80        none
e      Sun 2024-02-11           c1, AA            no items                  card 8         none
"""

import math
from datetime import date, datetime

import pytest

from salesmart.dashboards import board, reconciliation, reports
from salesmart.dashboards.star import LiveStar, StoredStar
from salesmart.dashboards.summaries import SummarizedStar, store_summaries
from salesmart.datasets import ORDERS
from salesmart.plans import gold, sales
from salesmart.plans.refresh import refresh_warehouse
from salesmart.sources.warehouse import Warehouse
from tests.support import NO_BROADCAST, assert_rows_equal, create_reader, settings

JAN23, FEB23, MAR23 = (date(2023, month, 1) for month in (1, 2, 3))
JAN24, FEB24 = (date(2024, month, 1) for month in (1, 2))


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def order(order_id, customer_id, status, purchased, delivered=None, estimated=None):
    times = (
        ts and datetime.fromisoformat(ts)
        for ts in (purchased, None, None, delivered, estimated)
    )
    return dict(
        zip(ORDERS.columns, (order_id, customer_id, status, *times), strict=True)
    )


@pytest.fixture(scope="module")
def shop(spark):
    return create_reader(
        spark,
        shop_orders=[
            order(
                "a", "c1", "delivered", "2023-01-10", "2023-01-20 23:00", "2023-01-20"
            ),
            order("b", "c2", "canceled", "2023-02-11"),
            order("c", "c2", "shipped", "2023-03-31"),
            order("c", "c2", "delivered", "2024-01-10", "2024-01-21", "2024-01-20"),
            order("d", "nobody", "delivered", "2024-02-11"),
            order("e", "c1", "delivered", "2024-02-11"),
        ],
        order_items=rows_to_dicts(
            "order_id order_item_id product_id seller_id price freight_value",
            ("a", 1, "toy", "s1", 10.0, 2.0),
            ("a", 2, "book", "s2", 20.0, None),
            ("b", 1, "toy", "s1", 0.0, 0.0),
            ("c", 1, "hose", "s3", 9.0, 1.0),
            ("d", 1, "what", "stranger", 7.0, 1.0),
            ("never ordered", 1, "toy", "s1", 500.0, 0.0),
        ),
        order_payments=rows_to_dicts(
            "order_id payment_sequential payment_type payment_installments payment_value",
            ("a", 2, "voucher", 1, 2.0),
            ("a", 1, "card", 3, 30.0),
            ("c", 1, "voucher", 1, 10.0),
            ("d", 1, "card", 2, 80.0),
            ("e", 1, "card", 1, 8.0),
        ),
        order_reviews=rows_to_dicts(
            "order_id review_score", ("a", 4), ("a", 5), ("c", 2)
        ),
        customers=rows_to_dicts(
            "customer_id customer_unique_id customer_city customer_state",
            ("c1", "p0", "anytown", "BB"),
            ("c1", "p1", "zedville", "AA"),
            ("c2", "p2", "midtown", "BB"),
        ),
        sellers=rows_to_dicts(
            "seller_id seller_city seller_state",
            *((f"s{n}", "mill", "SS") for n in (1, 2, 3)),
        ),
        products=rows_to_dicts(
            "product_id product_category_name",
            ("toy", "zoo"),
            ("toy", "brinquedos"),
            ("book", "livros"),
            ("hose", "garden"),
        ),
        category_translation=rows_to_dicts(
            "product_category_name product_category_name_english",
            ("brinquedos", "toys"),
            ("livros", "books"),
            ("zoo", "animals"),
        ),
    )


@pytest.fixture(scope="module")
def built(spark, shop):
    warehouse = Warehouse.scratch(spark, shop)
    refresh_warehouse(warehouse)
    store_summaries(warehouse)
    return Warehouse(spark, warehouse.root)


@pytest.fixture(params=["live", "stored", "summarized"])
def star(request, spark, shop, built):
    with settings(spark, NO_BROADCAST if request.param == "stored" else {}):
        stars = {
            "live": LiveStar(shop),
            "stored": StoredStar(built),
            "summarized": SummarizedStar(built),
        }
        yield stars[request.param]


EXPECTED = {
    reports.sales_kpis: [(60.0, 4, 15.0, 3.0)],
    reports.service_quality: [(4, 0.75, 2, 0.5, 3.0)],
    reports.mom_growth: [
        (JAN23, 32.0, None, None),
        (FEB23, 0.0, 32.0, -1.0),
        (MAR23, 10.0, 0.0, None),
        (JAN24, 10.0, None, None),
        (FEB24, 8.0, 10.0, -0.2),
    ],
    reports.yoy_comparison: [
        (JAN23, 32.0, 1, None, None, None),
        (FEB23, 0.0, 1, None, None, None),
        (MAR23, 10.0, 1, None, None, None),
        (JAN24, 10.0, 1, 32.0, 1, -22 / 32),
        (FEB24, 8.0, 1, 0.0, 1, None),
    ],
    reports.revenue_by_state: [
        ("AA", 32.0, 1, 32 / 60),
        ("BB", 20.0, 2, 20 / 60),
        ("Unknown", 8.0, 1, 8 / 60),
    ],
    reports.top_categories: [
        (1, "books", 20.0, 1),
        (2, "garden", 20.0, 2),
        (3, "toys", 12.0, 2),
        (4, "Unknown", 8.0, 1),
    ],
    reports.payment_mix: [
        ("card", 2, 112.0, 0.5, 112 / 122),
        ("voucher", 1, 10.0, 0.25, 10 / 122),
        ("unknown", 1, 0.0, 0.25, 0.0),
    ],
    reports.seller_scorecard: [
        ("s2", "SS", 1, 1, 20.0, 4.0, 1),
        ("s3", "SS", 2, 1, 20.0, 2.0, 2),
        ("s1", "SS", 2, 2, 12.0, 4.0, 3),
        ("stranger", "Unknown", 1, 1, 8.0, None, 1),
    ],
    reports.star_lookup: [
        ("a", 1, "c1", "s1", "toy", 10.0, "p1", "zedville", "AA", "mill", "SS", "toys"),
        (
            "a",
            2,
            "c1",
            "s2",
            "book",
            20.0,
            "p1",
            "zedville",
            "AA",
            "mill",
            "SS",
            "books",
        ),
        ("b", 1, "c2", "s1", "toy", 0.0, "p2", "midtown", "BB", "mill", "SS", "toys"),
        *[
            (
                "c",
                1,
                "c2",
                "s3",
                "hose",
                9.0,
                "p2",
                "midtown",
                "BB",
                "mill",
                "SS",
                "garden",
            )
        ]
        * 2,
        ("d", 1, "nobody", "stranger", "what", 7.0, *[None] * 6),
    ],
    reconciliation.reconcile_revenue_measures: [
        (JAN23, 1, 30.0, 32.0, 32.0, 64.0, 0),
        (FEB23, 1, 0.0, 0.0, 0.0, 0.0, 0),
        (MAR23, 1, 9.0, 10.0, 10.0, 10.0, 0),
        (JAN24, 1, 9.0, 10.0, 10.0, 10.0, 0),
        (FEB24, 1, 7.0, 8.0, 80.0, 80.0, 1),
    ],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(star, report):
    assert_rows_equal(report(star), EXPECTED[report])


def test_sales_summary_counts_distinct_orders_across_months_and_categories(shop):
    cells = {
        row[:3]: row[3:] for row in reports.sales_summary(LiveStar(shop)).collect()
    }
    assert cells[None, None, None] == (6, 60.0, 4)
    assert cells[None, "BB", None] == (3, 20.0, 2)
    assert cells[None, None, "garden"] == (2, 20.0, 1)
    assert cells[JAN23, "AA", None] == (2, 32.0, 1)
    assert cells[JAN23, None, "books"] == (1, 20.0, 1)
    assert len(cells) == 1 + 5 + 3 + 4 + 5 + 6 + 5 + 6


def test_missing_dates_map_to_date_key_zero(shop):
    days = reports.date_lookup(LiveStar(shop)).where("date_role = 'delivered_customer'")
    assert_rows_equal(
        days["date_key", "line_count", "revenue", "full_date", "is_weekend"],
        [
            (20230120, 2, 32.0, date(2023, 1, 20), 0),
            (20240121, 1, 10.0, date(2024, 1, 21), 1),
            (0, 3, 18.0, None, None),
        ],
    )


def test_dashboard_keeps_null_metrics_and_reads_only_gold(built):
    metrics = board.all_figures(SummarizedStar(built))
    assert not any(
        "/silver_" in path or "/bronze_" in path for path in metrics.inputFiles()
    )
    cells = {row[:3]: row[3] for row in metrics.collect()}
    assert cells["mom_growth", "2023-03", "growth"] is None
    assert cells["monthly_trend", "2024-02", "avg_order_value"] == 8
    assert cells["weekday_profile", "Sunday", "day_of_week"] == 7
    assert len(cells) == 4 + 5 + 5 * (3 + 3 + 5) + 3 * 3 + 4 * 3 + 3 * 4 + 5 * 6


def test_weekday_profile_counts_order_on_each_purchase_weekday(star):
    assert_rows_equal(
        reports.weekday_profile(star),
        [
            (2, "Tuesday", 0, 1, 32.0, 0.2, 0.6),
            (3, "Wednesday", 0, 1, 10.0, 0.2, 0.6),
            (5, "Friday", 0, 1, 10.0, 0.2, 0.6),
            (6, "Saturday", 1, 1, 0.0, 0.2, 0.4),
            (7, "Sunday", 1, 1, 8.0, 0.2, 0.4),
        ],
    )


def test_order_summary_includes_orders_without_items(shop):
    assert_rows_equal(
        gold.build_order_summary(shop),
        [
            ("a", 2, 32.0, 3, 2, 4.5, 4),
            ("b", 0, 0.0, 1, 0, None, 0),
            ("c", 1, 10.0, 1, 1, 2.0, 2),
            ("d", 1, 80.0, 2, 0, None, 0),
            ("e", 1, 8.0, 1, 0, None, 0),
        ],
    )


def test_daily_revenue_stddev_requires_two_days(shop):
    days = sales.daily_revenue(
        sales.delivered_sales(shop, "customer_state"), "customer_state"
    )
    assert_rows_equal(
        [
            row[:2] + row[4:6]
            for row in sales.revenue_stats(days, "customer_state").collect()
        ],
        [
            ("AA", 2, 20.0, 12 * math.sqrt(2)),
            ("BB", 1, 10.0, None),
            ("Unknown", 1, 80.0, None),
        ],
    )
