from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from salesmart.dashboards import estimates, queries, reconciliation, reports
from salesmart.dashboards.star import LiveStar, StoredStar
from salesmart.dashboards.summaries import SummarizedStar, store_summaries
from salesmart.datasets import ITEMS, ORDERS, PURCHASE_TIME
from salesmart.plans.refresh import refresh_warehouse
from salesmart.plans.sales import delivered_sales
from salesmart.sources.history import create_history_reader
from salesmart.sources.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    create_dataset_df,
    create_reader,
    run_sql,
    settings,
)

REPORTS = [
    reports.sales_kpis,
    reports.monthly_trend,
    reports.mom_growth,
    reports.yoy_comparison,
    reports.revenue_by_state,
    reports.revenue_by_month_and_state,
    reports.top_categories,
    reports.payment_mix,
    reports.service_quality,
    reports.weekday_profile,
    reports.seller_scorecard,
    reports.sales_summary,
    reports.star_lookup,
    reports.date_lookup,
    reconciliation.reconcile_revenue_measures,
]


@pytest.fixture(scope="module")
def built(spark, data_dir):
    warehouse = Warehouse.scratch(spark, create_history_reader(spark, data_dir))
    refresh_warehouse(warehouse)
    return warehouse


@pytest.mark.parametrize("report", REPORTS)
def test_reports_from_stored_gold_match_raw_tables(built, report):
    assert_rows_equal(report(StoredStar(built)), report(LiveStar(built.history)))


@pytest.fixture(scope="module")
def summarized(spark, odd_dir):
    warehouse = Warehouse.scratch(spark, create_history_reader(spark, odd_dir))
    refresh_warehouse(warehouse)
    store_summaries(warehouse)
    return warehouse


@pytest.mark.parametrize("report", REPORTS)
def test_reports_from_summaries_match_raw_tables_on_edge_cases(summarized, report):
    assert_rows_equal(
        report(SummarizedStar(summarized)), report(LiveStar(summarized.history))
    )


@pytest.mark.parametrize(
    ("report", "table"),
    [(reports.mom_growth, "sales_summary"), (reports.revenue_by_state, "order_totals")],
)
def test_summarized_report_reads_one_table(summarized, report, table):
    paths = report(SummarizedStar(summarized)).inputFiles()
    assert paths and all(f"/{table}/" in path for path in paths)


@pytest.mark.parametrize(
    ("since", "until"),
    [
        (date(2024, 7, 1), date(2024, 7, 1)),
        (None, date(2022, 3, 15)),
        (date(2024, 2, 29), None),
    ],
)
def test_date_range_is_inclusive_and_excludes_undated_orders(built, since, until):
    def read_date_range(dataset):
        date_filter = f"date({PURCHASE_TIME}) BETWEEN '{since or date.min}' AND '{until or date.max}'"
        return built.history(dataset).where(
            date_filter if dataset is ORDERS else "true"
        )

    expected = reports.top_categories(LiveStar(read_date_range)).collect()
    assert expected
    assert_rows_equal(reports.top_categories(StoredStar(built, since, until)), expected)


def test_date_filter_is_pushed_down_and_order_id_is_pruned(built, capsys):
    reports.top_categories(StoredStar(built, since=date(2024, 1, 2))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(purchase_date_key,20240102)" in plan
    assert "order_id" not in plan


def test_reconciliation_detects_stale_fact_table(spark, warehouse):
    def create_shop_reader(item_count):
        order = {"order_id": "a"}
        return create_reader(
            spark, shop_orders=[order], order_items=[order] * item_count
        )

    refresh_warehouse(
        Warehouse(spark, warehouse.root, create_shop_reader(item_count=1))
    )
    for item_count, expected_failures in ((1, []), (2, [("row_count", 2, 1, False)])):
        checks = reconciliation.reconcile_gold(
            StoredStar(warehouse), create_shop_reader(item_count)
        )
        assert_rows_equal(checks.where("NOT passed"), expected_failures)


def test_reports_avoid_join_explosion_on_duplicate_orders(spark):
    duplicate_count = 300_000

    def read_with_duplicates(dataset):
        df = create_dataset_df(spark, dataset, [{"order_id": "hot", "price": 0.01}])
        return df.selectExpr(
            "*", f"explode(sequence(1, {duplicate_count})) AS copy"
        ).drop("copy")

    with settings(spark, NO_BROADCAST):
        (top_category,) = reports.top_categories(
            LiveStar(read_with_duplicates)
        ).collect()
    assert (top_category.line_count, top_category.revenue) == (
        duplicate_count**2,
        duplicate_count**2 / 100,
    )


def test_approx_buyer_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    _, exact = run_sql(
        f"""SELECT CAST(date_trunc('month', {PURCHASE_TIME}) AS DATE) AS month_date, state,
            count(*), count(DISTINCT person)
        FROM shop_orders JOIN (
            SELECT customer_id, min(customer_unique_id) AS person,
                coalesce(min(customer_state), 'Unknown') AS state
            FROM customers GROUP BY customer_id) USING (customer_id)
        WHERE {PURCHASE_TIME} IS NOT NULL AND person IS NOT NULL
        GROUP BY CUBE (month_date, state)""",
        data_dir,
    )
    estimated = {
        row[:2]: row[2:] for row in queries.approx_buyers(spark, data_dir).collect()
    }
    assert estimated == {
        (month, state): (row_count, pytest.approx(buyer_count, rel=0.05, abs=2))
        for month, state, row_count, buyer_count in exact
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_root):
    sales = delivered_sales(create_history_reader(spark, str(data_root / "sf0.1")))
    values_by_month = defaultdict(list)
    for purchase_time, value in (
        sales.select(PURCHASE_TIME, "payment_value").dropna().collect()
    ):
        values_by_month[purchase_time.date().replace(day=1)].append(value)
    actual = estimates.approx_order_value_quantiles(sales).collect()
    assert {row[:2] for row in actual} == {
        (month, len(values)) for month, values in values_by_month.items()
    }
    for row in actual:
        values, tolerance = (
            sorted(values_by_month[row.month_date]),
            0.005 * row.sale_count + 1,
        )
        for name, probability in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * row.sale_count
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("dimension", ["seller", "product"])
def test_approx_top_sellers_finds_heavy_hitters(spark, data_dir, dimension):
    ids = (
        create_history_reader(spark, data_dir)(ITEMS).select(f"{dimension}_id").dropna()
    )
    counts = Counter(member_id for (member_id,) in ids.collect())
    total = counts.total()
    rows = (
        queries.approx_top_sellers(spark, data_dir)
        .where(f"dimension = '{dimension}'")
        .collect()
    )
    assert {row.member_id for row in rows} >= {
        m for m, n in counts.items() if n >= 0.005 * total
    }
    for row in rows:
        assert counts[row.member_id] >= 0.004 * total
        assert row.total_rows == total
        assert row.estimated_rows == pytest.approx(
            counts[row.member_id], abs=0.001 * total
        )
