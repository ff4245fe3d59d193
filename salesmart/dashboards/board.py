"""All nine sales dashboards as one long-format table that a front end can fetch in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salesmart.dashboards import reports
from salesmart.dashboards.star import Star
from salesmart.operators.sets import union_with_label

_MONTH = "date_format(month_date, 'yyyy-MM')"

# Maps each dashboard's report function to the SQL expression for its row label.
DASHBOARDS = {
    reports.sales_kpis: "'all'",
    reports.service_quality: "'all'",
    reports.monthly_trend: "format_string('%04d-%02d', year, month)",
    reports.mom_growth: _MONTH,
    reports.yoy_comparison: _MONTH,
    reports.revenue_by_state: "customer_state",
    reports.top_categories: "category",
    reports.payment_mix: "payment_type",
    reports.weekday_profile: "day_name",
}


def _unpivot_report(report_df: DataFrame, label_expr: str) -> DataFrame:
    measures = [
        F.col(field.name).cast("double")
        for field in report_df.drop("year", "month").schema
        if isinstance(field.dataType, NumericType)
    ]
    labelled_df = report_df.select(F.expr(label_expr).alias("row_label"), *measures)
    return labelled_df.unpivot("row_label", None, "measure", "measure_value")


def all_figures(star: Star) -> DataFrame:
    """Return one row per ``dashboard``, ``row_label`` and numeric ``measure``, including nulls."""
    report_dfs = {
        report.__name__: _unpivot_report(report(star), label_expr)
        for report, label_expr in DASHBOARDS.items()
    }
    return union_with_label(report_dfs, "dashboard")
