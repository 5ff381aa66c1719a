"""Totals with amounts of any size: a misread number may be huge, and ordinary sums must stay exact."""

from __future__ import annotations

import pytest

from ledgerline.operators import ranking, reports, summaries, timeseries
from ledgerline.sources.feed import load_feed

SALES = "product_id string, category string, sales_amount double, quantity int, date string"


@pytest.fixture(scope="module")
def sales(spark):
    # made up: one amount beyond 64 bits, one beyond 38 digits, its opposite, and two of ordinary size
    rows = [("a", "x", 1e20), ("b", "y", 1e40), ("b", "y", -1e40), ("b", "y", 0.1), ("c", "y", 0.2), ("d", "z", None), ("e", "z", float("nan"))]
    return spark.createDataFrame([(p, c, v, 1, "2024-01-01") for p, c, v in rows], SALES)


def test_summaries_with_huge_amounts(sales):
    found = {r.category: r for r in summaries.category_performance(sales).collect()}
    assert found["x"].total_sales == found["x"].avg_sales_amount == 1e20
    assert found["y"].total_sales == pytest.approx(0.3, abs=1e-12) and found["z"].total_sales is None
    assert summaries.category_share(sales).first()["share_pct"] == 100.0
    refunds = {r.category: r for r in summaries.refund_summary(sales).collect()}
    assert refunds["y"].refund_amount == -1e40 and refunds["y"].net_sales == pytest.approx(0.3)


def test_reports_and_series_with_huge_amounts(sales):
    report = reports.insights_report(sales).first()
    assert (report.total_sales, report.top_category, report.peak_sales_amount) == (1e20, "x", 1e20)
    assert timeseries.cumulative_daily_sales(sales).first()["cumulative_sales"] == 1e20
    assert [r.product_id for r in ranking.revenue_pareto(sales).collect()] == ["a"]


def test_csv_line_with_a_huge_amount(spark):
    lines = [("f", 1, "header"), ("f", 2, "a,x,1e20,1,2024-01-01"), ("f", 3, "b,x,2.5,1,2024-01-01")]
    loaded = load_feed(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert reports.sales_totals(loaded).first()["total_sales"] == 1e20


def test_ordinary_sums_are_exact(spark):
    tenths = spark.createDataFrame([("a", "x", 0.1, 1, None)] * 30 + [("a", "x", 1e11, 1, None), ("a", "x", -1e11, 1, None)], SALES)
    for parts in (1, 7):
        assert summaries.category_summary(tenths.repartition(parts)).first()["total_sales"] == 3.0
