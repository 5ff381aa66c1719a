"""Every job with a SQL statement of its result is compared with DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from ledgerline.plans import feed_jobs, result_sql as R, sales_jobs as S
from tests.compare import assert_same, duck

# name: (job, SQL, whether the row order is part of the result)
CASES = {
    "category_summary": (S.category_summary, R.CATEGORY_SUMMARY_SQL, True),
    "category_performance": (S.category_performance, R.CATEGORY_PERFORMANCE_SQL, True),
    "daily_trends": (S.daily_trends, R.DAILY_TRENDS_SQL, True),
    "typed_dates": (S.typed_dates, R.TYPED_DATES_SQL, True),
    "category_trends": (S.category_trends, R.CATEGORY_TRENDS_SQL, True),
    "category_series": (S.category_series, R.CATEGORY_SERIES_SQL, True),
    "product_performance": (S.product_performance, R.PRODUCT_PERFORMANCE_SQL, False),
    "product_daily_trends": (S.product_daily_trends, R.PRODUCT_DAILY_TRENDS_SQL, False),
    "monthly_category_sales": (S.monthly_category_sales, R.MONTHLY_CATEGORY_SALES_SQL, False),
    "record_count": (S.record_count, R.RECORD_COUNT_SQL, False),
    "sales_totals": (S.sales_totals, R.SALES_TOTALS_SQL, False),
    "date_range": (S.date_range, R.DATE_RANGE_SQL, False),
    "distinct_categories": (S.distinct_categories, R.DISTINCT_CATEGORIES_SQL, True),
    "category_share": (S.category_share, R.CATEGORY_SHARE_SQL, True),
    "normalize_dates": (S.normalize_dates, R.NORMALIZE_DATES_SQL, False),
    "high_value_filter": (S.high_value_filter, R.HIGH_VALUE_FILTER_SQL, False),
    "high_value_sales": (S.high_value_sales, R.HIGH_VALUE_SALES_SQL, True),
    "top_products": (S.top_products, R.TOP_PRODUCTS_SQL, True),
    "top_products_by_category": (S.top_products_by_category, R.TOP_PRODUCTS_BY_CATEGORY_SQL, False),
    "top_category": (S.top_category, R.TOP_CATEGORY_SQL, False),
    "top_product": (S.top_product, R.TOP_PRODUCT_SQL, False),
    "peak_sales_day": (S.peak_sales_day, R.PEAK_SALES_DAY_SQL, False),
    "insights_report": (S.insights_report, R.INSIGHTS_REPORT_SQL, False),
    "formatted_summary": (S.formatted_summary, R.FORMATTED_SUMMARY_SQL, False),
    "formatted_shares": (S.formatted_shares, R.FORMATTED_SHARES_SQL, True),
    "amount_box_stats": (S.amount_box_stats, R.AMOUNT_BOX_STATS_SQL, False),
    "amount_outliers": (S.amount_outliers, R.AMOUNT_OUTLIERS_SQL, False),
    "quantity_histogram": (S.quantity_histogram, R.QUANTITY_HISTOGRAM_SQL, True),
    "amount_histogram": (S.amount_histogram, R.AMOUNT_HISTOGRAM_SQL, True),
    "quantity_vs_amount": (S.quantity_vs_amount, R.QUANTITY_VS_AMOUNT_SQL, False),
    "performance_dashboard": (S.performance_dashboard, R.PERFORMANCE_DASHBOARD_SQL, False),
    "duplicate_records": (S.duplicate_records, R.DUPLICATE_RECORDS_SQL, False),
    "column_null_profile": (S.column_null_profile, R.COLUMN_NULL_PROFILE_SQL, False),
    "category_variants": (S.category_variants, R.CATEGORY_VARIANTS_SQL, False),
    "folded_category_performance": (S.folded_category_performance, R.FOLDED_CATEGORY_PERFORMANCE_SQL, True),
    "date_shape_audit": (S.date_shape_audit, R.DATE_SHAPE_AUDIT_SQL, False),
    "product_multi_category": (S.product_multi_category, R.PRODUCT_MULTI_CATEGORY_SQL, False),
    "high_value_by_category": (S.high_value_by_category, R.HIGH_VALUE_BY_CATEGORY_SQL, False),
    "category_day_cube": (S.category_day_cube, R.CATEGORY_DAY_CUBE_SQL, False),
    "cumulative_daily_sales": (S.cumulative_daily_sales, R.CUMULATIVE_DAILY_SALES_SQL, True),
    "rolling_7day_sales": (S.rolling_7day_sales, R.ROLLING_7DAY_SALES_SQL, True),
    "daily_sales_change": (S.daily_sales_change, R.DAILY_SALES_CHANGE_SQL, True),
    "category_daily_rank": (S.category_daily_rank, R.CATEGORY_DAILY_RANK_SQL, False),
    "weekday_profile": (S.weekday_profile, R.WEEKDAY_PROFILE_SQL, True),
    "refund_summary": (S.refund_summary, R.REFUND_SUMMARY_SQL, False),
    "revenue_pareto": (S.revenue_pareto, R.REVENUE_PARETO_SQL, True),
    "category_amount_fit": (S.category_amount_fit, R.CATEGORY_AMOUNT_FIT_SQL, False),
    "category_trend_fit": (S.category_trend_fit, R.CATEGORY_TREND_FIT_SQL, False),
    "csv_scan": (feed_jobs.csv_scan, R.CSV_SCAN_SQL, False),
    "export_csv": (feed_jobs.export_csv, R.EXPORT_ROWS_SQL, False),
    "export_json": (feed_jobs.export_json, R.EXPORT_ROWS_SQL, False),
    "export_parquet": (feed_jobs.export_parquet, R.EXPORT_ROWS_SQL, False),
    "export_by_day": (feed_jobs.export_by_day, R.EXPORT_ROWS_SQL, False),
    "load_quarantine": (feed_jobs.load_quarantine, R.LOAD_QUARANTINE_SQL, False),
    "unreadable_values": (feed_jobs.unreadable_values, R.UNREADABLE_VALUES_SQL, False),
    "feed_file_summary": (feed_jobs.feed_file_summary, R.FEED_FILE_SUMMARY_SQL, False),
    "late_feed_rows": (feed_jobs.late_feed_rows, R.LATE_FEED_ROWS_SQL, False),
    "source_daily_sales": (feed_jobs.source_daily_sales, R.SOURCE_DAILY_SALES_SQL, False),
    "redelivered_files": (feed_jobs.redelivered_files, R.REDELIVERED_FILES_SQL, False),
    "analyze_job": (feed_jobs.analyze_job, R.ANALYZE_JOB_SQL, False),
    "script_summary_job": (feed_jobs.script_summary_job, R.SCRIPT_SUMMARY_JOB_SQL, True),
    "dashboard_job": (feed_jobs.dashboard_job, R.DASHBOARD_JOB_SQL, False),
    "trend_job": (feed_jobs.trend_job, R.TREND_JOB_SQL, False),
    "scatter_points": (S.scatter_points, R.SCATTER_POINTS_SQL, False),
    "skipped_data_lines": (feed_jobs.skipped_data_lines, R.SKIPPED_DATA_LINES_SQL, False),
    "clean_sales_load": (feed_jobs.clean_sales_load, R.CLEAN_SALES_LOAD_SQL, False),
    "daily_refresh_job": (feed_jobs.daily_refresh_job, R.DAILY_REFRESH_SQL, False),
    "mistyped_product_ids": (S.mistyped_product_ids, R.MISTYPED_PRODUCT_IDS_SQL, False),
    "price_outlier_days": (S.price_outlier_days, R.PRICE_OUTLIER_DAYS_SQL, False),
    "sale_price_changes": (S.sale_price_changes, R.SALE_PRICE_CHANGES_SQL, False),
    "revenue_change_drivers": (S.revenue_change_drivers, R.REVENUE_CHANGE_DRIVERS_SQL, False),
    "corrected_deliveries": (feed_jobs.corrected_deliveries, R.CORRECTED_DELIVERIES_SQL, False),
    "lost_sales_recovery": (feed_jobs.lost_sales_recovery, R.LOST_SALES_RECOVERY_SQL, False),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, con, name):
    job, sql, ordered = CASES[name]
    got = job(spark, sf001).collect()
    want = con.sql(sql).fetchall()
    assert_same(got, want, ordered=ordered, label=name)


@pytest.mark.parametrize("name", ["insights_report", "category_performance", "amount_box_stats", "csv_scan",
                                  "mistyped_product_ids", "sale_price_changes", "corrected_deliveries", "lost_sales_recovery",
                                  "price_outlier_days", "load_quarantine", "redelivered_files", "feed_file_summary", "revenue_pareto"])
def test_matches_sql_on_odd_rows(spark, name):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the scale folders")
    job, sql, ordered = CASES[name]
    assert_same(job(spark, odd).collect(), duck(odd).sql(sql).fetchall(), ordered=ordered, label=name)


def test_redeliveries_found_at_larger_scale(spark):
    """sf0.01 holds no re-delivered file; sf0.1 does."""
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    want = duck(folder).sql(R.REDELIVERED_FILES_SQL).fetchall()
    assert len(want) > 0
    assert_same(feed_jobs.redelivered_files(spark, folder).collect(), want, label="redelivered_files")
