"""Jobs over the recorded transactions (the sale_records table).

Each takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    day_summaries,
    distributions,
    levels,
    models,
    prices,
    product_ids,
    quality,
    ranking,
    reports,
    sketches,
    summaries,
    timeseries,
)
from ledgerline.session import shared_folder
from ledgerline.sources.feed import with_normalized_days
from ledgerline.sources.tables import read_sales


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_sales(spark, folder)


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.with_days(read_sales(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.category_summary(_sales(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.category_performance(_sales(spark, folder))


def daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_trends(_days(spark, folder))


def typed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.typed_dates(_days(spark, folder))


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.category_trends(_days(spark, folder))


def category_series(spark: SparkSession, folder: str, category: str = "Audio & Video") -> DataFrame:
    return summaries.category_series(_days(spark, folder), category)


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.product_performance(_sales(spark, folder))


def product_daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.product_daily_trends(_days(spark, folder))


def monthly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.monthly_category_sales(_days(spark, folder))


def category_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.category_month_pivot(_days(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.distinct_categories(_days(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.category_share(_sales(spark, folder))


def high_value_by_category(spark: SparkSession, folder: str, threshold: float = 1000.0) -> DataFrame:
    return summaries.high_value_by_category(_sales(spark, folder), threshold)


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.refund_summary(_sales(spark, folder))


def normalize_dates(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return with_normalized_days(_sales(spark, folder), strict)


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.record_count(_sales(spark, folder))


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_totals(_sales(spark, folder))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_range(_days(spark, folder))


def insights_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.insights_report(_days(spark, folder))


def formatted_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.formatted_summary(reports.insights_report(_days(spark, folder)))


def formatted_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.formatted_shares(_sales(spark, folder))


def performance_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.performance_dashboard(_sales(spark, folder))


def category_day_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_day_cube(_days(spark, folder))


def high_value_filter(spark: SparkSession, folder: str, threshold: float = 1000.0) -> DataFrame:
    return ranking.high_value_filter(_days(spark, folder), threshold)


def high_value_sales(spark: SparkSession, folder: str, threshold: float = 1000.0) -> DataFrame:
    return ranking.high_value_sales(_sales(spark, folder), threshold)


def top_products(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return ranking.top_products(_sales(spark, folder), limit)


def top_products_by_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ranking.top_products_by_category(_sales(spark, folder), k)


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_category(_sales(spark, folder))


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_product(_sales(spark, folder))


def peak_sales_day(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.peak_sales_day(_days(spark, folder))


def category_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.category_daily_rank(_days(spark, folder))


def amount_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.amount_box_stats(_sales(spark, folder))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.amount_outliers(_sales(spark, folder))


def quantity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.quantity_histogram(_sales(spark, folder))


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.amount_histogram(_sales(spark, folder))


def quantity_vs_amount(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.quantity_vs_amount(_sales(spark, folder))


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.scatter_points(_sales(spark, folder))


def revenue_pareto(spark: SparkSession, folder: str, p: float = 80.0) -> DataFrame:
    return ranking.revenue_pareto(_sales(spark, folder), p)


# -- data quality -----------------------------------------------------------------


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_records(_sales(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_null_profile(_sales(spark, folder))


def category_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.category_variants(_sales(spark, folder))


def folded_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.folded_category_performance(_sales(spark, folder))


def date_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_shape_audit(_sales(spark, folder))


def product_multi_category(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_multi_category(_sales(spark, folder))


def mistyped_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    return product_ids.mistyped_product_ids(_sales(spark, folder))


# -- prices and levels ------------------------------------------------------------


def sale_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.sale_price_changes(_days(spark, folder))


def price_outlier_days(spark: SparkSession, folder: str, factor: float = 1.5) -> DataFrame:
    return prices.price_outlier_days(_days(spark, folder), factor)


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return prices.revenue_change_drivers(_days(spark, folder))


def revenue_level_shifts(spark: SparkSession, folder: str, shortest: int = levels.SHORTEST_RUN) -> DataFrame:
    return levels.revenue_level_shifts(_days(spark, folder), shortest)


def day_range_summary(spark: SparkSession, folder: str, table: str | None = None, ranges: DataFrame | None = None) -> DataFrame:
    """Store the table's days as summaries at `table` and answer ranges of days from them.

    Without `table` they go to a new folder of the shared one; without `ranges` (start_date,
    end_date) the last 7, 30, 90 and 365 days are summarized.
    """
    table = table or f"{shared_folder(spark)}/day-summaries/{uuid.uuid4().hex}"
    day_summaries.store_day_summaries(_days(spark, folder), table)
    stored = day_summaries.read_day_summaries(spark, table)
    return day_summaries.summarize_ranges(stored, day_summaries.latest_ranges(stored) if ranges is None else ranges)


# -- day series ----------------------------------------------------------------------


def cumulative_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.cumulative_daily_sales(_days(spark, folder))


def rolling_7day_sales(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.rolling_7day_sales(_days(spark, folder))


def daily_sales_change(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.daily_sales_change(_days(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.weekday_profile(_days(spark, folder))


def category_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.category_trend_fit(_days(spark, folder))


def daily_revenue_forecast(spark: SparkSession, folder: str, horizon: int = 14) -> DataFrame:
    return timeseries.daily_revenue_forecast(_days(spark, folder), horizon)


def forecast_accuracy(spark: SparkSession, folder: str, held_out: int = 14) -> DataFrame:
    return timeseries.forecast_accuracy(_days(spark, folder), held_out)


# -- sketches and models ----------------------------------------------------------


def approx_amount_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_amount_box_stats(_sales(spark, folder))


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_products(_sales(spark, folder))


def approx_daily_median_amount(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_median_amount(_days(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_products(_sales(spark, folder))


def scatter_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return sketches.scatter_sample(_sales(spark, folder), fraction, seed)


def category_amount_fit(spark: SparkSession, folder: str) -> DataFrame:
    return models.category_amount_fit(_sales(spark, folder))


def product_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return models.product_segments(_sales(spark, folder), k)


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.transaction_anomaly_scores(_days(spark, folder))


def save_report(spark: SparkSession, folder: str, target: str | None = None, written_at=None) -> DataFrame:
    """Save the insights report as one JSON record (below the shared folder unless
    a target is given) and return the record read back."""
    from ledgerline.sources.sinks import save_report as write_report

    target = target or f"{shared_folder(spark)}/reports/{uuid.uuid4().hex}/analysis_results"
    return write_report(reports.insights_report(_days(spark, folder)), target, written_at)
