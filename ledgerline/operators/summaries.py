"""Grouped summaries of the sales table.

Each is one hash aggregation: Spark aggregates partially inside every map task
(so a product holding a third of all rows shrinks to one row per task before the
shuffle) and finishes after a hash exchange on the group keys. Group keys are
compared exactly; null is its own group. Money is summed exactly (see
functions.money).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import with_normalized_day
from ledgerline.functions.money import add_totals, money_mean, money_sum, money_total, money_value, safe_ratio
from ledgerline.saved import saved


def with_days(df: DataFrame) -> DataFrame:
    """The table with `date` rewritten as its normalized day."""
    return with_normalized_day(df, "date")


def _by_revenue(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.col("total_sales").desc_nulls_last(), F.col(key).asc_nulls_last())


def category_performance(df: DataFrame) -> DataFrame:
    """Per category: rows, units, revenue, mean amount and mean units per row."""
    agg = df.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        money_sum(F.col("sales_amount")).alias("total_sales"),
        money_mean(F.col("sales_amount")).alias("avg_sales_amount"),
        safe_ratio(F.sum(F.col("quantity").cast("long")), F.count("quantity"), None).alias(
            "avg_quantity_per_transaction"
        ),
    )
    return _by_revenue(agg, "category")


def category_summary(df: DataFrame) -> DataFrame:
    """category_performance without the mean units per row."""
    return category_performance(df).drop("avg_quantity_per_transaction")


def daily_trends(days: DataFrame) -> DataFrame:
    """Per normalized day (null day its own group): rows, units, revenue; day order."""
    return (
        days.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("daily_transactions"),
            F.sum(F.col("quantity").cast("long")).alias("daily_quantity"),
            money_sum(F.col("sales_amount")).alias("daily_sales"),
        )
        .orderBy(F.col("date").asc_nulls_first())
    )


def typed_dates(days: DataFrame) -> DataFrame:
    """daily_trends with the day as a DATE value."""
    return daily_trends(days).withColumn("date", F.to_date("date", "yyyy-MM-dd"))


def category_trends(days: DataFrame) -> DataFrame:
    """Per (day, category): rows and revenue, ordered by day then category, nulls first."""
    return (
        days.groupBy("date", "category")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum(F.col("sales_amount")).alias("sales"))
        .orderBy(F.col("date").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


def category_series(days: DataFrame, category: str = "Audio & Video") -> DataFrame:
    """One category's daily rows and revenue in day order (exact text match).

    The filter runs before the aggregation, so only that category's rows are
    shuffled; for every category at once use category_trends.
    """
    return category_trends(days.where(F.col("category") == F.lit(category)))


def product_performance(df: DataFrame) -> DataFrame:
    """Per (product_id, category) pair: rows, units, revenue and mean amount. Unordered."""
    return df.groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        money_sum(F.col("sales_amount")).alias("total_sales"),
        money_mean(F.col("sales_amount")).alias("avg_sales"),
    )


def product_daily_trends(days: DataFrame) -> DataFrame:
    """Per (product_id, day): rows, units and revenue."""
    return days.groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        money_sum(F.col("sales_amount")).alias("total_sales"),
    )


def monthly_category_sales(days: DataFrame) -> DataFrame:
    """Per ('yyyy-MM', category): rows, units and revenue."""
    return (
        days.withColumn("month", F.substring("date", 1, 7))
        .groupBy("month", "category")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
            money_sum(F.col("sales_amount")).alias("total_sales"),
        )
    )


def category_month_pivot(days: DataFrame) -> DataFrame:
    """Monthly revenue, one column per category, by name with the null category last.

    A column has its category's text, and `null` for the null category. Column names ignore
    case and category texts do not, so a name that is taken gets a number behind it. The rows
    are reduced to one per month and category before they are spread over the columns.
    """
    monthly = saved(monthly_category_sales(days).select("month", "category", "total_sales"), "monthly-sales")
    categories = [r[0] for r in monthly.select("category").distinct().orderBy(F.col("category").asc_nulls_last()).collect()]
    taken, columns = {"month"}, []
    for category in categories:
        name = label = "null" if category is None else category
        number = 2
        while name.lower() in taken:
            name, number = f"{label} ({number})", number + 1
        taken.add(name.lower())
        own = F.col("category").eqNullSafe(F.lit(category))
        columns.append(F.max(F.when(own, F.col("total_sales"))).alias(name))
    months = monthly.groupBy("month").agg(*columns) if columns else monthly.select("month")
    return months.orderBy(F.col("month").asc_nulls_first())


def distinct_categories(days: DataFrame) -> DataFrame:
    """Categories with their first normalized sale day, in order of first appearance."""
    return (
        days.groupBy("category")
        .agg(F.min("date").alias("first_sale_date"))
        .orderBy(F.col("first_sale_date").asc_nulls_last(), F.col("category").asc_nulls_last())
    )


def category_share(df: DataFrame) -> DataFrame:
    """Each non-null category's revenue and signed share of all categorized revenue.

    The grand total is a scalar subquery over the small aggregated table, not a
    window over one partition.
    """
    per = (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_total(F.col("sales_amount")).alias("_total"))
        .withColumn("total_sales", F.coalesce(money_value(F.col("_total")), F.lit(0.0)))
    )
    total = per.select(F.coalesce(money_value(add_totals(F.col("_total"))), F.lit(0.0))).scalar()
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.col("total_sales") * 100.0 / total)
    return per.select("category", "total_sales", share.alias("share_pct")).orderBy(
        F.col("total_sales").desc(), F.col("category").asc()
    )


def high_value_by_category(df: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Per category: rows, rows at or above the threshold, their revenue and share."""
    hit = F.col("sales_amount") >= F.lit(threshold)
    return df.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(hit, F.lit(1))).alias("high_value_transactions"),
        F.coalesce(money_sum(F.when(hit, F.col("sales_amount"))), F.lit(0.0)).alias("high_value_sales"),
        (F.count(F.when(hit, F.lit(1))) * 100.0 / F.count(F.lit(1))).alias("high_value_pct"),
    )


def refund_summary(df: DataFrame) -> DataFrame:
    """Per category: refunds (negative amounts) against gross sales, and net revenue."""
    amt = F.col("sales_amount")
    finite_amt = ~F.isnan(amt) & (F.abs(amt) != F.lit(float("inf")))
    return (
        df
        .groupBy("category")
        .agg(
            F.count(F.when((amt < 0) & finite_amt, F.lit(1))).alias("refunds"),
            money_sum(F.when(amt < 0, amt)).alias("_r"),
            money_sum(F.when(amt > 0, amt)).alias("_g"),
            money_sum(amt).alias("_net"),
        )
        .select(
            "category",
            "refunds",
            *[F.coalesce(c, F.lit(0.0)).alias(name) for c, name in (("_r", "refund_amount"), ("_g", "gross_sales"), ("_net", "net_sales"))],
        )
    )
