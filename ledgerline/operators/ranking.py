"""Filters, top-k rankings and winners.

Every ordering is total: measure descending with nulls last, then the keys
ascending with nulls last, so results do not depend on partitioning. Top-k over
a sort plans as TakeOrderedAndProject (a per-task heap of k rows, then a merge)
and never sorts the whole input; winners are min_by aggregates, which combine
partially in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import desc_nulls_last_key, money_parts, money_total, money_value
from ledgerline.operators.summaries import category_summary, daily_trends, product_performance


def high_value_filter(days: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Rows with sales_amount >= threshold (inclusive; null never passes). Unordered."""
    return days.where(F.col("sales_amount") >= F.lit(threshold))


def high_value_sales(df: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """The same rows with the stored date text, sorted by amount descending."""
    return high_value_filter(df, threshold).orderBy(
        F.col("sales_amount").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("product_id", "category", "quantity", "date")],
    )


def _product_order() -> list[Column]:
    return [
        F.col("total_sales").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    ]


def top_products(df: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` highest-revenue (product_id, category) pairs across all categories."""
    return product_performance(df).orderBy(*_product_order()).limit(limit)


def top_products_by_category(df: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue products within each category.

    The window's partitions hold one category's aggregated product rows (one row
    per product, not per transaction); Spark's window-group-limit pushes the
    rank filter below the window, so each task keeps at most k rows per category
    before the final ranking.
    """
    w = Window.partitionBy("category").orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )
    return (
        product_performance(df)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "transactions", "total_sales")
    )


def _winner(table: DataFrame, label: str, measure: str, key_cols: list[str], out_label: str, out_measure: str):
    key = desc_nulls_last_key(F.col(measure), *[F.col(k) for k in key_cols])
    return table.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(label), key).alias("_label"),
        F.min_by(F.col(measure), key).alias("_measure"),
    ).select(
        F.when(F.col("_n") > 0, F.col("_label")).otherwise(F.lit("N/A")).alias(out_label),
        F.when(F.col("_n") > 0, F.col("_measure")).otherwise(F.lit(0.0)).alias(out_measure),
    )


def top_category(df: DataFrame) -> DataFrame:
    """Highest-revenue category and its revenue; 'N/A' and 0 on empty input."""
    return _winner(category_summary(df), "category", "total_sales", ["category"], "top_category", "top_category_sales")


def top_product(df: DataFrame) -> DataFrame:
    """product_id of the highest-revenue (product_id, category) pair, and its revenue."""
    return _winner(
        product_performance(df), "product_id", "total_sales", ["product_id", "category"], "top_product", "top_product_sales"
    )


def peak_sales_day(days: DataFrame) -> DataFrame:
    """The day with the most revenue (earliest on a tie); 'N/A' and 0 when none."""
    daily = daily_trends(days).where(F.col("date").isNotNull() & F.col("daily_sales").isNotNull())
    return _winner(daily, "date", "daily_sales", ["date"], "peak_sales_day", "peak_sales_amount")


def category_daily_rank(days: DataFrame) -> DataFrame:
    """Categories ranked by revenue within each day (1 = the day's leader).

    Partitions are one day's aggregated category rows, a few dozen at most.
    """
    from ledgerline.operators.summaries import category_trends

    w = Window.partitionBy("date").orderBy(F.col("sales").desc_nulls_last(), F.col("category").asc_nulls_last())
    return category_trends(days).select("date", "category", "sales", F.row_number().over(w).alias("rank"))


def revenue_pareto(df: DataFrame, p: float = 80.0) -> DataFrame:
    """The top products that together first reach p percent of revenue.

    Products are ranked by revenue (ties by product_id, then category). The
    running revenue comes from operators.running (range-partitioned, per-task
    offsets) rather than a window over one partition, because the number of
    products grows with the data. No rows when total revenue is not positive.
    """
    from ledgerline.operators.running import running_sums

    products = product_performance(df).where(F.col("total_sales").isNotNull())
    parts = {name: F.coalesce(part, F.lit(0)) for name, part in money_parts(F.col("total_sales")).items()}
    counted = products.select("*", F.lit(1).cast("long").alias("_one"), *[part.alias(f"_{name}") for name, part in parts.items()])
    ranked = running_sums(counted, _product_order(), {"_one": "rank"} | {f"_{name}": f"_upto_{name}" for name in parts})
    total = products.select(money_value(money_total(F.col("total_sales")))).scalar()

    def share(prefix: str, less: str | None = None) -> Column:
        sums = [(F.col(f"{prefix}{n}") - (F.col(f"{less}{n}") if less else F.lit(0))).alias(n) for n in parts]
        return money_value(F.struct(*sums)) * 100.0 / total

    pct, before = share("_upto_"), share("_upto_", "_")
    # A row belongs to the set when the share before it is still under p.
    return (
        ranked.where((total > 0) & (before < F.lit(p)))
        .select(
            F.col("rank").cast("long").alias("rank"),
            "product_id",
            "category",
            "total_sales",
            pct.alias("cumulative_pct"),
        )
        .orderBy("rank")
    )
