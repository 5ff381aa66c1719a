"""The headline report and the report tables built from it.

The report reads the table once: one aggregation over the grouping sets
(category), (product_id, category) and (date) yields every per-group total, and
a single global aggregation picks the winners and totals from that small result.
It has exactly one row, also on empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.formatting import currency, percent, whole_count
from ledgerline.functions.money import add_totals, desc_nulls_last_key, money_sum, money_total, money_value
from ledgerline.operators.ranking import top_products
from ledgerline.operators.summaries import category_performance, category_share

REPORT_COLUMNS = [
    "total_transactions",
    "total_sales",
    "total_quantity",
    "avg_sales_per_transaction",
    "top_category",
    "top_category_sales",
    "top_product",
    "top_product_sales",
    "date_start",
    "date_end",
    "peak_sales_day",
    "peak_sales_amount",
]

# grouping_id() with grouping columns (category, product_id, date): a set of
# columns present maps to the bits of those absent.
_BY_CATEGORY = 3
_BY_PRODUCT = 1
_BY_DAY = 6


def insights_report(days: DataFrame) -> DataFrame:
    """Totals, top category, top product, date range and peak day as one row."""
    return report_from_totals(report_totals(days))


def report_totals(days: DataFrame) -> DataFrame:
    """Rows, units and exact revenue per category, per (product_id, category) and
    per day, in one aggregation over three grouping sets (gid tells them apart)."""
    return days.groupingSets(
        [["category"], ["product_id", "category"], ["date"]], "category", "product_id", "date"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        money_total(F.col("sales_amount")).alias("total"),
    )


def report_from_totals(grouped: DataFrame) -> DataFrame:
    """The one report row from report_totals' output."""
    grouped = grouped.withColumn("revenue", money_value(F.col("total")))
    gid = F.col("gid")
    cat_key = desc_nulls_last_key(F.col("revenue"), F.col("category"))
    prod_key = desc_nulls_last_key(F.col("revenue"), F.col("product_id"), F.col("category"))
    day_ok = (gid == _BY_DAY) & F.col("date").isNotNull()
    peak_ok = day_ok & F.col("revenue").isNotNull()
    day_key = desc_nulls_last_key(F.col("revenue"), F.col("date"))

    def pick(cond, value, key):
        return F.min_by(F.when(cond, value), F.when(cond, key))

    row = grouped.agg(
        F.sum(F.when(gid == _BY_CATEGORY, F.col("n"))).alias("rows"),
        F.sum(F.when(gid == _BY_CATEGORY, F.col("units"))).alias("units"),
        money_value(add_totals(F.when(gid == _BY_CATEGORY, F.col("total")))).alias("revenue"),
        F.count(F.when(gid == _BY_CATEGORY, F.lit(1))).alias("n_cat"),
        pick(gid == _BY_CATEGORY, F.col("category"), cat_key).alias("top_cat"),
        pick(gid == _BY_CATEGORY, F.col("revenue"), cat_key).alias("top_cat_rev"),
        F.count(F.when(gid == _BY_PRODUCT, F.lit(1))).alias("n_prod"),
        pick(gid == _BY_PRODUCT, F.col("product_id"), prod_key).alias("top_prod"),
        pick(gid == _BY_PRODUCT, F.col("revenue"), prod_key).alias("top_prod_rev"),
        F.min(F.when(day_ok, F.col("date"))).alias("first_day"),
        F.max(F.when(day_ok, F.col("date"))).alias("last_day"),
        F.count(F.when(peak_ok, F.lit(1))).alias("n_peak"),
        pick(peak_ok, F.col("date"), day_key).alias("peak_day"),
        pick(peak_ok, F.col("revenue"), day_key).alias("peak_rev"),
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("revenue"), F.lit(0.0))
    return row.select(
        rows.alias("total_transactions"),
        revenue.alias("total_sales"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("total_quantity"),
        F.when(rows > 0, revenue / rows).otherwise(F.lit(0.0)).alias("avg_sales_per_transaction"),
        F.when(F.col("n_cat") > 0, F.col("top_cat")).otherwise(F.lit("N/A")).alias("top_category"),
        F.when(F.col("n_cat") > 0, F.col("top_cat_rev")).otherwise(F.lit(0.0)).alias("top_category_sales"),
        F.when(F.col("n_prod") > 0, F.col("top_prod")).otherwise(F.lit("N/A")).alias("top_product"),
        F.when(F.col("n_prod") > 0, F.col("top_prod_rev")).otherwise(F.lit(0.0)).alias("top_product_sales"),
        F.coalesce(F.col("first_day"), F.lit("N/A")).alias("date_start"),
        F.coalesce(F.col("last_day"), F.lit("N/A")).alias("date_end"),
        F.when(F.col("n_peak") > 0, F.col("peak_day")).otherwise(F.lit("N/A")).alias("peak_sales_day"),
        F.when(F.col("n_peak") > 0, F.col("peak_rev")).otherwise(F.lit(0.0)).alias("peak_sales_amount"),
    )


def record_count(df: DataFrame) -> DataFrame:
    """Every row counted, repeats and rows with nulls included; one row."""
    return df.agg(F.count(F.lit(1)).alias("total_transactions"))


def sales_totals(df: DataFrame) -> DataFrame:
    """Rows, revenue, units and revenue per row over the whole table; zeros when empty."""
    agg = df.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum(F.col("sales_amount")).alias("_rev"),
        F.sum(F.col("quantity").cast("long")).alias("_units"),
    )
    revenue = F.coalesce(F.col("_rev"), F.lit(0.0))
    n = F.col("total_transactions")
    return agg.select(
        n,
        revenue.alias("total_sales"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("total_quantity"),
        F.when(n > 0, revenue / n).otherwise(F.lit(0.0)).alias("avg_sales_per_transaction"),
    )


def date_range(days: DataFrame) -> DataFrame:
    """First and last normalized day; 'N/A' when no row has a day."""
    return days.agg(
        F.coalesce(F.min("date"), F.lit("N/A")).alias("date_start"),
        F.coalesce(F.max("date"), F.lit("N/A")).alias("date_end"),
    )


_MONEY_FIELDS = ["total_sales", "avg_sales_per_transaction", "top_category_sales", "top_product_sales", "peak_sales_amount"]
_COUNT_FIELDS = ["total_transactions", "total_quantity"]


def formatted_summary(report: DataFrame) -> DataFrame:
    """The report as display text: '$1,234.50' for money, '1,234' for counts."""
    out = []
    for c in REPORT_COLUMNS:
        if c in _MONEY_FIELDS:
            out.append(currency(F.col(c)).alias(c))
        elif c in _COUNT_FIELDS:
            out.append(whole_count(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return report.select(*out)


def formatted_shares(df: DataFrame) -> DataFrame:
    """Category shares as text: '$1,234.50' and '57.67%' ('0.00%' when the total is 0)."""
    shares = category_share(df)
    return shares.select(
        "category", currency(F.col("total_sales")).alias("total_sales"), percent(F.col("share_pct")).alias("share_pct")
    )


PANELS = {
    "total_sales": "Total Sales by Category",
    "avg_sales_amount": "Average Sales Amount by Category",
    "total_transactions": "Total Transactions by Category",
    "avg_quantity_per_transaction": "Average Quantity per Transaction",
}
TOP_PANEL = "Top 5 Products by Sales"


def performance_dashboard(df: DataFrame, top_n: int = 5) -> DataFrame:
    """The dashboard's bar panels as one long table (panel, rank, label, value).

    Category ranks come from a row_number over the per-category table (one row
    per category); the top products come from a top-k, not a full sort.
    """
    from pyspark.sql import Window

    perf = category_performance(df)
    w = Window.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_last())
    panels = [F.struct(F.lit(panel).alias("panel"), F.col(m).cast("double").alias("value")) for m, panel in PANELS.items()]
    ranked = perf.withColumn("rank", F.row_number().over(w).cast("int"))
    bars = ranked.select("rank", F.col("category").alias("label"), F.explode(F.array(*panels)).alias("bar"))
    bars = bars.select("bar.panel", "rank", "label", "bar.value")
    top = top_products(df, top_n)
    wt = Window.orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("product_id").asc_nulls_last(), F.col("category").asc_nulls_last()
    )
    tops = top.select(
        F.lit(TOP_PANEL).alias("panel"),
        F.row_number().over(wt).cast("int").alias("rank"),
        F.col("product_id").alias("label"),
        F.col("total_sales").cast("double").alias("value"),
    )
    return bars.unionByName(tops)


def category_day_cube(days: DataFrame) -> DataFrame:
    """Rows and revenue per (day, category), per day, per category and overall.

    One cube aggregation; grouping_id tells the levels apart, so a null day or
    category in the data is never mistaken for a subtotal. A marker row that counts
    nothing is added before it, as a cube over no rows has no overall row.
    """
    rows = days.select("date", "category", "sales_amount", F.lit(1).alias("weight"))
    marker = days.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("date"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("double").alias("sales_amount"), F.lit(0).alias("weight"),
    )
    cube = rows.unionByName(marker).cube("date", "category").agg(
        F.grouping_id().alias("gid"),
        F.sum("weight").alias("transactions"),
        money_sum(F.col("sales_amount")).alias("sales"),
    )
    level = (
        F.when(F.col("gid") == 0, "day_category")
        .when(F.col("gid") == 1, "day")
        .when(F.col("gid") == 2, "category")
        .otherwise("all")
    )
    kept = cube.where((F.col("transactions") > 0) | (F.col("gid") == 3))
    return kept.select(level.alias("level"), "date", "category", "transactions", "sales")
