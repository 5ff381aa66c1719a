"""Unit prices over time: each sale beside the last earlier price, unusual prices, and what moved a month's revenue.

All first add up each product's sales per day or month, so a product holding a tenth of
all rows is a few hundred rows before anything is ordered or compared. A product is a
(product_id, category) pair; null is a value of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import finite, money_sum

PRODUCT = ["product_id", "category"]
#: Days with a sale on either side of a day that show its product's usual price, and the fewest that do.
NEARBY_DAYS, FEWEST_DAYS = 7, 3


def _priced(days: DataFrame) -> DataFrame:
    """Rows with a day, a positive quantity and a positive, finite amount."""
    return days.where(F.col("date").isNotNull() & (F.col("quantity") > 0) & (F.col("sales_amount") > 0) & finite(F.col("sales_amount")))


def sale_price_changes(days: DataFrame) -> DataFrame:
    """Each sale with its unit price and its product's price on the last earlier day with a sale.

    A sale has a day, a positive quantity and a positive, finite amount; other rows are left
    out. The earlier price is that day's revenue over its units. Sales are joined to it by
    product and day, which spreads a hot product over its days.
    """
    sales = _priced(days)
    daily = sales.groupBy(*PRODUCT, "date").agg((F.sum("sales_amount") / F.sum("quantity")).alias("price"))
    in_order = Window.partitionBy(*PRODUCT).orderBy("date")
    before = daily.select(
        *[F.col(c).alias(f"_{c}") for c in (*PRODUCT, "date")],
        F.lag("date").over(in_order).alias("previous_date"),
        F.lag("price").over(in_order).alias("previous_price"),
    )
    same = [sales[c].eqNullSafe(before[f"_{c}"]) for c in PRODUCT]
    unit_price = F.col("sales_amount") / F.col("quantity")
    return sales.join(before, [*same, sales["date"] == before["_date"]], "left").select(
        *PRODUCT, "date", "quantity", unit_price.alias("unit_price"), "previous_date", "previous_price",
        F.try_divide(unit_price, F.col("previous_price")).alias("price_ratio"),
    )


def price_outlier_days(days: DataFrame, factor: float = 1.5) -> DataFrame:
    """Days on which a product sold for `factor` times its usual price or more, or for that much less.

    Sales are those of sale_price_changes that name a product; a day's price is its revenue
    over its units. The usual price is the median over the last seven earlier days with a sale
    or over the next seven later ones, whichever is closer to the day's, so a lasting price
    change makes no outliers once three days have confirmed it. A side with fewer than three
    days doesn't count. revenue_effect is what the day brought above its units at that price.
    """
    sales = _priced(days).where(F.col("product_id").isNotNull())
    daily = sales.groupBy(*PRODUCT, "date").agg(F.sum("quantity").alias("units"), money_sum(F.col("sales_amount")).alias("sales"))
    in_order = Window.partitionBy(*PRODUCT).orderBy("date")
    # sums below a millionth are zero
    priced = daily.where("sales > 0").withColumn("price", F.col("sales") / F.col("units")).select(
        "*",
        F.sort_array(F.collect_list("price").over(in_order.rowsBetween(-NEARBY_DAYS, -1))).alias("_before"),
        F.sort_array(F.collect_list("price").over(in_order.rowsBetween(1, NEARBY_DAYS))).alias("_after"),
    )

    def median(prices: str) -> Column:
        middle = F.expr(f"({prices}[(size({prices}) - 1) div 2] + {prices}[size({prices}) div 2]) / 2")
        return F.when(F.size(prices) >= FEWEST_DAYS, middle)

    def times_off(usual: str) -> Column:
        return F.greatest(F.col("price") / F.col(usual), F.col(usual) / F.col("price"))

    sides = priced.withColumns({"_before": median("_before"), "_after": median("_after")})
    before_is_closer = F.col("_after").isNull() | (times_off("_before") <= times_off("_after"))
    judged = sides.withColumn("usual_price", F.when(before_is_closer, F.col("_before")).otherwise(F.col("_after")))
    return judged.where(times_off("usual_price") >= factor).select(
        *PRODUCT, "date", "units", "price", "usual_price", (F.col("price") / F.col("usual_price")).alias("price_ratio"),
        (F.col("sales") - F.col("usual_price") * F.col("units")).alias("revenue_effect"),
    )


def revenue_change_drivers(days: DataFrame, before: Column | None = None, after: Column | None = None) -> DataFrame:
    """Per category, how prices, units and a changed range of products moved revenue between two months.

    Months are 'yyyy-MM' texts; by default the last one with a row and the calendar month
    before it. Rows need a quantity and a finite amount. Products with units in both months
    split their change into price (at the later units) and volume (at the earlier price); the
    whole change of all others is the range's. Effects are rounded to cents.
    """
    after = after if after is not None else F.substring(days.agg(F.max("date")).scalar(), 1, 7)
    if before is None:
        before = F.substring(F.add_months(F.concat(after, F.lit("-01")).cast("date"), -1).cast("string"), 1, 7)
    month = F.substring("date", 1, 7)
    used = days.where(month.isin(before, after) & F.col("quantity").isNotNull() & finite(F.col("sales_amount")))

    def sums(of_month: Column, number: int) -> list[Column]:
        revenue = money_sum(F.when(of_month, F.col("sales_amount")))
        units = F.sum(F.when(of_month, F.col("quantity").cast("long")))
        return [F.coalesce(revenue, F.lit(0.0)).alias(f"s{number}"), F.coalesce(units, F.lit(0)).alias(f"q{number}")]

    products = used.withColumn("_later", month == after).groupBy(*PRODUCT).agg(*sums(~F.col("_later"), 0), *sums(F.col("_later"), 1))
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    effects = {
        "price_effect": F.when(both, F.expr("s1 - s0 / q0 * q1")),
        "volume_effect": F.when(both, F.expr("(q1 - q0) * s0 / q0")),
        "range_effect": F.when(~both, F.expr("s1 - s0")),
    }
    # rounded twice, as half a cent may come out a hair lower
    return products.groupBy("category").agg(
        money_sum(F.col("s0")).alias("sales_before"), money_sum(F.col("s1")).alias("sales_after"),
        *[F.round(F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 6), 2).alias(name) for name, effect in effects.items()],
    )
