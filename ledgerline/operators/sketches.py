"""Approximate answers for very large inputs, with stated error bounds.

Each keeps a bounded summary per group or per task instead of the group's
values: quantile sketches (percentile_approx), HyperLogLog++ distinct counts,
frequent-items sketches and Bernoulli sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import finite
from ledgerline.operators.distributions import scatter_points

# percentile_approx's accuracy: rank error at most n / accuracy, far inside 1 %.
QUANTILE_ACCURACY = 10_000


def approx_amount_box_stats(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact n and sketch quartiles of amounts (rank error <= n/accuracy)."""
    used = df.where(F.col("category").isNotNull() & finite(F.col("sales_amount")))
    q = used.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sales_amount", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select("category", "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(("q1", "median", "q3"))])


def approx_daily_median_amount(days: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per normalized day: exact n and a sketch median of its amounts."""
    used = days.where(F.col("date").isNotNull() & finite(F.col("sales_amount")))
    return used.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("sales_amount", 0.5, accuracy).alias("median")
    )


def approx_distinct_products(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per category: exact rows and a HyperLogLog++ estimate of distinct product ids.

    rsd 0.01 is the sketch's relative standard deviation; five percent is five
    standard deviations.
    """
    return df.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("product_id", rsd).alias("distinct_products"),
    )


def heavy_hitter_products(df: DataFrame, share: float = 0.01, counters: int = 20_000) -> DataFrame:
    """Products with at least `share` of all rows, found in one pass over the table.

    A frequent-items sketch of `counters` products per task gives each count within about
    4 / counters of all rows. A product is listed if its estimate is within a twentieth of the share.
    """
    most = int(2 / share)  # no more products than 1 / share can have the share
    found = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", F.col("product_id"), F.lit(most), F.lit(max(counters, most))).alias("items"),
    )
    items = found.select("total", F.explode("items").alias("i")).select("total", "i.item", "i.count")
    return items.where(F.col("item").isNotNull() & (F.col("count") >= F.col("total") * (share * 0.95))).select(
        F.col("item").alias("product_id"), F.col("count").alias("transactions"), (F.col("count") * 100.0 / F.col("total")).alias("share_pct")
    )


def scatter_sample(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of plottable rows (each kept with probability `fraction`)."""
    return scatter_points(df).sample(withReplacement=False, fraction=fraction, seed=seed)
