"""Stored summaries of business days that answer questions about any range of days.

A day's summary has its number of rows, a HyperLogLog sketch of its products and a KLL sketch
of its amounts. Sketches of several days merge into that of all of them, so a range is
answered from a few kilobytes a day. Each day has a Parquet folder of its own; storing a day
replaces that folder alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import finite

#: 2^14 counters: a relative standard error of about 0.8 percent.
PRODUCT_COUNTERS_LOG2 = 14
#: Sketches of this size place a quantile within about 0.2 percent of the rows.
AMOUNT_SKETCH_SIZE = 2000

STORED = "transactions long, products binary, amounts binary, date string"
DEFAULT_SPANS = (7, 30, 90, 365)


def store_day_summaries(days: DataFrame, table: str) -> None:
    """Write the summaries of all days in the given rows to `table`; other days stored there stay as they are.

    The rows must hold each of their days completely. Rows without a day are left out.
    """
    amount = F.col("sales_amount")
    # the sketch ignores an empty text, which is a product id like any other
    product = F.concat(F.lit("="), F.col("product_id"))
    summaries = days.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_agg(product, PRODUCT_COUNTERS_LOG2).alias("products"),
        F.kll_sketch_agg_double(F.when(finite(amount), amount), AMOUNT_SKETCH_SIZE).alias("amounts"),
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table)


def read_day_summaries(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(table)


def latest_ranges(summaries: DataFrame, spans: tuple[int, ...] = DEFAULT_SPANS) -> DataFrame:
    """Ranges of so many calendar days up to the last stored day; none if no day is stored."""
    last = summaries.agg(F.max("date").alias("end_date")).where("end_date is not null")
    span = F.explode(F.array(*[F.lit(s) for s in spans])).alias("span")
    return last.select("end_date", span).select(F.date_sub(F.col("end_date").cast("date"), F.col("span") - 1).cast("string").alias("start_date"), "end_date")


def summarize_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range (start_date and end_date, both included) its rows, distinct products and quartiles of amounts.

    Only the summaries are read. The row count is exact; a range without rows has zeros and
    no quartiles.
    """
    each_day = F.explode(F.sequence(F.col("start_date").cast("date"), F.col("end_date").cast("date")).cast("array<string>"))
    merged = (
        ranges.distinct()
        .select("start_date", "end_date", each_day.alias("date"))
        .join(summaries, "date", "left")
        .groupBy("start_date", "end_date")
        .agg(
            F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
            F.hll_union_agg("products").alias("products"),
            F.kll_merge_agg_double("amounts", AMOUNT_SKETCH_SIZE).alias("amounts"),
        )
    )
    some = (F.col("transactions") > 0) & (F.kll_sketch_get_n_double("amounts") > 0)
    quartiles = [
        F.when(some, F.kll_sketch_get_quantile_double("amounts", F.lit(share))).alias(name)
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    ]
    products = F.when(F.col("transactions") > 0, F.hll_sketch_estimate("products")).otherwise(F.lit(0))
    return merged.select("start_date", "end_date", "transactions", products.alias("distinct_products"), *quartiles)
