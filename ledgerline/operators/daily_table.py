"""A stored table of daily sales, brought up to date with the files that arrived since.

The table has a Parquet folder per day. An update reads only the lines of new files, adds
them to the stored figures and rewrites the folders of the days they touch. Each day keeps
the arrival time up to which files count in it, so files given again add nothing, also
after a run that was stopped between two days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import with_normalized_day
from ledgerline.functions.money import MONEY_TOTAL, add_totals, money_total, money_value, total_of_both
from ledgerline.operators.feeds import listed_rows
from ledgerline.saved import saved

STORED = f"transactions long, sales double, total {MONEY_TOTAL}, loaded_until timestamp, date string"


def update_daily_table(feed_files: DataFrame, feed_lines: DataFrame, table: str, since: Column | None = None) -> DataFrame:
    """Add the rows of files that arrived after `since` and return the days that changed.

    Without `since` the table is made new from all files. Rows without a readable day have a
    day of their own, null. Sales are null where no row has an amount.
    """
    spark = feed_files.sparkSession
    if since is None:
        stored = spark.createDataFrame([], STORED)
    else:
        stored = spark.read.schema(STORED).parquet(table)
        feed_files = feed_files.where(F.col("arrived_at") > since)
    lines = feed_lines.join(feed_files.select("file_name"), "file_name", "left_semi")
    arrived = with_normalized_day(listed_rows(feed_files, lines)).groupBy("date", "arrived_at").agg(
        F.count(F.lit(1)).alias("rows"), money_total(F.col("sales_amount")).alias("amount")
    )
    before = stored.select(
        F.col("date").alias("stored_date"), F.col("transactions").alias("previous_transactions"),
        F.col("total").alias("previous_total"), "loaded_until",
    )
    fresh = arrived.join(before, arrived["date"].eqNullSafe(before["stored_date"]), "left").where(
        F.col("loaded_until").isNull() | (F.col("arrived_at") > F.col("loaded_until"))
    )
    added = fresh.groupBy("date").agg(
        F.coalesce(F.max("previous_transactions"), F.lit(0)).alias("previous_transactions"),
        F.sum("rows").alias("rows"),
        F.max("previous_total").alias("previous_total"),
        add_totals(F.col("amount")).alias("amount"),
        F.max("arrived_at").alias("loaded_until"),
    )
    total = total_of_both(F.col("previous_total"), F.col("amount"))
    changed = saved(
        added.withColumn("transactions", F.col("previous_transactions") + F.col("rows")).withColumn("total", total), "changed-days"
    )
    days = changed.select("transactions", money_value(F.col("total")).alias("sales"), "total", "loaded_until", "date")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table)
    return changed.select(
        "date", "previous_transactions", "transactions",
        money_value(F.col("previous_total")).alias("previous_sales"), money_value(F.col("total")).alias("sales"),
    )
