"""Reading the stored tables: one Parquet data set per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schema import SALES_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded transactions, in the five-column sales schema."""
    return read_table(spark, folder, "sale_records").select(*SALES_COLUMNS)


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")
