"""Writing tables out: exports, the saved report and the day-partitioned copy.

Every sink writes with Spark's own writers, task by task, so nothing passes
through the driver. Rows are counted while they are written (an Observation on
the written plan), so counting costs no second pass over the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.sources.schema import SALES_SCHEMA

EXPORT_FORMATS = ("csv", "json", "parquet")


def check_format(format_name: str) -> str:
    """The lower-cased format name; ValueError for anything but csv, json, parquet."""
    name = (format_name or "").strip().lower()
    if name not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format: {format_name!r}; use csv, json or parquet")
    return name


def export(df: DataFrame, target: str, format_name: str = "csv", mode: str = "overwrite") -> int:
    """Write the whole table at `target` in the given format and return the row count.

    The format is checked before anything is written. CSV gets a header line and
    keeps surrounding blanks of text values; JSON writes one object per row
    (null fields omitted); Parquet keeps the column types.
    """
    name = check_format(format_name)
    seen = Observation("export")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(name)
    if name == "csv":
        writer = (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(target)
    return int(seen.get["rows"])


def read_export(spark, target: str, format_name: str) -> DataFrame:
    """Read an exported folder back with the five-column schema."""
    name = check_format(format_name)
    reader = spark.read.schema(SALES_SCHEMA)
    if name == "csv":
        reader = (
            reader.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    return reader.format(name).load(target)


def export_by_day(df: DataFrame, target: str, mode: str = "overwrite") -> int:
    """Write Parquet with one sub-folder per `date` value (the null day included).

    Rows are rebalanced by day: Spark puts small days together in a task and splits a
    busy day over several, so a day has few files however many tasks read the input.
    Within a task rows are sorted by day, which keeps one file open at a time. Returns
    the row count.
    """
    seen = Observation("export_by_day")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.hint("rebalance", "date").sortWithinPartitions("date").write.mode(mode).partitionBy("date").parquet(target)
    return int(seen.get["rows"])


def read_by_day(spark, target: str) -> DataFrame:
    """Read a day-partitioned export; the day comes back from the folder names as text."""
    return spark.read.schema(SALES_SCHEMA).parquet(target)


SAVED_REPORT_DDL = (
    "total_transactions BIGINT, total_sales DOUBLE, total_quantity BIGINT, "
    "avg_sales_per_transaction DOUBLE, top_category STRING, top_category_sales DOUBLE, "
    "top_product STRING, top_product_sales DOUBLE, "
    "date_range STRUCT<start: STRING, `end`: STRING>, "
    "peak_sales_day STRING, peak_sales_amount DOUBLE, timestamp TIMESTAMP"
)


def report_record(report: DataFrame, written_at: dt.datetime) -> DataFrame:
    """The insights report as the saved record: date_start and date_end nested
    as date_range{start, end}, plus the moment it was written."""
    cols = [c for c in report.columns if c not in ("date_start", "date_end")]
    at = cols.index("peak_sales_day")
    date_range = F.struct(F.col("date_start").alias("start"), F.col("date_end").alias("end")).alias("date_range")
    ordered = [F.col(c) for c in cols[:at]] + [date_range] + [F.col(c) for c in cols[at:]]
    return report.select(*ordered, F.lit(written_at).cast("timestamp").alias("timestamp"))


def save_report(report: DataFrame, target: str, written_at: dt.datetime | None = None) -> DataFrame:
    """Write the one-row report as a JSON record at `target`, replacing any earlier
    one, and return the record as read back.

    The moment is taken once on the driver (to the millisecond, the precision the
    JSON writer keeps) unless the caller passes one, so the returned row and the
    stored record agree.
    """
    if written_at is None:
        now = dt.datetime.now(dt.timezone.utc)
        written_at = now.replace(microsecond=now.microsecond // 1000 * 1000)
    record = report_record(report, written_at)
    record.coalesce(1).write.mode("overwrite").json(target)
    spark = report.sparkSession
    return spark.read.schema(SAVED_REPORT_DDL).json(target)
