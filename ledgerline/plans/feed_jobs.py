"""Jobs over the dropped CSV files (feed_lines, feed_files).

The runs mirror the project's command-line actions: analysis, charts data and
export. A run that produces several tables parses the text lines once: the
loaded table is written as Parquet below the shared folder and every output
reads that copy (column-pruned, and safe from executor loss), instead of
parsing the text again for each table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import daily_table, deliveries, distributions, feeds, ranking, recovery, reports, summaries
from ledgerline.saved import saved
from ledgerline.session import shared_folder
from ledgerline.sources import sinks
from ledgerline.sources.feed import checked_lines, data_lines, load_feed, quarantine, scan_feed, skipped_first_lines
from ledgerline.sources.tables import read_feed_files, read_feed_lines


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"


def stage_loaded(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse and normalize the dropped files once into Parquet; return that table."""
    target = _run_folder(spark, "loaded") + "/sales"
    load_feed(read_feed_lines(spark, folder), strict).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# -- loading and export -----------------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_feed(read_feed_lines(spark, folder))


def load_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quarantined lines, written apart from the loaded table (Parquet at `target`)."""
    bad = quarantine(read_feed_lines(spark, folder))
    target = target or _run_folder(spark, "quarantine")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def export_loaded(spark: SparkSession, folder: str, format_name: str, target: str | None = None) -> DataFrame:
    """The export run: check the format, load, write the whole table, count rows.

    Returns the written table read back with the five-column schema (the same
    rows as the loaded table), so using the result does not parse the lines
    again.
    """
    sinks.check_format(format_name)
    loaded = load_feed(read_feed_lines(spark, folder))
    target = target or _run_folder(spark, "export") + "/sales_data"
    sinks.export(loaded, target, format_name)
    return sinks.read_export(spark, target, format_name)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    return export_loaded(spark, folder, "csv")


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    return export_loaded(spark, folder, "json")


def export_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return export_loaded(spark, folder, "parquet")


def export_by_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the loaded table as Parquet partitioned by day; return it read back."""
    target = target or _run_folder(spark, "by_day") + "/sales_by_day"
    sinks.export_by_day(load_feed(read_feed_lines(spark, folder)), target)
    return sinks.read_by_day(spark, target)


def clean_sales_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The trusted sales table: no repeated deliveries, no faulty lines, every line accounted for.

    Below `target` (a new folder of the shared one unless given) it writes the tables
    skipped_files (deliveries that repeat an earlier file), quarantine (faulty lines of the
    other files and why) and sales, which it returns. It fails if their lines don't add up
    to the data lines.
    """
    files, lines = read_feed_files(spark, folder), read_feed_lines(spark, folder)
    out = target or _run_folder(spark, "clean")
    feeds.redelivered_files(files, lines).write.parquet(f"{out}/skipped_files")
    repeated = spark.read.parquet(f"{out}/skipped_files").select("file_name").distinct().withColumn("repeated", F.lit(True))
    checked = saved(checked_lines(lines).join(repeated, "file_name", "left"), "checked-lines")
    first = checked.where("repeated is null")
    first.where("problems != ''").select("file_name", "line_no", "line", "problems").write.parquet(f"{out}/quarantine")
    first.where("problems = ''").drop("line", "problems", "repeated").write.parquet(f"{out}/sales")
    sales = spark.read.parquet(f"{out}/sales")
    found = sales.count(), spark.read.parquet(f"{out}/quarantine").count(), checked.where("repeated").count()
    expected = data_lines(lines).count()
    if sum(found) != expected:
        raise RuntimeError(f"{expected} data lines, but loaded, quarantined and skipped are {found}")
    return sales


def lost_sales_recovery(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Sales lost to faulty values or as a file's first line, read again more leniently.

    Repeated deliveries are left out. Below `target` (a new folder of the shared one unless
    given) it writes the tables recovered and unresolved, and returns both together.
    """
    lines = read_feed_lines(spark, folder)
    repeated = saved(feeds.redelivered_files(read_feed_files(spark, folder), lines).select("file_name").distinct(), "repeated-files")
    out = target or _run_folder(spark, "recovery")
    found = saved(recovery.recovered_lines(lines.join(repeated, "file_name", "left_anti")), "lost-lines")
    found.where("unresolved is null").drop("unresolved").write.parquet(f"{out}/recovered")
    found.where("unresolved is not null").write.parquet(f"{out}/unresolved")
    return found


def daily_refresh_job(spark: SparkSession, folder: str, table: str | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Update the stored daily sales at `table` with files that arrived after `since`; returns the changed days.

    `since` is 30 days before the latest arrival unless given. Without `table`, one is first
    made below the shared folder from the files up to then.
    """
    files, lines = read_feed_files(spark, folder), read_feed_lines(spark, folder)
    if since is None:
        latest = files.agg(F.unix_micros(F.max("arrived_at"))).first()[0] or 0
        moment = F.timestamp_micros(F.lit(latest - 30 * 86_400_000_000))
    else:
        moment = F.lit(since)
    if table is None:
        table = _run_folder(spark, "daily") + "/sales"
        daily_table.update_daily_table(files.where(F.col("arrived_at") <= moment), lines, table)
    return daily_table.update_daily_table(files, lines, table, moment)


# -- the analysis run ---------------------------------------------------------------


@dataclass
class AnalysisRun:
    """Everything the analysis run produces over one load."""

    row_count: int
    category_performance: DataFrame
    top_products: DataFrame
    high_value_rows: DataFrame
    report: DataFrame


def analyze(loaded: DataFrame, threshold: float = 1000.0, top_n: int = 10) -> AnalysisRun:
    """Count rows, rank categories and products, list high-value rows, build the report."""
    return AnalysisRun(
        row_count=reports.record_count(loaded).first()[0],
        category_performance=summaries.category_performance(loaded),
        top_products=ranking.top_products(loaded, top_n),
        high_value_rows=ranking.high_value_filter(loaded, threshold),
        report=reports.insights_report(loaded),
    )


def analyze_job(
    spark: SparkSession, folder: str, threshold: float = 1000.0, top_n: int = 10, target: str | None = None
) -> DataFrame:
    """The default analysis run.

    Below `target` (a new folder of the shared one unless given) it writes the tables
    row_count, category_performance, top_products and high_value_rows.
    """
    loaded = stage_loaded(spark, folder)
    run = analyze(loaded, threshold, top_n)
    out = target or _run_folder(spark, "analysis")
    spark.range(1).select(F.lit(run.row_count).cast("long").alias("row_count")).write.parquet(f"{out}/row_count")
    run.category_performance.write.parquet(f"{out}/category_performance")
    run.top_products.write.parquet(f"{out}/top_products")
    run.high_value_rows.write.parquet(f"{out}/high_value_rows")
    return run.report


def script_summary(scanned: DataFrame, threshold: float = 1000.0) -> tuple[DataFrame, DataFrame]:
    """The demo script's two tables over raw rows: category summary and sorted high-value rows."""
    rows = scanned.select("product_id", "category", "sales_amount", "quantity", "date")
    return summaries.category_summary(rows), ranking.high_value_sales(rows, threshold)


def script_summary_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The category summary over raw rows; writes the table high_value_sales below `target`."""
    summary, high = script_summary(saved(scan_feed(read_feed_lines(spark, folder), keep_lines=False), "scanned"))
    high.write.parquet((target or _run_folder(spark, "script")) + "/high_value_sales")
    return summary


# -- chart data -----------------------------------------------------------------------

# One long layout for every chart panel: which figure and panel, the label
# (category or product), the day, the bin (two in a grid), the measure's name and its value.
CHART_COLUMNS = ["figure", "panel", "label", "date", "bin", "second_bin", "measure", "value"]


def _long(df: DataFrame, figure: str, panel, label, date, bin_, measures: list[str], second_bin=None) -> DataFrame:
    none_s = F.lit(None).cast("string")
    rows = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    ).alias("m")
    return df.select(
        F.lit(figure).alias("figure"),
        (F.lit(panel) if isinstance(panel, str) else panel).alias("panel"),
        (label if label is not None else none_s).alias("label"),
        (date if date is not None else F.lit(None).cast("date")).alias("date"),
        (bin_ if bin_ is not None else F.lit(None).cast("long")).alias("bin"),
        (second_bin if second_bin is not None else F.lit(None).cast("long")).alias("second_bin"),
        rows,
    ).select("figure", "panel", "label", "date", "bin", "second_bin", "m.measure", "m.value")


def distribution_tables(loaded: DataFrame) -> DataFrame:
    """Box statistics by category, both histograms and category shares, long form."""
    box = distributions.amount_box_stats(loaded)
    qh = distributions.quantity_histogram(loaded)
    ah = distributions.amount_histogram(loaded)
    share = summaries.category_share(loaded)
    parts = [
        _long(box, "distribution", "amount_box", F.col("category"), None, None,
              ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]),
        _long(qh, "distribution", "quantity_histogram", None, None, F.col("bin"), ["bin_start", "bin_end", "transactions"]),
        _long(ah, "distribution", "amount_histogram", None, None, F.col("bin"), ["bin_start", "bin_end", "transactions"]),
        _long(share, "distribution", "category_share", F.col("category"), None, None, ["total_sales", "share_pct"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trend_table(loaded: DataFrame) -> DataFrame:
    """Per day ('all') and per day and category ('category'), on a DATE axis.

    One aggregation over two grouping sets reads the loaded rows once.
    """
    from ledgerline.functions.money import money_sum

    g = loaded.groupingSets([["date"], ["date", "category"]], "date", "category").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("transactions"),
        money_sum(F.col("sales_amount")).alias("sales"),
    )
    return g.select(
        F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.lit("category")).alias("level"),
        F.to_date("date", "yyyy-MM-dd").alias("date"),
        "category",
        "transactions",
        "sales",
    )


def trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return trend_table(load_feed(read_feed_lines(spark, folder)))


def distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return distribution_tables(stage_loaded(spark, folder))


def dashboard_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bar panels of the dashboard; writes the quantity-amount table grid below `target`."""
    loaded = stage_loaded(spark, folder)
    distributions.quantity_vs_amount(loaded).write.parquet((target or _run_folder(spark, "dashboard")) + "/grid")
    return reports.performance_dashboard(loaded)


def visualize_tables(loaded: DataFrame) -> DataFrame:
    """The three figures' data over one load, in the long chart layout."""
    trend = trend_table(loaded)
    dash = reports.performance_dashboard(loaded)
    grid = distributions.quantity_vs_amount(loaded)
    parts = [
        distribution_tables(loaded),
        _long(trend.where(F.col("level") == "all"), "trend", "daily", None, F.col("date"), None,
              ["transactions", "sales"]),
        _long(trend.where(F.col("level") == "category"), "trend", "category_daily", F.col("category"),
              F.col("date"), None, ["transactions", "sales"]),
        _long(dash, "dashboard", F.col("panel"), F.col("label"), None, F.col("rank").cast("long"), ["value"]),
        _long(grid, "dashboard", "quantity_vs_amount", F.col("category"), None,
              F.col("quantity_bin"), ["transactions"], F.col("amount_bin")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def visualize_job(spark: SparkSession, folder: str) -> DataFrame:
    return visualize_tables(stage_loaded(spark, folder))


def full_run_job(
    spark: SparkSession, folder: str, target: str | None = None, format_name: str = "csv",
    threshold: float = 1000.0, top_n: int = 10,
) -> DataFrame:
    """Load, analyze, prepare all figures and export in one run; returns what was written where.

    The loaded rows are exported in the given format, all other tables as Parquet, each to a
    folder of its name below `target`, whose earlier content it replaces. An unknown format
    fails before anything is written.
    """
    sinks.check_format(format_name)
    out = target or _run_folder(spark, "full_run")
    loaded = stage_loaded(spark, folder)
    tables = {
        "category_performance": summaries.category_performance(loaded),
        "top_products": ranking.top_products(loaded, top_n),
        "high_value": ranking.high_value_filter(loaded, threshold),
        "insights_report": reports.insights_report(loaded),
        "sales_distribution": distribution_tables(loaded),
        "trend_analysis": trend_table(loaded),
        "performance_dashboard": reports.performance_dashboard(loaded),
        "quantity_vs_amount": distributions.quantity_vs_amount(loaded),
    }
    sinks.export(loaded, f"{out}/sales_data", format_name)
    written = [("sales_data", f"{out}/sales_data", loaded.count())]
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        written.append((name, f"{out}/{name}", spark.read.schema(table.schema).parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(written, "table_name string, path string, row_count long")


# -- landing-folder audits -------------------------------------------------------------


def late_feed_rows(spark: SparkSession, folder: str, max_lag_days: int = 3) -> DataFrame:
    return feeds.late_feed_rows(read_feed_files(spark, folder), read_feed_lines(spark, folder), max_lag_days)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.redelivered_files(read_feed_files(spark, folder), read_feed_lines(spark, folder))


def corrected_deliveries(spark: SparkSession, folder: str, least_overlap: float = 0.8) -> DataFrame:
    return deliveries.corrected_deliveries(read_feed_files(spark, folder), read_feed_lines(spark, folder), least_overlap)


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_file_summary(read_feed_files(spark, folder), read_feed_lines(spark, folder))


def skipped_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    return skipped_first_lines(read_feed_lines(spark, folder))


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.unreadable_values(read_feed_lines(spark, folder))


def source_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.source_daily_sales(read_feed_files(spark, folder), read_feed_lines(spark, folder))
