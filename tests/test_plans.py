"""Physical plans: filters reach the scan, top-k avoids a full sort, the report
reads the table once, and the core jobs run without Python workers."""

from __future__ import annotations

import pytest

from ledgerline.operators import quality
from ledgerline.plans import feed_jobs, sales_jobs
from ledgerline.sources.tables import read_sales


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_threshold_pushed_to_parquet_scan(spark, sf001):
    text = formatted(sales_jobs.high_value_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(sales_amount), GreaterThanOrEqual(sales_amount,1000.0)]" in text


def test_column_pruning(spark, sf001):
    text = formatted(sales_jobs.category_summary(spark, sf001))
    assert "ReadSchema: struct<category:string,sales_amount:double,quantity:int>" in text


def test_top_products_is_a_top_k(spark, sf001):
    p = plan(sales_jobs.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_report_reads_the_table_once(spark, sf001):
    p = plan(sales_jobs.insights_report(spark, sf001))
    assert p.count("FileScan parquet") == 1
    assert "Expand" in p


def test_partial_aggregation_before_shuffle(spark, sf001):
    p = plan(sales_jobs.product_performance(spark, sf001))
    assert p.count("HashAggregate") >= 2 and "Exchange hashpartitioning(product_id" in p


@pytest.mark.parametrize(
    "job",
    [
        sales_jobs.category_performance, sales_jobs.daily_trends, sales_jobs.insights_report,
        sales_jobs.amount_box_stats, sales_jobs.quantity_vs_amount, sales_jobs.performance_dashboard,
        feed_jobs.csv_scan, feed_jobs.load_quarantine, feed_jobs.trend_job,
    ],
)
def test_no_python_in_core_jobs(spark, sf001, job):
    p = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def test_normalization_has_no_session_zone_dependence(spark, sf001):
    p = plan(sales_jobs.daily_trends(spark, sf001))
    assert "from_utc_timestamp" not in p and "to_utc_timestamp" not in p


def test_a_stream_batch_is_parsed_without_joins_or_shuffles(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerline.sources.tables import read_feed_files, read_feed_lines
    from ledgerline.streaming.feed_stream import arriving_rows

    batch = read_feed_files(spark, sf001).limit(1).collect()[0]
    lines = read_feed_lines(spark, sf001).where(F.col("file_name") == batch.file_name)
    rows = arriving_rows(lines.withColumn("arrived_at", F.lit(batch.arrived_at)))
    text = plan(rows)
    assert "Join" not in text and "Exchange" not in text and text.count("FileScan parquet") == 1
    assert {r.file_name for r in rows.select("file_name").distinct().collect()} == {batch.file_name}


def test_amount_filter_runs_before_day_normalization(spark, sf001):
    text = formatted(sales_jobs.high_value_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(sales_amount), GreaterThanOrEqual(sales_amount,1000.0)]" in text


def test_day_filters_do_not_repeat_the_normalization(spark, sf001):
    p = plan(sales_jobs.cumulative_daily_sales(spark, sf001))
    assert p.count("regexp_replace") <= 2


def test_lines_take_the_carriage_return_pattern_only_if_they_end_in_one(spark, sf001):
    p = plan(feed_jobs.csv_scan(spark, sf001))
    assert p.count("regexp_replace(line") == 1 and "WHEN EndsWith(line" in p


def test_copies_are_counted_in_tasks_of_bounded_size(spark, sf001):
    sales = read_sales(spark, sf001)
    p = plan(quality.duplicate_records(sales, rows_per_task=sales.count() // 7))
    dealt_out = p.index("Exchange hashpartitioning")
    assert ", 8), REPARTITION_BY_NUM" in p[dealt_out:]
    assert "HashAggregate" not in p[dealt_out:]  # no task gathers the different rows of all it reads


def scans(df) -> int:
    return plan(df).split("== Initial Plan ==")[0].count("FileScan parquet")


def test_tables_are_read_no_more_than_needed(spark, sf001):
    assert scans(sales_jobs.heavy_hitter_products(spark, sf001)) == 1
    assert scans(sales_jobs.category_day_cube(spark, sf001)) == 1
    assert scans(sales_jobs.performance_dashboard(spark, sf001)) == 2


@pytest.mark.parametrize("job", [sales_jobs.amount_outliers, sales_jobs.transaction_anomaly_scores])
def test_transactions_are_not_shuffled_by_category(spark, sf001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # below the size of the transaction table, above that of a table with a row per category
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
        assert "Exchange hashpartitioning" not in plan(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_side_tables_lie_in_the_target_folder(spark, sf001, tmp_path):
    def rows(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    loaded = feed_jobs.export_parquet(spark, sf001)
    report = feed_jobs.analyze_job(spark, sf001, target=f"{tmp_path}/analysis").first()
    assert rows("analysis/row_count").first()[0] == report.total_transactions == loaded.count()
    assert rows("analysis/category_performance").count() == loaded.select("category").distinct().count()
    assert rows("analysis/top_products").count() == 10
    high = loaded.where("sales_amount >= 1000").count()
    assert rows("analysis/high_value_rows").count() == high
    feed_jobs.script_summary_job(spark, sf001, target=f"{tmp_path}/script")
    assert rows("script/high_value_sales").count() == high
    feed_jobs.dashboard_job(spark, sf001, target=f"{tmp_path}/dashboard")
    used = loaded.where("category is not null and quantity is not null and sales_amount is not null")
    grid = rows("dashboard/grid")
    assert grid.agg({"transactions": "sum"}).first()[0] == used.count()
    # the chart table holds the same grid, with a column for each of its two bins
    figures = feed_jobs.visualize_job(spark, sf001)
    cells = figures.where("panel = 'quantity_vs_amount'").selectExpr("label", "bin", "second_bin", "cast(value as long)")
    assert set(map(tuple, cells.collect())) == set(map(tuple, grid.collect()))
    assert {r[0] for r in figures.select("figure").distinct().collect()} == {"distribution", "trend", "dashboard"}
