"""Jobs that keep or write tables of their own, and the forecast held to known days."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.daily_table import STORED, update_daily_table
from ledgerline.operators.timeseries import daily_revenue_forecast, forecast_accuracy
from ledgerline.plans import feed_jobs


def test_daily_table_takes_each_file_once(spark, tmp_path):
    noon = dt.datetime(2024, 3, 1, 12)
    files = spark.createDataFrame(
        [("a", noon, "web"), ("b", noon + dt.timedelta(days=1), None)], "file_name string, arrived_at timestamp, source string"
    )
    rows = [("a", "p,c,2.5,1,2024-02-01"), ("a", "p,c,oops,1,2024-02-02"), ("b", "p,c,4,1,2024-02-02"), ("b", "p,c,,1,soon")]
    lines = [(name, i + 2, line) for i, (name, line) in enumerate(rows)]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    table = f"{tmp_path}/daily"

    def stored():
        found = spark.read.schema(STORED).parquet(table).select("date", "transactions", "sales").collect()
        return {r.date: (r.transactions, None if r.sales is None else float(r.sales)) for r in found}

    update_daily_table(files.where("file_name = 'a'"), lines, table)
    assert stored() == {"2024-02-01": (1, 2.5), "2024-02-02": (1, None)}
    changed = update_daily_table(files, lines, table, F.lit(noon))
    assert {tuple(r) for r in changed.collect()} == {("2024-02-02", 1, 2, None, 4.0), (None, 0, 1, None, None)}
    after = {"2024-02-01": (1, 2.5), "2024-02-02": (2, 4.0), None: (1, None)}
    assert stored() == after
    # the same files again, even with all of them taken for new, change nothing
    assert update_daily_table(files, lines, table, F.lit(dt.datetime(2000, 1, 1))).count() == 0
    assert stored() == after


def test_full_run_writes_and_replaces_its_tables(spark, sf0001, tmp_path):
    with pytest.raises(ValueError):
        feed_jobs.full_run_job(spark, sf0001, f"{tmp_path}/run", "xml")
    assert not (tmp_path / "run").exists()
    for name in ("JSON", "csv"):
        written = {r.table_name: r for r in feed_jobs.full_run_job(spark, sf0001, f"{tmp_path}/run", name).collect()}
    assert len(written) == 9
    rows = feed_jobs.csv_scan(spark, sf0001).count()
    assert written["sales_data"].row_count == rows == spark.read.csv(written["sales_data"].path, header=True).count()
    assert written["insights_report"].row_count == 1 and written["top_products"].row_count == 10
    for name, row in written.items():
        if name != "sales_data":
            assert spark.read.parquet(row.path).count() == row.row_count


def test_clean_load_sets_faulty_lines_apart(spark, sf001, tmp_path):
    sales = feed_jobs.clean_sales_load(spark, sf001, f"{tmp_path}/clean")
    assert sales.columns == ["file_name", "line_no", "product_id", "category", "sales_amount", "quantity", "date"]
    assert sales.dropna().count() == sales.count() > 0
    assert spark.read.parquet(f"{tmp_path}/clean/quarantine").where("problems = ''").count() == 0


def test_forecast_is_held_to_days_it_has_not_seen(spark):
    start = dt.date(2024, 1, 1)

    def days(last_amount):
        # a plain upward line with no noise, in a named and in the null category; the last 14 days vary
        rows = [(c, 10.0 * i if i < 40 else last_amount, str(start + dt.timedelta(days=i))) for i in range(54) for c in ("x", None)]
        return spark.createDataFrame(rows, "category string, sales_amount double, date string").selectExpr(
            "'p' as product_id", "category", "sales_amount", "1 as quantity", "date"
        )

    for amount in (0.0, 1000.0):
        found = {r.category: r for r in forecast_accuracy(days(amount)).collect()}
        assert set(found) == {"x", None}
        ahead = 10.0 * np.arange(40, 54)
        for row in found.values():
            assert row.days == 14
            assert row.forecast_error == pytest.approx(np.abs(amount - ahead).mean(), abs=1e-3)
            assert row.average_error == pytest.approx(abs(amount - 195.0))
    history = days(0.0).where("date < '2024-02-10'")
    ahead = daily_revenue_forecast(history).where("category is null").orderBy("date").collect()
    assert [round(r.forecast_sales) for r in ahead] == [10 * i for i in range(40, 54)]
