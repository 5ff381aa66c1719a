"""Queries without an exact SQL statement, checked against brute force, bounds
or invariants."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import sketches, summaries
from ledgerline.plans import feed_jobs, sales_jobs
from ledgerline.sources.schema import SALES_SCHEMA
from ledgerline.sources.tables import read_sales


@pytest.fixture(scope="module")
def sales_rows(spark, sf001):
    return read_sales(spark, sf001).collect()


def _finite(x):
    return x is not None and math.isfinite(x)


def test_approx_quartiles_within_rank_error(spark, sf001, sales_rows):
    got = {r.category: r for r in sales_jobs.approx_amount_box_stats(spark, sf001).collect()}
    values = {}
    for r in sales_rows:
        if r.category is not None and _finite(r.sales_amount):
            values.setdefault(r.category, []).append(r.sales_amount)
    assert set(got) == set(values)
    for cat, xs in values.items():
        n = len(xs)
        assert got[cat].n == n
        for p, v in ((0.25, got[cat].q1), (0.5, got[cat].median), (0.75, got[cat].q3)):
            below = sum(x < v for x in xs)
            at_or_below = sum(x <= v for x in xs)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n
        assert got[cat].q1 <= got[cat].median <= got[cat].q3


def test_approx_distinct_within_five_percent(spark, sf001, sales_rows):
    exact = {}
    for r in sales_rows:
        exact.setdefault(r.category, set())
        if r.product_id is not None:
            exact[r.category].add(r.product_id)
    for r in sales_jobs.approx_distinct_products(spark, sf001).collect():
        e = len(exact[r.category])
        assert abs(r.distinct_products - e) <= math.ceil(0.05 * e)


def test_approx_daily_median_within_rank_error(spark, sf001):
    days = summaries.with_days(read_sales(spark, sf001)).collect()
    per = {}
    for r in days:
        if r.date is not None and _finite(r.sales_amount):
            per.setdefault(r.date, []).append(r.sales_amount)
    got = sales_jobs.approx_daily_median_amount(spark, sf001).collect()
    assert len(got) == len(per)
    for r in got:
        xs = per[r.date]
        n = len(xs)
        assert r.n == n
        assert sum(x < r.median for x in xs) <= n / 2 + 0.01 * n + 1
        assert sum(x <= r.median for x in xs) >= n / 2 - 0.01 * n - 1


def test_heavy_hitters_against_exact_counts(spark, sf001, sales_rows):
    n = len(sales_rows)
    counts = Counter(r.product_id for r in sales_rows if r.product_id is not None)
    got = {r.product_id: r for r in sales_jobs.heavy_hitter_products(spark, sf001).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r.transactions - counts[pid]) <= 0.001 * n
        assert r.share_pct == pytest.approx(100.0 * r.transactions / n)


def test_heavy_hitters_with_few_counters(spark):
    # Made-up rows: one product holds a third of them, many products appear once.
    rows = [("HOT", "a", 1.0, 1, "2024-01-01")] * 400 + [(f"P{i}", "a", 1.0, 1, "2024-01-01") for i in range(800)]
    df = spark.createDataFrame(rows, SALES_SCHEMA).repartition(4)
    got = {r.product_id: r.transactions for r in sketches.heavy_hitter_products(df, counters=50).collect()}
    assert set(got) == {"HOT"}
    assert abs(got["HOT"] - 400) <= 1200 / 51


def test_scatter_sample_is_a_subset_of_the_right_size(spark, sf001, sales_rows):
    used = Counter(
        (r.category, r.quantity, r.sales_amount)
        for r in sales_rows
        if r.category is not None and r.quantity is not None and _finite(r.sales_amount)
    )
    m = sum(used.values())
    sample = Counter(tuple(r) for r in sales_jobs.scatter_sample(spark, sf001).collect())
    for row, k in sample.items():
        assert k <= used[row]
    total = sum(sample.values())
    assert abs(total - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1


def test_pivot_matches_long_table(spark, sf001, tmp_path):
    wide = sales_jobs.category_month_pivot(spark, sf001)
    wide.write.parquet(str(tmp_path / "wide"))
    long = sales_jobs.monthly_category_sales(spark, sf001).collect()
    assert len(wide.columns) == 1 + len({r.category for r in long})
    values = sorted(v for row in wide.collect() for v in row[1:] if v is not None)
    assert values == sorted(r.total_sales for r in long if r.total_sales is not None)


def test_pivot_columns_that_differ_in_case_only(spark):
    rows = [("p", c, float(2**i), 1, "2024-01-01") for i, c in enumerate(["Apparel", "apparel", None, "null", "Month", "a,b"])]
    wide = summaries.category_month_pivot(spark.createDataFrame(rows, SALES_SCHEMA))
    names = dict(zip(wide.columns[1:], wide.first()[1:]))
    assert names == {"Apparel": 1.0, "Month (2)": 16.0, "a,b": 32.0, "apparel (2)": 2.0, "null": 8.0, "null (2)": 4.0}


def test_segments_cover_every_product_once(spark, sf001):
    seg = sales_jobs.product_segments(spark, sf001)
    products = sales_jobs.product_performance(spark, sf001)
    assert seg.count() == products.count()
    assert seg.select("product_id", "category").distinct().count() == products.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3}
    means = seg.groupBy("segment").agg(F.avg("total_sales").alias("m")).orderBy("segment").collect()
    assert [r.m for r in means] == sorted([r.m for r in means], reverse=True)


def test_forecast_follows_the_data(spark, sf001):
    fc = sales_jobs.daily_revenue_forecast(spark, sf001)
    last = sales_jobs.date_range(spark, sf001).first().date_end
    rows = fc.collect()
    cats = {r.category for r in rows}
    assert len(rows) == 14 * len(cats)
    assert min(r.date for r in rows) > last


def test_distribution_tables_agree_with_operators(spark, sf001):
    from ledgerline.operators import distributions
    from ledgerline.sources.feed import load_feed
    from ledgerline.sources.tables import read_feed_lines

    loaded = load_feed(read_feed_lines(spark, sf001))
    long = feed_jobs.distribution_tables(loaded)
    box = {r.category: r.q3 for r in distributions.amount_box_stats(loaded).collect()}
    got = {r.label: r.value for r in long.where("panel = 'amount_box' AND measure = 'q3'").collect()}
    assert got == box
    hist = long.where("panel = 'quantity_histogram' AND measure = 'transactions'").agg(F.sum("value")).first()[0]
    assert hist == loaded.where(F.col("quantity").isNotNull()).count()


def test_no_registered_job_reads_a_fixed_folder():
    root = os.path.join(os.path.dirname(__file__), "..", "ledgerline")
    for dirpath, _, names in os.walk(root):
        for name in names:
            if name.endswith(".py"):
                with open(os.path.join(dirpath, name)) as fh:
                    assert "/root/testdata" not in fh.read()
