"""The project's small example tables and edge cases, with expected values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import distributions, quality, ranking, reports, summaries
from ledgerline.sources.schema import SALES_SCHEMA

SAMPLE = [
    ("P001", "Electronics", 1500.0, 2, "2024-01-01"),
    ("P002", "Electronics", 800.0, 1, "2024-01-02"),
    ("P003", "Clothing", 1200.0, 3, "2024-01-03"),
    ("P004", "Clothing", 500.0, 1, "2024-01-04"),
    ("P005", "Electronics", 2000.0, 1, "2024-01-05"),
    ("P006", "Books", 300.0, 5, "2024-01-06"),
    ("P007", "Electronics", 750.0, 2, "2024-01-07"),
    ("P008", "Clothing", 1800.0, 4, "2024-01-08"),
    ("P009", "Books", 450.0, 3, "2024-01-09"),
    ("P010", "Electronics", 1100.0, 1, "2024-01-10"),
    ("P011", "Clothing", 650.0, 2, "2024-01-11"),
    ("P012", "Books", 200.0, 4, "2024-01-12"),
    ("P013", "Electronics", 2500.0, 1, "2024-01-13"),
    ("P014", "Clothing", 900.0, 3, "2024-01-14"),
    ("P015", "Books", 350.0, 2, "2024-01-15"),
]


@pytest.fixture(scope="module")
def sales(spark):
    def make(n):
        return spark.createDataFrame(SAMPLE[:n], SALES_SCHEMA)

    return make


def test_category_performance_six_rows(sales):
    rows = summaries.category_performance(sales(6)).collect()
    assert [r.category for r in rows] == ["Electronics", "Clothing", "Books"]
    e = rows[0]
    assert (e.total_transactions, e.total_quantity, e.total_sales) == (3, 4, 4300.0)
    assert e.avg_sales_amount == pytest.approx(1433.3333333)
    assert e.avg_quantity_per_transaction == pytest.approx(4 / 3)


def test_category_performance_fifteen_rows(sales):
    rows = summaries.category_performance(sales(15)).collect()
    got = [(r.category, r.total_transactions, r.total_quantity, r.total_sales) for r in rows]
    assert got == [("Electronics", 6, 8, 8650.0), ("Clothing", 5, 13, 5050.0), ("Books", 4, 14, 1300.0)]


@pytest.mark.parametrize(
    "n,expected",
    [
        (0, (0, 0.0, 0, 0.0, "N/A", 0.0, "N/A", 0.0, "N/A", "N/A", "N/A", 0.0)),
        (6, (6, 6300.0, 13, 1050.0, "Electronics", 4300.0, "P005", 2000.0, "2024-01-01", "2024-01-06", "2024-01-05", 2000.0)),
        (10, (10, 10400.0, 23, 1040.0, "Electronics", 6150.0, "P005", 2000.0, "2024-01-01", "2024-01-10", "2024-01-05", 2000.0)),
        (15, (15, 15000.0, 35, 1000.0, "Electronics", 8650.0, "P013", 2500.0, "2024-01-01", "2024-01-15", "2024-01-13", 2500.0)),
    ],
)
def test_insights_report(sales, n, expected):
    rows = reports.insights_report(sales(n)).collect()
    assert len(rows) == 1
    assert tuple(rows[0]) == expected


def test_high_value_sales_threshold_is_inclusive(sales):
    at_1000 = [r.product_id for r in ranking.high_value_sales(sales(6)).collect()]
    at_1500 = [r.product_id for r in ranking.high_value_sales(sales(6), 1500.0).collect()]
    assert at_1000 == ["P005", "P001", "P003"]
    assert at_1500 == ["P005", "P001"]
    assert [r.product_id for r in ranking.high_value_sales(sales(15)).collect()] == [
        "P013", "P005", "P008", "P001", "P003", "P010"
    ]


def test_top_products(sales):
    assert [r.product_id for r in ranking.top_products(sales(10), 5).collect()] == ["P005", "P008", "P001", "P003", "P010"]
    assert ranking.top_products(sales(10), 3).count() == 3


def test_formatted_shares(sales):
    from ledgerline.operators.reports import formatted_shares

    got = [(r.category, r.share_pct) for r in formatted_shares(sales(15)).collect()]
    assert got == [("Electronics", "57.67%"), ("Clothing", "33.67%"), ("Books", "8.67%")]


def test_box_stats_sample(sales):
    rows = {r.category: r for r in distributions.amount_box_stats(sales(15)).collect()}
    want = {
        "Books": (200, 275, 325, 375, 450),
        "Clothing": (500, 650, 900, 1200, 1800),
        "Electronics": (750, 875, 1300, 1875, 2500),
    }
    for cat, (wl, q1, med, q3, wh) in want.items():
        r = rows[cat]
        assert (r.whisker_low, r.q1, r.median, r.q3, r.whisker_high, r.outliers) == (wl, q1, med, q3, wh, 0)


def test_histograms_sample(sales):
    q = {r.bin: r.transactions for r in distributions.quantity_histogram(sales(15)).collect()}
    assert {b: c for b, c in q.items() if c} == {1: 5, 6: 4, 11: 3, 16: 2, 20: 1}
    a = {r.bin: r.transactions for r in distributions.amount_histogram(sales(15)).collect()}
    assert {b: c for b, c in a.items() if c} == {1: 2, 3: 2, 2: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 12: 1, 14: 1, 16: 1, 20: 1}
    assert len(q) == len(a) == 20


EDGE = [
    ("A", "X", 100.0, 1, "2024-02-01"),
    ("A", "Y", 100.0, 2, "2024-02-02"),
    ("B", "X", None, 3, "2024-02-01"),
    ("C", None, 50.0, None, "2024-02-04"),
    ("D", "Z", None, 1, "2024-02-05"),
    ("E", "W", -20.0, 1, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, SALES_SCHEMA)


def test_edge_category_order_and_nulls(edge):
    rows = summaries.category_performance(edge).collect()
    assert [(r.category, r.total_sales) for r in rows] == [("X", 100.0), ("Y", 100.0), (None, 50.0), ("W", -20.0), ("Z", None)]
    x = rows[0]
    assert x.total_transactions == 2 and x.avg_sales_amount == 100.0


def test_edge_report(edge):
    r = reports.insights_report(edge).first()
    assert (r.total_transactions, r.total_sales, r.total_quantity) == (6, 230.0, 8)
    assert r.avg_sales_per_transaction == pytest.approx(230 / 6)
    assert (r.top_category, r.top_product, r.top_product_sales) == ("X", "A", 100.0)
    assert (r.peak_sales_day, r.date_start, r.date_end) == ("2024-02-01", "2024-02-01", "2024-02-05")


def test_edge_share_leaves_out_null_category(edge):
    rows = summaries.category_share(edge).collect()
    assert [(r.category, r.total_sales) for r in rows] == [("X", 100.0), ("Y", 100.0), ("Z", 0.0), ("W", -20.0)]
    assert sum(r.share_pct for r in rows) == pytest.approx(100.0)


def test_box_whiskers_and_outliers(spark):
    amounts = [("U", a) for a in (1, 2, 3, 4, 100)] + [("V", a) for a in (1, 1, 1, 100)] + [("K", 5), ("K", 5)]
    df = spark.createDataFrame(
        [("p", c, float(a), 1, "2024-01-01") for c, a in amounts], SALES_SCHEMA
    )
    rows = {r.category: r for r in distributions.amount_box_stats(df).collect()}
    assert (rows["U"].q1, rows["U"].median, rows["U"].q3, rows["U"].whisker_low, rows["U"].whisker_high, rows["U"].outliers) == (2, 3, 4, 1, 4, 1)
    assert (rows["V"].q1, rows["V"].median, rows["V"].q3, rows["V"].whisker_low, rows["V"].whisker_high, rows["V"].outliers) == (1, 1, 25.75, 1, 25.75, 1)
    assert (rows["K"].q1, rows["K"].whisker_high, rows["K"].outliers) == (5, 5, 0)
    outliers = distributions.amount_outliers(df).collect()
    assert sorted((r.category, r.sales_amount) for r in outliers) == [("U", 100.0), ("V", 100.0)]
    k = {r.bin: r.transactions for r in distributions.amount_histogram(df.where(F.col("category") == "K")).collect()}
    assert k[11] == 2 and sum(k.values()) == 2


@pytest.mark.parametrize("rows_per_task", [3, quality.ROWS_PER_TASK])
def test_duplicate_records(spark, rows_per_task):
    # made up: rows of nulls, a zero with and without a sign, rows that differ in a blank or in which column is null, a row that crowds the table
    rows = [(None,) * 5] * 2 + [("P1", "c", 0.0, 1, "d"), ("P1", "c", -0.0, 1, "d")] + [("P1", "c", float("nan"), 1, "d")] * 2
    rows += [("P2", "c", 1.0, 1, "d"), ("P2 ", "c", 1.0, 1, "d"), ("x", None, 1.0, 1, "d"), (None, "x", 1.0, 1, "d")]
    rows += [("P3", "c", 1.0, None, "")] * 40 + SAMPLE
    found = quality.duplicate_records(spark.createDataFrame(rows, SALES_SCHEMA).repartition(3), rows_per_task).collect()
    assert sorted((str(r.product_id), str(r.sales_amount), r.copies) for r in found) == [
        ("None", "None", 2), ("P1", "0.0", 2), ("P1", "nan", 2), ("P3", "1.0", 40),
    ]
    assert quality.duplicate_records(spark.createDataFrame([], SALES_SCHEMA), rows_per_task).collect() == []


def test_empty_input(spark):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    assert summaries.category_performance(empty).count() == 0
    assert reports.sales_totals(empty).first() == (0, 0.0, 0, 0.0)
    assert reports.date_range(empty).first() == ("N/A", "N/A")
    assert ranking.peak_sales_day(empty).first() == ("N/A", 0.0)
    cube = reports.category_day_cube(empty).collect()
    assert [(r.level, r.transactions) for r in cube] == [("all", 0)]
    assert distributions.quantity_histogram(empty).count() == 0


def test_results_do_not_depend_on_partitioning(sales, spark):
    import random

    random.seed(3)
    rows = [(f"P{random.randint(1, 30)}", random.choice(["a", "b", "c"]), round(random.uniform(-50, 900), 2),
             random.randint(1, 9), f"2024-01-{random.randint(1, 28):02d}") for _ in range(3000)]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    one = reports.insights_report(df.coalesce(1)).collect()
    many = reports.insights_report(df.repartition(7)).collect()
    assert one == many
    assert summaries.category_performance(df.coalesce(1)).collect() == summaries.category_performance(df.repartition(5)).collect()


def test_quantiles_and_pareto_do_not_depend_on_partitioning(spark):
    import random

    from ledgerline.operators.ranking import revenue_pareto

    random.seed(11)
    rows = [(f"P{random.randint(1, 60)}", random.choice(["a", "b", "c", None]), round(random.uniform(-20, 500), 2),
             random.randint(1, 5), "2024-01-02") for _ in range(4000)]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        box3 = sorted(map(tuple, distributions.amount_box_stats(df.coalesce(1)).collect()))
        par3 = [tuple(r) for r in revenue_pareto(df.coalesce(1)).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        box13 = sorted(map(tuple, distributions.amount_box_stats(df.repartition(9)).collect()))
        par13 = [tuple(r) for r in revenue_pareto(df.repartition(9)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert box3 == box13
    assert par3 == par13
    # Brute force: the quartiles by the interpolation rule, per category.
    import math

    for cat, n, q1, med, q3, *_ in box3:
        xs = sorted(r[2] for r in rows if r[1] == cat)
        assert n == len(xs)
        for p, v in ((0.25, q1), (0.5, med), (0.75, q3)):
            h = (n - 1) * p
            lo, hi = xs[math.floor(h)], xs[math.ceil(h)]
            assert v == pytest.approx(lo + (h - math.floor(h)) * (hi - lo))
