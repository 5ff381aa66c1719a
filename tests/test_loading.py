"""Parsing dropped CSV lines, day normalization, exports and the saved report."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import with_normalized_day
from ledgerline.functions.fields import field_texts, strip_final_cr
from ledgerline.sources import sinks
from ledgerline.sources.feed import load_feed, quarantine, scan_feed
from ledgerline.sources.schema import SALES_SCHEMA

FILE = "landing/web/2024/03/sales_20240305_b1.csv"
LINES = [
    "sku,cat,amount,qty,day",                              # header with other names: skipped
    "P1,Apparel,19.99,2,2024-03-05",
    'P2,"Garden, Patio & Pool",12.5,1,2024-3-5\r',         # quoted comma, final CR
    "P3,Toys,oops,2.0,2024-03-05 23:30:00",                # unreadable amount and quantity
    "P4,Toys,$19.99,1e3,2024-03-05T23:30:00-05:00",
    "P5,Toys,5",                                           # three fields
    "P6,Toys,5,1,2024-03,extra",                           # six fields
    "",                                                    # empty line: skipped
    'P7,"unclosed, quote,1,2024-03-05',                    # quote never closed runs to the end
    "P8 ,toys ,-20,-1,03/05/2024",                         # blanks kept; US date unreadable
    ",,,,",                                                # every field empty
    'P9,"say ""hi""",1.5E2,99999999999,2024-02-30',        # doubled quotes; overflow; impossible day
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(FILE, i + 1, text) for i, text in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_scan_binds_fields_by_position(lines):
    got = {r.line_no: tuple(r)[2:] for r in scan_feed(lines).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 7, 9, 10, 11, 12]
    assert got[2] == ("P1", "Apparel", 19.99, 2, "2024-03-05")
    assert got[3] == ("P2", "Garden, Patio & Pool", 12.5, 1, "2024-3-5")
    assert got[4] == ("P3", "Toys", None, None, "2024-03-05 23:30:00")
    assert got[5] == ("P4", "Toys", None, None, "2024-03-05T23:30:00-05:00")
    assert got[6] == ("P5", "Toys", 5.0, None, None)
    assert got[7] == ("P6", "Toys", 5.0, 1, "2024-03")
    assert got[9] == ("P7", "unclosed, quote,1,2024-03-05", None, None, None)
    assert got[10] == ("P8 ", "toys ", -20.0, -1, "03/05/2024")
    assert got[11] == (None, None, None, None, None)
    assert got[12] == ("P9", 'say "hi"', 150.0, None, "2024-02-30")


def test_loader_normalizes_days(lines):
    days = [r.date for r in load_feed(lines).collect()]
    assert days == ["2024-03-05", "2024-03-05", "2024-03-05", "2024-03-06", None, "2024-03-01", None, None, None, None]


def test_quarantine_names_each_problem(lines):
    got = {r.line_no: r.problems for r in quarantine(lines).collect()}
    assert 2 not in got and 3 not in got
    assert got[4] == "amount,quantity"
    assert got[5] == "amount,quantity"
    assert got[6] == "field_count,missing"
    assert got[7] == "field_count"
    assert got[9] == "field_count,missing"
    assert got[10] == "date"
    assert got[11] == "missing"
    assert got[12] == "quantity,date"
    raw = {r.line_no: r.line for r in quarantine(lines).collect()}
    assert raw[9] == LINES[8]


@pytest.mark.parametrize(
    "text,day",
    [
        ("2024-3-5", "2024-03-05"),
        ("2024-03-05 23:30:00", "2024-03-05"),
        ("2024-03", "2024-03-01"),
        ("2024", "2024-01-01"),
        ("2024-03-05T23:30:00-05:00", "2024-03-06"),
        ("2024-03-05T01:30:00+05:30", "2024-03-04"),
        ("2024-03-05T23:30:00Z", "2024-03-05"),
        (" 2024-03-05 ", "2024-03-05"),
        ("03/05/2024", None),
        ("2024-02-30", None),
        ("2024-13-01", None),
        ("2023-02-29", None),
        ("2024-02-29", "2024-02-29"),
        ("", None),
        (None, None),
        ("2024-03-5 ", "2024-03-05"),
        ("2024-03-5T", None),
        ("2024-03-05x", None),
    ],
)
def test_normalized_day(spark, text, day):
    df = spark.createDataFrame([(text,)], "date string")
    assert with_normalized_day(df).first()[0] == day


def test_normalization_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-05T23:30:00-05:00",), ("2024-03-05 23:30:00",)], "date string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = [r[0] for r in with_normalized_day(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo == ["2024-03-06", "2024-03-05"]


def test_normalizing_twice_changes_nothing(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "sale_records.parquet"))
    once = with_normalized_day(df.select("date")).select("date", F.col("date").alias("once"))
    assert once.count() == df.count()
    assert with_normalized_day(once).where(~F.col("date").eqNullSafe(F.col("once"))).count() == 0


def test_strict_mode_fails_on_unreadable(spark):
    df = spark.createDataFrame([("2024-02-30",)], "date string")
    with pytest.raises(Exception, match="unreadable date"):
        with_normalized_day(df, strict=True).collect()
    ok = spark.createDataFrame([("",), (None,), ("2024-3-5",)], "date string")
    assert [r[0] for r in with_normalized_day(ok, strict=True).collect()] == [None, None, "2024-03-05"]


@pytest.mark.parametrize("fmt", ["csv", "JSON", "Parquet"])
def test_export_round_trip(spark, lines, fmt):
    loaded = load_feed(lines)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sales_data")
    assert sinks.export(loaded, target, fmt) == loaded.count()
    sinks.export(loaded, target, fmt)  # a second run replaces the first
    back = sinks.read_export(spark, target, fmt).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, loaded.collect()), key=str)


def test_unknown_format_fails_before_writing(lines):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sales_data")
    with pytest.raises(ValueError):
        sinks.export(load_feed(lines), target, "xml")
    assert not os.path.exists(target)


def test_export_by_day_round_trip(spark, lines):
    loaded = load_feed(lines)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "by_day")
    sinks.export_by_day(loaded, target)
    folders = sorted(n for n in os.listdir(target) if n.startswith("date="))
    assert "date=__HIVE_DEFAULT_PARTITION__" in folders and "date=2024-03-05" in folders
    back = sinks.read_by_day(spark, target).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, loaded.collect()), key=str)


def test_saved_report_reads_back(spark):
    from ledgerline.operators.reports import insights_report

    df = spark.createDataFrame([("P1", "A", 10.0, 1, "2024-01-02"), ("P2", "B", 5.0, 2, "2024-01-03")], SALES_SCHEMA)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "analysis_results")
    at = dt.datetime(2024, 5, 1, 12, 0, 0)
    saved = sinks.save_report(insights_report(df), target, at).collect()
    assert len(saved) == 1
    r = saved[0]
    assert r.date_range.start == "2024-01-02" and r.date_range.end == "2024-01-03"
    assert r.timestamp == at and r.total_transactions == 2
    again = sinks.save_report(insights_report(df.limit(0)), target, at).collect()
    assert len(again) == 1 and again[0].top_category == "N/A"


def test_strict_loading_fails_on_unreadable_days(spark, lines, sf001):
    from ledgerline.plans import sales_jobs

    with pytest.raises(Exception, match="unreadable date"):
        load_feed(lines, strict=True).collect()
    with pytest.raises(Exception, match="unreadable date"):
        sales_jobs.normalize_dates(spark, sf001, strict=True).collect()
    readable = lines.where(F.col("line_no").isin(1, 2, 3, 4))
    assert [r.date for r in load_feed(readable, strict=True).collect()] == ["2024-03-05", "2024-03-05", "2024-03-05"]


def test_carriage_returns(spark):
    df = spark.createDataFrame([("a,b\r\r",), ('"b\rc",d\r',), ('"a\nb"",""c",',), ("a\r\n",)], "line string")
    read = [r[0] for r in df.select(field_texts(strip_final_cr(F.col("line")))).collect()]
    assert read == [["a", "b\r"], ["b\rc", "d"], ['a\nb","c', ""], ["a\r\n"]]


def test_days_have_few_files(spark, tmp_path):
    rows = spark.range(0, 5000, 1, 40).selectExpr(
        "'p' as product_id", "'c' as category", "double(id) as sales_amount", "1 as quantity", "concat('2024-01-0', id % 5 + 1) as date"
    )
    sinks.export_by_day(rows, str(tmp_path / "days"))
    assert all(len(list(day.glob("*.parquet"))) <= 2 for day in (tmp_path / "days").glob("date=*"))
    assert sinks.read_by_day(spark, str(tmp_path / "days")).count() == 5000


def test_final_carriage_returns_and_empty_lines(spark):
    # made up: lines that are null, empty or only carriage returns, and a last field that ends in one or two
    texts = ["header", None, "", "\r", "\r\r", "a\r", "b\r\r", "\rc", "d"]
    lines = spark.createDataFrame([("f", i + 1, text) for i, text in enumerate(texts)], "file_name string, line_no long, line string")
    assert [(r.line_no, r.product_id) for r in scan_feed(lines).orderBy("line_no").collect()] == [
        (5, "\r"), (6, "a"), (7, "b\r"), (8, "\rc"), (9, "d"),
    ]
