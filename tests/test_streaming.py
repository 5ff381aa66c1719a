"""Streaming jobs over made-up files: restarts, many files at once, lost totals, repeated deliveries and rows dated ahead."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest

from ledgerline.session import shared_folder
from ledgerline.sources.files import text_file_stream
from ledgerline.streaming import feed_stream

HEADER = "product_id,category,sales_amount,quantity,date"


@pytest.fixture
def folders(spark):
    base = f"{shared_folder(spark)}/streams-{uuid.uuid4().hex}"
    return f"{base}/landing", f"{base}/out", f"{base}/checkpoint"


def land(spark, landing, files, rows):
    """Make files, given as (name, day of arrival), land with a header and a line for each of their (file name, amount, day)."""
    texts = {name: [HEADER] for name, _ in files}
    for name, amount, day in rows:
        if name in texts:
            texts[name].append(f"p,c,{amount},1,{day}")
    lines = [(name, arrived, i + 1, text) for name, arrived in files for i, text in enumerate(texts[name])]
    table = spark.createDataFrame(lines, "file_name string, day string, line_no long, line string")
    table = table.selectExpr("file_name", "cast(concat(day, ' 12:00:00') as timestamp) as arrived_at", "line_no", "line")
    table.coalesce(1).write.mode("append").parquet(landing)


def local(folder):
    return folder.removeprefix("file:")


def test_thousands_of_files_and_a_restart(spark, folders):
    names = [f"f{i:04d}" for i in range(3000)]
    rows = [(n, 1.5, "2024-01-01") for n in names]
    lines = lambda: feed_stream.landed_lines(spark, folders[0])
    land(spark, folders[0], [(n, "2024-01-02") for n in names[:2500]], rows)
    feed_stream.ingest(lines(), *folders[1:])
    assert feed_stream.read_appended(spark, folders[1]).count() == 2500
    land(spark, folders[0], [(n, "2024-01-03") for n in names[2500:]], rows)
    for _ in range(2):  # a run with nothing new adds nothing
        feed_stream.ingest(lines(), *folders[1:])
    read = feed_stream.read_appended(spark, folders[1])
    assert read.count() == read.select("file_name").distinct().count() == 3000


def test_a_batch_reads_only_what_landed_since_the_last(spark, folders):
    rows = [("a", 1, "2024-01-01"), ("b", 2, "2024-01-01"), ("c", 4, "2024-01-02")]
    for name in "abc":
        land(spark, folders[0], [(name, "2024-01-02")], rows)
        feed_stream.live_daily_trends(feed_stream.landed_lines(spark, folders[0]), *folders[1:])
        for part in os.listdir(local(folders[0])):  # the test's own files, unreadable from now on
            with open(f"{local(folders[0])}/{part}", "wb") as emptied:
                emptied.write(b"")
    found = {tuple(r) for r in feed_stream.read_result(spark, folders[1]).collect()}
    assert found == {("2024-01-01", 2, 2, 3.0), ("2024-01-02", 1, 1, 4.0)}


def test_live_totals_go_on_and_fail_if_lost(spark, folders):
    rows = [("a", 1, "2024-01-01"), ("b", 2, "2024-01-01"), ("c", 4, "2024-01-02")]
    lines = lambda: feed_stream.landed_lines(spark, folders[0])
    for name in "ab":
        land(spark, folders[0], [(name, "2024-01-02")], rows)
        feed_stream.live_daily_trends(lines(), *folders[1:])
    assert [tuple(r) for r in feed_stream.read_result(spark, folders[1]).collect()] == [("2024-01-01", 2, 2, 3.0)]
    shutil.rmtree(f"{local(folders[1])}/_totals")  # the test's own folder
    land(spark, folders[0], [("c", "2024-01-03")], rows)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        feed_stream.live_daily_trends(lines(), *folders[1:])


def test_repeated_deliveries_are_skipped_as_they_land(spark, folders):
    bodies = {"a": [(1, "2024-01-01"), ("oops", "2024-01-01")], "b": [(2, "2024-01-01")]}
    # made up: c and e repeat a, d arrives at the same time as its copy b, f has one more line than b
    bodies |= {"c": bodies["a"], "d": bodies["b"], "e": bodies["a"], "f": bodies["b"] * 2}
    rows = [(name, *row) for name, body in bodies.items() for row in body]
    for files in ([("a", "2024-01-01"), ("b", "2024-01-02"), ("c", "2024-01-02"), ("d", "2024-01-02")], [("e", "2025-01-01"), ("f", "2025-01-01")]):
        land(spark, folders[0], files, rows)
        feed_stream.clean_sales(feed_stream.landed_lines(spark, folders[0]), *folders[1:])
    out = {t: feed_stream.read_appended(spark, f"{folders[1]}/{t}").collect() for t in ("sales", "quarantine", "skipped_files")}
    assert sorted((r.file_name, r.line_no, r.sales_amount) for r in out["sales"]) == [("a", 2, 1.0), ("b", 2, 2.0), ("d", 2, 2.0), ("f", 2, 2.0), ("f", 3, 2.0)]
    assert [(r.file_name, r.line_no, r.problems) for r in out["quarantine"]] == [("a", 3, "amount")]
    assert sorted((r.file_name, r.original_file) for r in out["skipped_files"]) == [("c", "a"), ("e", "a")]


def test_clean_sales_read_each_landed_line_once(spark, folders):
    land(spark, folders[0], [("a", "2024-01-01"), ("b", "2024-01-02")], [("a", 1, "2024-01-01"), ("a", "oops", "2024-01-01"), ("b", 2, "2024-01-01")])
    run = feed_stream.clean_sales(feed_stream.landed_lines(spark, folders[0]), *folders[1:])
    assert sum(progress["numInputRows"] for progress in run.recentProgress) == 5


def test_headers_and_empty_lines_tell_deliveries_apart_but_are_no_sales(spark, folders):
    sale = "p,c,1,1,2024-01-01"
    # made up: b repeats a; c has another header, d no empty line, e a line without text, f no lines at all, g a sale twice
    texts = {"a": [HEADER, sale, "", "\r"], "b": [HEADER, sale, "", "\r"], "c": ["sku", sale, "", "\r"], "d": [HEADER, sale, "\r"]}
    texts |= {"e": [HEADER, sale, None, "\r"], "g": [HEADER, sale, sale, ",,,,"]}
    lines = [(name, i + 1, text) for name, body in texts.items() for i, text in enumerate(body)] + [("f", None, None)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    arrived = "cast(concat('2024-01-', lpad(ascii(file_name) - 96, 2, '0')) as timestamp) as arrived_at"
    table.selectExpr("file_name", arrived, "line_no", "line").coalesce(1).write.parquet(folders[0])
    feed_stream.clean_sales(feed_stream.landed_lines(spark, folders[0]), *folders[1:])
    out = {t: feed_stream.read_appended(spark, f"{folders[1]}/{t}").collect() for t in ("files", "sales", "quarantine", "skipped_files")}
    assert {r.file_name: r.lines for r in out["files"]} == {name: len(body) for name, body in texts.items()} | {"f": 0}
    assert sorted((r.file_name, r.line_no) for r in out["sales"]) == [("a", 2), ("c", 2), ("d", 2), ("e", 2), ("g", 2), ("g", 3)]
    assert [(r.file_name, r.line_no, r.line, r.problems) for r in out["quarantine"]] == [("g", 4, ",,,,", "missing")]
    assert [(r.file_name, r.original_file) for r in out["skipped_files"]] == [("b", "a")]


def test_text_files_as_they_are_dropped(spark, folders, tmp_path):
    for name, text in (("one.csv", f"{HEADER}\np,c,5,1,2024-01-01\r\n"), ("two.csv", f"{HEADER}\n"), ("empty.csv", "")):
        (tmp_path / name).write_text(text, newline="")
        feed_stream.clean_sales(text_file_stream(spark, str(tmp_path)), *folders[1:])
    sales = feed_stream.read_appended(spark, f"{folders[1]}/sales").collect()
    assert [(r.file_name.rsplit("/", 1)[1], r.line_no, r.sales_amount, r.date) for r in sales] == [("one.csv", 2, 5.0, "2024-01-01")]
    assert feed_stream.read_appended(spark, f"{folders[1]}/files").count() == 2


def test_watermark_closes_days_and_ignores_rows_dated_ahead(spark, folders):
    days = [f"2024-01-{d:02d}" for d in range(1, 12)]
    rows = [(f"f{d}", 10, d) for d in days] + [("f2024-01-02", 7, "2031-01-01"), ("late", 5, "2024-01-01")]
    lines = lambda: feed_stream.landed_lines(spark, folders[0], parts_per_batch=1)
    for day in days:
        land(spark, folders[0], [(f"f{day}", day)], rows)
    feed_stream.watermarked_daily_sales(lines(), *folders[1:])
    land(spark, folders[0], [("late", "2024-01-12")], rows)
    feed_stream.watermarked_daily_sales(lines(), *folders[1:])
    closed = {r.date: (r.transactions, r.sales) for r in spark.read.parquet(folders[1]).collect()}
    assert closed == {"2031-01-01": (1, 7.0)} | {d: (1, 10.0) for d in days[:8]}  # the 11th less three days
