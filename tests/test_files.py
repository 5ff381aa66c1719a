"""Reading real CSV files: Spark's CSV reader and the file-to-lines layout."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.sources.feed import load_feed, scan_feed
from ledgerline.sources.files import load_csv, read_csv, text_lines

# Made-up landing files for the test.
FILE_A = "product_id,category,sales_amount,quantity,date\nP1,Apparel,19.99,2,2024-03-05\nP2,\"Garden, Patio & Pool\",12.5,1,2024-3-5\n"
FILE_B = "sku,cat,amount,qty,day\r\nP3,Toys,oops,2.0,2024-03-05T23:30:00-05:00\r\nP4,Toys,5\r\n\r\nP5,Toys,7,3,2024-03\r\n"


def _folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, body in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(body)
    return root


def test_spark_csv_reader_binds_by_position(spark):
    rows = read_csv(spark, _folder()).orderBy("product_id").collect()
    assert [r.product_id for r in rows] == ["P1", "P2", "P3", "P4", "P5"]
    assert rows[1].category == "Garden, Patio & Pool"
    assert (rows[2].sales_amount, rows[2].quantity) == (None, None)
    assert (rows[3].sales_amount, rows[3].quantity, rows[3].date) == (5.0, None, None)
    days = {r.product_id: r.date for r in load_csv(spark, _folder()).collect()}
    assert days == {"P1": "2024-03-05", "P2": "2024-03-05", "P3": "2024-03-06", "P4": None, "P5": "2024-03-01"}


def test_text_lines_feed_the_line_loader(spark):
    lines = text_lines(spark, _folder())
    per_file = {os.path.basename(r.file_name): r.n for r in lines.groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert per_file == {"a.csv": 3, "b.csv": 5}
    first = {os.path.basename(r.file_name): r.line for r in lines.where("line_no = 1").collect()}
    assert first["b.csv"] == "sku,cat,amount,qty,day\r"
    scanned = scan_feed(lines).orderBy("product_id").collect()
    assert [r.product_id for r in scanned] == ["P1", "P2", "P3", "P4", "P5"]
    both = sorted(map(tuple, load_feed(lines).collect()), key=str)
    assert both == sorted(map(tuple, load_csv(spark, _folder()).collect()), key=str)
