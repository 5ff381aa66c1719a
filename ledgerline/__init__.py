"""Sales-transaction analytics on Spark DataFrames.

Every analysis is a lazy DataFrame transformation made of Spark's built-in
column functions, so Catalyst prunes columns, pushes filters into the scan and
plans partial (map-side) aggregation before any shuffle.
"""

from ledgerline.sources.schema import SALES_COLUMNS, SALES_SCHEMA

__all__ = ["SALES_COLUMNS", "SALES_SCHEMA"]
