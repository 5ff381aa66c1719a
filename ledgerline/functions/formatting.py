"""Display formats for report tables.

format_number rounds the exact binary value half-to-even, which is how Python's
'{:,.2f}' renders the same double, so 0.125 shows as 0.12 and 1.005 as 1.00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency(x: Column) -> Column:
    """'$1,234.50'; a negative amount reads '$-20.00'; null stays null."""
    return F.concat(F.lit("$"), F.format_number(x, 2))


def whole_count(n: Column) -> Column:
    """'1,234' with thousands separators."""
    return F.format_number(n, 0)


def percent(x: Column, decimals: int = 2) -> Column:
    """'12.34%' with no thousands separator."""
    pattern = F.lit("0." + "0" * decimals)
    return F.concat(F.call_function("format_number", x, pattern), F.lit("%"))
