"""Money sums, guarded division and tie-breaking rank keys.

Amounts are doubles. Summing doubles gives a total that depends on the order
rows meet in, so it changes with partitioning. Each amount is instead split
into whole dollars and millionths of a dollar, two 64-bit integers whose sums
are exact (and, under ANSI mode, fail loudly rather than wrap on overflow).
An amount of a trillion or more, where a double no longer holds millionths, is
added up apart as a double, so a misread number can't fail a sum. A total is
the struct of the three sums; totals of parts can be added and subtracted. It
is the same on one core or a thousand executors, and the hot loop stays on
primitive numbers, about as cheap as a double sum and far cheaper than a
decimal one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Amounts from here on are added up as doubles.
HUGE = 1e12
MONEY_TOTAL = "struct<whole: bigint, micros: bigint, huge: double>"
_MICROS = 1_000_000
_PARTS = {"whole": "long", "micros": "long", "huge": "double"}


def finite(x: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def money_parts(x: Column) -> dict[str, Column]:
    """An amount's whole dollars below it, the millionths above them, or the amount itself if huge.

    All are null for null, NaN or infinity.
    """
    ordinary = F.abs(x) < F.lit(HUGE)  # false for NaN and infinity
    return {
        "whole": F.when(ordinary, F.floor(x).cast("long")),
        "micros": F.when(ordinary, F.round((x - F.floor(x)) * F.lit(float(_MICROS))).cast("long")),
        "huge": F.when(finite(x) & ~ordinary, x),
    }


def money_total(x: Column) -> Column:
    """The total of the non-null amounts, as an aggregate."""
    return F.struct(*[F.sum(part).alias(name) for name, part in money_parts(x).items()])


def add_totals(total: Column, over: Callable[[Column], Column] = lambda part: part) -> Column:
    """Totals added up, as an aggregate; `over` can make each sum a window's."""
    return F.struct(*[over(F.sum(total[name])).alias(name) for name in _PARTS])


def total_of_both(a: Column, b: Column) -> Column:
    """a + b; what has no amounts, or is null, adds nothing."""
    return F.struct(*[F.coalesce(a[name] + b[name], a[name], b[name]).alias(name) for name in _PARTS])


def total_difference(a: Column, b: Column) -> Column:
    """a - b; a total without amounts counts as 0, a null one gives null."""
    none = {name: F.lit(0).cast(kind) for name, kind in _PARTS.items()}
    parts = [(F.coalesce(a[name], zero) - F.coalesce(b[name], zero)).alias(name) for name, zero in none.items()]
    return F.when(a.isNotNull() & b.isNotNull(), F.struct(*parts))


def money_value(total: Column) -> Column:
    """A total as double; null where it has no amounts."""
    ordinary = (
        total["whole"].cast("decimal(38,6)") + (total["micros"].cast("decimal(38,0)") / F.lit(_MICROS)).cast("decimal(38,6)")
    ).cast("double")
    huge = total["huge"]
    return F.when(huge.isNull(), ordinary).otherwise(huge + F.coalesce(ordinary, F.lit(0.0)))


def money_sum(x: Column) -> Column:
    """Exact sum of non-null amounts as double; null when there is none."""
    return money_value(money_total(x))


def money_mean(x: Column) -> Column:
    """Mean of the non-null amounts: exact sum over their count."""
    return F.try_divide(money_sum(x), F.count(F.when(finite(x), F.lit(1))))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den; the default when den is 0 or null."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    out = F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(out)
    return out if default is None else F.coalesce(out, F.lit(default))


def desc_nulls_last_key(measure: Column, *keys: Column) -> Column:
    """A struct whose ascending order is: measure descending (nulls last), then each
    key ascending (nulls last). min_by over it picks a deterministic winner."""
    parts = [measure.isNull(), -measure]
    for k in keys:
        parts += [k.isNull(), k]
    return F.struct(*parts)
