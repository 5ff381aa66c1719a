"""Normalization of free-text business days to 'yyyy-MM-dd'.

Accepted shapes, ignoring surrounding white space: a year, year-month or
year-month-day (month and day with one or two digits), optionally followed by a
blank or 'T', a time of day and an optional UTC offset or 'Z'. A time without an
offset is UTC; with one, the instant is moved to UTC before taking the calendar
day. Anything else, an impossible day and empty text give null.

The rewrite is made of built-in expressions only and never consults the
session time zone, so a cluster configured for any zone gives the same days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A day with no time part: 2024, 2024-3, 2024-03-05.
_DAY_ONLY = r"^\s*(\d{4}(?:-\d{1,2}){0,2})\s*$"

# A day followed by a time of day and an optional offset.
_DAY_TIME = (
    r"^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?[ T]"
    r"([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d)(?:\.\d{1,9})?)?"
    r"\s*(?:Z|([+-])(0?\d|1[0-8])(?::?([0-5]\d))?)?\s*$"
)


# The nine groups of _DAY_TIME joined by '|': one pattern match per text.
_GROUPS = "|".join(f"${i}" for i in range(1, 10))


def _is_day(date_text: Column) -> Column:
    """Whether a text already is a day in its normal form."""
    same = date_text.try_cast("date").cast("string") == date_text
    return F.coalesce((F.length(date_text) == 10) & same, F.lit(False))


_PARTS = "_day_parts"


def with_normalized_day(df: DataFrame, column: str = "date", strict: bool = False) -> DataFrame:
    """Replace a date-text column by its 'yyyy-MM-dd' UTC business day, or null.

    Texts in normal form pass after the date cast alone; the others take two projections: the first splits a day-and-time text into its pattern
    groups once (null for every other text), the second builds the day from
    them, so no row matches a pattern more than twice. With strict, a
    non-blank text whose day is null fails the query.
    """
    text = F.col(column)
    timed_text = ~_is_day(text) & text.rlike(_DAY_TIME)
    parts = F.when(timed_text, F.split(F.regexp_replace(text, _DAY_TIME, _GROUPS), r"\|", -1))
    staged = df.withColumn(_PARTS, parts)
    day_only = F.regexp_extract(text, _DAY_ONLY, 1)
    day = (
        F.when(_is_day(text), text)
        .when(F.col(_PARTS).isNotNull(), _timed_day(F.col(_PARTS)).cast("string"))
        .when(day_only != "", day_only.try_cast("date").cast("string"))
    )
    if strict:
        bad = text.isNotNull() & (F.trim(text) != "") & day.isNull()
        day = F.when(bad, F.raise_error(F.concat(F.lit("unreadable date: "), text))).otherwise(day)
    # The day comes out of a one-element explode: the optimizer cannot push a
    # filter on it (such as "day is not null") below the generator, so the
    # normalization is never copied into the filter and run twice per row.
    others = [F.col(c) for c in df.columns if c != column]
    position = df.columns.index(column)
    out = staged.select(*others, F.explode(F.array(day)).alias(column))
    return out.select(*df.columns[:position], column, *df.columns[position + 1:]) if others else out


def _timed_day(groups: Column) -> Column:
    """The UTC day from the nine groups: year, month, day, hour, minute, second,
    offset sign, offset hours, offset minutes (absent groups are empty)."""

    def number(i: int) -> Column:
        # The pattern admits only digits here; an absent group is empty. A plain
        # cast behind the emptiness test avoids try_cast's exception path.
        text = F.try_element_at(groups, F.lit(i + 1))
        return F.when(text != "", text.cast("int"))

    # try_make_timestamp_ntz validates the calendar day and the time of day.
    local = F.try_make_timestamp_ntz(
        number(0),
        F.coalesce(number(1), F.lit(1)),
        F.coalesce(number(2), F.lit(1)),
        number(3),
        number(4),
        F.coalesce(number(5), F.lit(0)),
    )
    sign = F.lit(1) - F.lit(2) * (F.try_element_at(groups, F.lit(7)) == "-").cast("int")
    offset = sign * (F.coalesce(number(7), F.lit(0)) * 60 + F.coalesce(number(8), F.lit(0)))
    # Subtracting the offset shifts the wall-clock day by
    # floor((minute of day - offset minutes) / 1440) days; seconds cannot cross
    # midnight, as offsets are whole minutes.
    shift = F.floor((number(3) * 60 + number(4) - offset) / F.lit(1440)).cast("int")
    return F.date_add(local.cast("date"), shift)


def day_value(day_text: Column) -> Column:
    """A normalized 'yyyy-MM-dd' text as a DATE (null stays null)."""
    return F.to_date(day_text, "yyyy-MM-dd")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
