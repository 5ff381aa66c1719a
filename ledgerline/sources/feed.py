"""Loading the text lines of dropped CSV files into the sales schema.

The landing folder's files are stored one text line per row, keyed by
(file_name, line_no). Parsing is a narrow projection over those rows: it needs
no shuffle and no ordering, so it scales with the number of executors, and the
file's first line is recognized by its line number rather than by reading a
file front to back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import with_normalized_day
from ledgerline.functions.fields import (
    field,
    read_amount,
    read_quantity,
    field_texts,
    strip_final_cr,
)
from ledgerline.sources.schema import SALES_COLUMNS

_TEXT = "_text"
_TOKENS = "_tokens"


def split_lines(feed_lines: DataFrame) -> DataFrame:
    """The lines that are not empty, with the array of their field texts."""
    filled = feed_lines.where(~F.col("line").isin("", "\r"))
    return filled.withColumn(_TEXT, strip_final_cr(F.col("line"))).withColumn(_TOKENS, field_texts(F.col(_TEXT)))


def data_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines that hold data: every file's line 1 is its header and is skipped,
    whatever it holds, and empty lines are skipped. Adds the array of field texts."""
    return split_lines(feed_lines.where(F.col("line_no") > 1))


def _typed_fields(tokens: Column) -> list[Column]:
    return [
        field(tokens, 1).alias("product_id"),
        field(tokens, 2).alias("category"),
        read_amount(field(tokens, 3)).alias("sales_amount"),
        read_quantity(field(tokens, 4)).alias("quantity"),
        field(tokens, 5).alias("date"),
    ]


def scan_feed(feed_lines: DataFrame, keep_lines: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the dropped files in the fixed schema, with the raw date text.

    Fields bind by position; missing fields are null and fields after the fifth
    are dropped; a field that does not parse becomes null and the row stays.
    `also` names further columns of the lines to keep.
    """
    lines = data_lines(feed_lines)
    keys = [F.col("file_name"), F.col("line_no")] if keep_lines else []
    return lines.select(*keys, *also, *_typed_fields(F.col(_TOKENS)))


def with_normalized_days(df: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the date text by its normalized 'yyyy-MM-dd' day (null if unreadable)."""
    return with_normalized_day(df, "date", strict)


def load_feed(feed_lines: DataFrame, strict: bool = False) -> DataFrame:
    """The loader: parsed rows with normalized days, in the five sales columns."""
    return with_normalized_days(scan_feed(feed_lines, keep_lines=False), strict).select(*SALES_COLUMNS)


def skipped_first_lines(feed_lines: DataFrame) -> DataFrame:
    """First lines that hold a sale and no header, which the loader skips like any first line.

    A first line is a sale if its amount, its quantity or its day can be read where a data
    line has them. The date stays as text.
    """
    first = split_lines(feed_lines.where(F.col("line_no") == 1))
    rows = first.select("file_name", *_typed_fields(F.col(_TOKENS)), field(F.col(_TOKENS), 5).alias("_day"))
    readable = F.col("sales_amount").isNotNull() | F.col("quantity").isNotNull() | F.col("_day").isNotNull()
    return with_normalized_day(rows, "_day").where(readable).drop("_day")


def checked_lines(feed_lines: DataFrame, also: tuple[str, ...] = (), every_line: bool = False) -> DataFrame:
    """Each data line with its loaded values (the day normalized) and the problems found while loading it.

    field_count: not exactly five fields; missing: one of the five absent or
    empty; amount / quantity: present and non-empty but unreadable; date:
    present and non-empty but its normalized day is null. `also` names further
    columns of the lines to keep. With every_line, headers and empty lines stay
    too, with null problems.
    """
    if every_line:
        lines = feed_lines.withColumn(_TEXT, strip_final_cr(F.col("line"))).withColumn(_TOKENS, field_texts(F.col(_TEXT)))
    else:
        lines = data_lines(feed_lines)
    tokens = F.col(_TOKENS)
    # Field texts first, as columns, so each is extracted once per line.
    fields = lines.select(
        "file_name", "line_no", "line", *also, F.size(tokens).alias("_nf"),
        *[field(tokens, i).alias(f"_f{i}") for i in range(1, 6)],
    )
    fields = with_normalized_day(fields.withColumn("_day", F.col("_f5")), "_day")
    texts = [F.col(f"_f{i}") for i in range(1, 6)]
    amount_text, quantity_text, date_text = texts[2], texts[3], texts[4]
    # The numbers too are columns of their own: read once for the check and the value.
    fields = fields.withColumns({"_amount": read_amount(amount_text), "_quantity": read_quantity(quantity_text)})
    checks = [
        ("field_count", F.col("_nf") != 5),
        ("missing", F.greatest(*[t.isNull().cast("int") for t in texts]) == 1),
        ("amount", amount_text.isNotNull() & F.col("_amount").isNull()),
        ("quantity", quantity_text.isNotNull() & F.col("_quantity").isNull()),
        ("date", date_text.isNotNull() & F.col("_day").isNull()),
    ]
    problems = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    if every_line:
        problems = F.when((F.col("line_no") > 1) & ~F.col("line").isin("", "\r"), problems)
    return fields.select(
        "file_name",
        "line_no",
        "line",
        problems.alias("problems"),
        F.col("_f1").alias("product_id"),
        F.col("_f2").alias("category"),
        F.col("_amount").alias("sales_amount"),
        F.col("_quantity").alias("quantity"),
        F.col("_day").alias("date"),
        *also,
    )


def line_problems(feed_lines: DataFrame, keep_day: bool = False) -> DataFrame:
    """The problems of checked_lines alone; with keep_day, the line's normalized day as `day`."""
    extra = [F.col("date").alias("day")] if keep_day else []
    return checked_lines(feed_lines).select("file_name", "line_no", "line", "problems", *extra)


def quarantine(feed_lines: DataFrame) -> DataFrame:
    """Data lines that load with a lost or unreadable value, and why.

    The problem list is passed through a one-element explode before the filter:
    the optimizer cannot push a filter on a generated column below the
    generator, so each line is parsed once rather than once for the filter and
    again for the output.
    """
    problems = line_problems(feed_lines)
    once = problems.select(
        "file_name", "line_no", "line", F.explode(F.array(F.col("problems"))).alias("problems")
    )
    return once.where(F.col("problems") != "")
