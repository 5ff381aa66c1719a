"""Splitting one comma-separated text line into fields, and reading numbers.

The rules are those of the project's CSV loader: fields split on commas; a
field in double quotes may hold commas and loses its quotes (a doubled quote
inside stands for one quote); a quote that is never closed runs to the end of
the line. An empty field is null. Everything is a built-in expression, so the
parse runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma (the line is given one in front): a quoted
# run (possibly unclosed) or everything up to the next comma. Every match
# starts with a comma, so empty fields never produce empty matches.
_FIELD = r',("[^"]*(?:""[^"]*)*"?|[^,]*)'

# A decimal number: sign, digits, optional point and fraction, optional exponent.
_DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"

# A whole number in digits with an optional sign.
_WHOLE = r"^[+-]?\d+$"


def strip_final_cr(line: Column) -> Column:
    """The line without one final carriage return; only lines that end in one take the pattern."""
    return F.when(line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")).otherwise(line)


def split_fields(line: Column) -> Column:
    """Array of the raw field tokens of a line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(token: Column) -> Column:
    """A token's text: surrounding quotes removed, doubled quotes undone."""
    inner = F.regexp_replace(F.regexp_replace(token, r'(?s)^"(.*?)"?\z', "$1"), '""', '"')
    return F.when(token.startswith('"'), inner).otherwise(token)


def field_texts(line: Column) -> Column:
    """Array of a line's field texts with quotes removed.

    The line is split once, so the split is never repeated per field; an empty
    field stays an empty text and field() reads it as null. Lines without a
    double quote (nearly all) take a plain split on commas; only quoted lines go
    through the field pattern and the unquoting.
    """
    quoted = F.transform(split_fields(line), unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position of field_texts' array, null when absent or empty.

    element_at (not a plain item extraction) keeps the optimizer from copying the
    line split into every field's expression.
    """
    return F.nullif(F.try_element_at(fields, F.lit(position)), F.lit(""))


def read_amount(text: Column) -> Column:
    """A decimal number as double, else null ('$19.99', '1,204.50', 'N/A' give null)."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def read_quantity(text: Column) -> Column:
    """A whole number fitting 32 bits, else null ('2.0', 'two', '1e3' give null)."""
    return F.when(text.rlike(_WHOLE), text.try_cast("int"))
