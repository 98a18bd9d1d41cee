"""Lenient parsing of text cells into numbers and IDs.

Exports keep every cell as text, with tokens such as ``NA``, ``see note`` or
``1,204.5`` in numeric columns.  A text is a number only if, trimmed, it is an
optional minus, digits and an optional dot with digits; everything else
becomes null rather than failing the job.  Parsing goes through a regex guard
and ``try_cast``, so it stays a native expression and never raises under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^-?[0-9]+(\.0+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """Exact decimal value of a numeric text, else null (no rounding)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def to_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer value of a numeric text with zero fraction (``'22.0'`` is 22), else null."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^(-?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_PATTERN), whole.try_cast(type_name))


def to_year(c: Column | str) -> Column:
    """Reporting year as smallint; out-of-range or non-integer texts are null."""
    return to_integer(c, "smallint")


def clean_id(c: Column | str) -> Column:
    """Registry ID as bigint, where the sentinel 0 means no ID on file."""
    v = to_integer(c, "bigint")
    return F.when(v != 0, v)
