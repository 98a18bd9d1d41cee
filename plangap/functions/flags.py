"""P2 flag conversions between the registry, the enriched table and the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_flag(c: Column | str, blank_as: bool = True) -> Column:
    """Registry flag as boolean.  A blank flag counts as ``blank_as`` (true by default)."""
    return F.coalesce(_col(c).cast("boolean"), F.lit(blank_as))


def flag_or_zero(c: Column | str) -> Column:
    """Joined flag as 0/1 integer; no registry record (null) gives 0."""
    return F.coalesce(_col(c).cast("boolean"), F.lit(False)).cast("int")


def yes_no(c: Column | str) -> Column:
    """Report text of a 0/1 flag: ``Yes`` for 1, else ``No``."""
    return F.when(_col(c) == 1, F.lit("Yes")).otherwise(F.lit("No"))
