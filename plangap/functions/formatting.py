"""Report formatting and run stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_tonnes(c: Column | str) -> Column:
    """Whole tonnes, halves away from zero, with comma thousands groups (``1,234,568``)."""
    return F.format_number(F.round(_col(c).cast("decimal(38,2)"), 0), 0)


def format_pct(c: Column | str, places: int = 1) -> Column:
    """A 0-1 fraction as a percent text such as ``81.1%``."""
    return F.concat(F.format_number(F.round(_col(c) * 100, places), places), F.lit("%"))


def load_timestamp(now: _dt.datetime | None = None) -> Column:
    """The run's UTC load time; pass ``now`` to make runs reproducible."""
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return F.lit(now).cast("timestamp")


def run_date(ts: Column | str) -> Column:
    """UTC date text ``yyyy-MM-dd`` of a timestamp, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM-dd")
