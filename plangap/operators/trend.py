"""Yearly totals and the three-year trend with its unreliable-baseline flag.

"Latest" is per facility: a plant that stopped reporting keeps its last year.
The baseline is an as-of lookup (the newest year at least three years before
the latest), not the row three back, so gaps are allowed and the baseline may
be older.  All windows share one partitioning by ``facility_id`` and run over
yearly totals, which hold at most one row per facility and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plangap import schemas
from plangap.config import LOW_BASE_RATIO, TREND_YEARS
from plangap.functions import pct_change
from plangap.operators.cleaning import conform


def yearly_totals(facts: DataFrame, key: str = "facility_id") -> DataFrame:
    """Sum of stored (2-place) CO2e per facility (``key``) and year; every row counts."""
    return facts.groupBy(key, "year").agg(
        F.sum(F.col("quantity_co2e_tonnes").cast("decimal(18,2)")).alias("total_co2e_tonnes")
    )


def latest_totals(yearly: DataFrame) -> DataFrame:
    """Each facility's largest year and that year's total."""
    best = yearly.groupBy("facility_id").agg(F.max(F.struct("year", "total_co2e_tonnes")).alias("_m"))
    return best.select("facility_id", F.col("_m.year").alias("latest_year"), F.col("_m.total_co2e_tonnes").alias("latest_total"))


def peak_totals(yearly: DataFrame) -> DataFrame:
    """Each facility's largest yearly total and the smallest year holding it."""
    best = yearly.groupBy("facility_id").agg(
        F.max(F.struct(F.col("total_co2e_tonnes"), (-F.col("year").cast("int")).alias("neg_year"))).alias("_m")
    )
    return best.select(
        "facility_id",
        F.col("_m.total_co2e_tonnes").alias("peak_total"),
        (-F.col("_m.neg_year")).cast("smallint").alias("peak_year"),
    )


def _with_windows(yearly: DataFrame, years: int) -> DataFrame:
    by_facility = Window.partitionBy("facility_id")
    as_of = by_facility.orderBy("year").rangeBetween(Window.unboundedPreceding, -years)
    return (
        yearly.withColumn("latest_year", F.max("year").over(by_facility))
        .withColumn("peak_total", F.max("total_co2e_tonnes").over(by_facility))
        .withColumn("base_year", F.last("year").over(as_of))
        .withColumn("base_total", F.last("total_co2e_tonnes").over(as_of))
        .where(F.col("year") == F.col("latest_year"))
    )


def baseline_asof(yearly: DataFrame, years: int = TREND_YEARS) -> DataFrame:
    """Newest yearly total with ``year <= latest_year - years``; nulls when none."""
    w = _with_windows(yearly, years)
    return w.select("facility_id", "latest_year", F.col("base_year").cast("smallint").alias("base_year"), "base_total")


def flag_low_base(base: Column | str, peak: Column | str, ratio: float = LOW_BASE_RATIO) -> Column:
    """``'low_base'`` when base and peak are non-zero and base is strictly under
    ``ratio`` of the peak, else null.  The trend itself is still reported."""
    b = F.col(base) if isinstance(base, str) else base
    p = F.col(peak) if isinstance(peak, str) else peak
    return F.when((b != 0) & (p != 0) & (b < p * F.lit(ratio).cast("decimal(10,4)")), F.lit("low_base"))


def trend_wide(yearly: DataFrame, years: int = TREND_YEARS, ratio: float = LOW_BASE_RATIO) -> DataFrame:
    """Trend columns before the stored types are applied."""
    w = _with_windows(yearly, years)
    flag = flag_low_base("base_total", "peak_total", ratio)
    return w.select(
        "facility_id",
        "latest_year",
        F.col("total_co2e_tonnes").alias("latest_year_co2e_tonnes"),
        pct_change("total_co2e_tonnes", "base_total").alias("three_year_emissions_trend_pct"),
        flag.alias("trend_baseline_flag"),
    )


def compute_trend(yearly: DataFrame, years: int = TREND_YEARS, ratio: float = LOW_BASE_RATIO) -> DataFrame:
    """Per facility: latest year and total, trend percent and the ``low_base`` flag.

    A null or zero baseline gives a null trend (no fallback).  A trend beyond
    decimal(10,2) fails the job.
    """
    return conform(trend_wide(yearly, years, ratio), schemas.TREND)


def yearly_outliers(yearly: DataFrame, factor: float = 10.0) -> DataFrame:
    """Reporting years far below or above both neighbouring reported years.

    A year is a ``dip`` when its total is under ``1/factor`` of both the
    previous and the next reported year's total, and a ``spike`` when it is
    over ``factor`` times both; neighbours must be positive.  Such single bad
    years distort the three-year trend when they fall on the baseline.
    """
    w = Window.partitionBy("facility_id").orderBy("year")
    total = F.col("total_co2e_tonnes")
    framed = yearly.select(
        "facility_id",
        "year",
        "total_co2e_tonnes",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("total_co2e_tonnes").over(w).alias("prev_total"),
        F.lead("year").over(w).alias("next_year"),
        F.lead("total_co2e_tonnes").over(w).alias("next_total"),
    )
    f = F.lit(factor).cast("decimal(10,4)")
    prev, nxt = F.col("prev_total"), F.col("next_total")
    positive = (prev > 0) & (nxt > 0)
    kind = (
        F.when(positive & (total * f < prev) & (total * f < nxt), F.lit("dip"))
        .when(positive & (total > prev * f) & (total > nxt * f), F.lit("spike"))
    )
    return framed.withColumn("kind", kind).where(F.col("kind").isNotNull())
