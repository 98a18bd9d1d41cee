"""Reconciliation: every facility with its latest emissions, trend and P2 flags,
and the headline figures built on it.

Both sides are reduced to one row per facility before joining, and both joins
share the ``facility_id`` key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap import schemas
from plangap.config import TOP_EMITTER_THRESHOLD
from plangap.functions import flag_or_zero, load_timestamp, pct_of
from plangap.operators.cleaning import conform


def enriched_flags(dim: DataFrame, flags: DataFrame) -> DataFrame:
    """Per facility: flags as 0/1 (no record gives 0) and whether a record exists."""
    f = flags.select(
        "facility_id",
        F.col("has_p2_plan").alias("_plan"),
        F.col("has_p2_activity").alias("_activity"),
        F.lit(True).alias("_has"),
    )
    return dim.select("facility_id").join(f, "facility_id", "left").select(
        "facility_id",
        flag_or_zero("_plan").alias("has_p2_plan"),
        flag_or_zero("_activity").alias("has_p2_activity"),
        F.coalesce("_has", F.lit(False)).alias("has_record"),
    )


def enrich(dim: DataFrame, trend: DataFrame, flags: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """The enriched table: one row per dimension facility, with or without gas rows."""
    t = trend.select(
        "facility_id",
        "latest_year",
        "latest_year_co2e_tonnes",
        "three_year_emissions_trend_pct",
        "trend_baseline_flag",
    )
    f = flags.select("facility_id", F.col("has_p2_plan").alias("_plan"), F.col("has_p2_activity").alias("_activity"))
    joined = (
        dim.select("facility_id", "facility_name", "province", "naics_description")
        .join(t, "facility_id", "left")
        .join(f, "facility_id", "left")
    )
    out = joined.withColumn("has_p2_plan", flag_or_zero("_plan")).withColumn(
        "has_p2_activity", flag_or_zero("_activity")
    ).withColumn("load_timestamp", load_timestamp(now))
    return conform(out, schemas.ENRICHED)


def top_emitters(enriched: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD, without_plan: bool = False) -> DataFrame:
    """Facilities whose latest-year CO2e is at least ``threshold`` (null never qualifies)."""
    top = enriched.where(F.col("latest_year_co2e_tonnes") >= F.lit(threshold))
    return top.where(F.col("has_p2_plan") == 0) if without_plan else top


def headline(enriched: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD) -> DataFrame:
    """Top emitters, those without a plan, and their share in percent (1 place).

    No row at all when there are no top emitters.
    """
    top = F.col("latest_year_co2e_tonnes") >= F.lit(threshold)
    counts = enriched.agg(
        F.count_if(top).alias("top_emitters"),
        F.count_if(top & (F.col("has_p2_plan") == 0)).alias("without_plan"),
    )
    return counts.where(F.col("top_emitters") > 0).select(
        "top_emitters", "without_plan", pct_of("without_plan", "top_emitters").alias("pct_without_plan")
    )


def headline_matched_only(enriched: DataFrame, flags: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD) -> DataFrame:
    """The headline over top emitters with a matched registry record, plus the unmatched count."""
    has = flags.select("facility_id", F.lit(True).alias("_has"))
    top = top_emitters(enriched, threshold).join(has, "facility_id", "left")
    matched = F.col("_has").isNotNull()
    counts = top.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(matched).alias("matched_top_emitters"),
        F.count_if(matched & (F.col("has_p2_plan") == 0)).alias("matched_without_plan"),
        F.count_if(~matched).alias("unmatched_top_emitters"),
    )
    return counts.where(F.col("_all") > 0).select(
        "matched_top_emitters",
        "matched_without_plan",
        pct_of("matched_without_plan", "matched_top_emitters").alias("matched_pct_without_plan"),
        "unmatched_top_emitters",
        pct_of("unmatched_top_emitters", "_all").alias("unmatched_pct"),
    )


def top_emitters_without_plan(enriched: DataFrame, flags: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD) -> DataFrame:
    """Top emitters with no documented plan, telling whether a registry record exists."""
    has = flags.select("facility_id", F.lit(True).alias("_has"))
    rows = top_emitters(enriched, threshold, without_plan=True).join(has, "facility_id", "left")
    return rows.select(
        "facility_id",
        "facility_name",
        "province",
        "naics_description",
        "latest_year",
        "latest_year_co2e_tonnes",
        "has_p2_plan",
        F.coalesce("_has", F.lit(False)).alias("has_record"),
    )


def low_base_facilities(enriched: DataFrame) -> DataFrame:
    """Facilities whose trend rests on a baseline under 1% of their peak."""
    return enriched.where(F.col("trend_baseline_flag") == "low_base").select(
        "facility_id", "facility_name", "province", "latest_year_co2e_tonnes", "three_year_emissions_trend_pct"
    )


def unmatched_top_emitters(enriched: DataFrame, flags: DataFrame, threshold: float = TOP_EMITTER_THRESHOLD) -> DataFrame:
    """Top emitters with no registry record, by sector (null is a group)."""
    top = top_emitters(enriched, threshold).join(flags.select("facility_id"), "facility_id", "left_anti")
    return top.groupBy("naics_description").agg(
        F.count(F.lit(1)).alias("facility_count"),
        F.sum("latest_year_co2e_tonnes").alias("total_co2e_tonnes"),
    )
