"""Reporting queries: the gap view, rollups, headline figures and the top-emitter report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.functions import run_date
from plangap.operators import changes, reconcile, reporting
from plangap.plans.stages import Stages
from plangap.session import new_work_dir
from plangap.sources.readers import read_text_csv
from plangap.sources.sinks import write_csv

REPORT_FILE_COLUMNS = [
    "province",
    "row_type",
    "line_no",
    "facility_name",
    "naics_description",
    "co2e_text",
    "plan_text",
    "activity_text",
]


def plan_gap_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enriched facilities plus emitter tier."""
    return Stages(spark, input_dir).gap


def emitter_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facilities and CO2e per emitter tier."""
    return reporting.emitter_tiers(Stages(spark, input_dir).gap)


def top_emitters(spark: SparkSession, input_dir: str, threshold: float = 100000) -> DataFrame:
    """Facilities whose latest-year CO2e reaches the threshold."""
    rows = reconcile.top_emitters(Stages(spark, input_dir).enriched, threshold)
    return rows.select(
        "facility_id",
        "facility_name",
        "province",
        "naics_description",
        "latest_year",
        "latest_year_co2e_tonnes",
        "has_p2_plan",
    )


def top_emitters_without_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top emitters with no documented plan, and whether they have a registry record."""
    s = Stages(spark, input_dir)
    return reconcile.top_emitters_without_plan(s.enriched, s.flags)


def top_emitter_headline(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many top emitters lack a P2 plan, and their share in percent."""
    return reconcile.headline(Stages(spark, input_dir).enriched)


def headline_matched_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """The headline over matched top emitters, plus the unmatched count and share."""
    s = Stages(spark, input_dir)
    return reconcile.headline_matched_only(s.enriched, s.flags)


def unmatched_top_emitters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top emitters without a registry record, by sector."""
    s = Stages(spark, input_dir)
    return reconcile.unmatched_top_emitters(s.enriched, s.flags)


def sector_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sector rollup of facilities, emissions, plan rate and average trend."""
    return reporting.sector_summary(Stages(spark, input_dir).enriched)


def province_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Province rollup of facilities, emissions and plan rate."""
    return reporting.province_summary(Stages(spark, input_dir).enriched)


def emissions_trend_by_gas(spark: SparkSession, input_dir: str) -> DataFrame:
    """CO2e and reporting facilities per year and gas."""
    return reporting.emissions_trend_by_gas(Stages(spark, input_dir).gas_measures, "ghgrp_id")


def approx_reporting_facilities(spark: SparkSession, input_dir: str) -> DataFrame:
    """As ``emissions_trend_by_gas`` with a sketch-based facility count."""
    return reporting.approx_reporting_facilities(Stages(spark, input_dir).gas_measures, "ghgrp_id")


def plan_gap_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Top emitters without a P2 plan by sector and province, with subtotals and a total."""
    return reporting.plan_gap_breakdown(Stages(spark, input_dir).enriched)


def plan_gap_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each reporting year's top emitters and how many had no P2 plan by then."""
    s = Stages(spark, input_dir)
    return reporting.plan_gap_history(s.yearly, s.p2)


def plan_gap_movements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Who joined or left the list of top emitters without a P2 plan each year, and why."""
    s = Stages(spark, input_dir)
    return changes.plan_gap_movements(s.yearly, s.p2)


def plan_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emissions after a facility's first P2 plan, beside facilities of its sector without one."""
    s = Stages(spark, input_dir)
    return changes.plan_outcomes(s.yearly, s.p2, s.dim)


def yearly_change_by_sector(spark: SparkSession, input_dir: str) -> DataFrame:
    """What moved each sector's emissions from one year to the next."""
    s = Stages(spark, input_dir)
    return changes.yearly_change_by_sector(s.yearly, s.dim)


def source_gas_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each facility-year's total by source category beside its total by gas."""
    s = Stages(spark, input_dir)
    return reporting.source_gas_reconciliation(s.gas_facts, s.source_facts)


def sector_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sectors by total latest-year CO2e, largest first."""
    return reporting.sector_ranking(reporting.sector_summary(Stages(spark, input_dir).enriched))


def report_province_choices(spark: SparkSession, input_dir: str) -> DataFrame:
    """The report's default province list."""
    return reporting.report_province_choices(Stages(spark, input_dir).gap)


def top_emitters_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report rows of every request."""
    s = Stages(spark, input_dir)
    return reporting.top_emitters_report(s.gap, s.requests)


def grouped_report_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report layout rows of every request: province headers and formatted details."""
    s = Stages(spark, input_dir)
    return reporting.grouped_report(reporting.top_emitters_report(s.gap, s.requests))


def export_report(grouped: DataFrame, path: str) -> DataFrame:
    """Write the grouped rows of one request as a headed CSV folder and read it back.

    Rows are globally sorted (province, header first, line) before writing,
    so rerunning gives the same content.
    """
    ordered = grouped.orderBy(
        F.col("province").asc_nulls_last(), F.col("line_no").asc(), F.col("row_type").desc()
    ).select(*[F.col(c).cast("string").alias(c) for c in REPORT_FILE_COLUMNS])
    write_csv(ordered, path)
    return read_text_csv(grouped.sparkSession, path, REPORT_FILE_COLUMNS)


def export_top_emitters_report(spark: SparkSession, input_dir: str, request_id: int | None = None) -> DataFrame:
    """Snapshot file of the grouped report for one request (default: the lowest request_id)."""
    s = Stages(spark, input_dir)
    requests = s.requests
    if request_id is None:
        chosen = requests.agg(F.min("request_id").alias("request_id"))
    else:
        chosen = requests.where(F.col("request_id") == request_id).select("request_id")
    one = requests.join(chosen, "request_id", "left_semi")
    grouped = reporting.grouped_report(reporting.top_emitters_report(s.gap, one))
    return export_report(grouped, new_work_dir(spark, "report-export"))


def report_run_date(spark: SparkSession, input_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """The run's UTC load time, as stamped on the enriched rows, and its date text."""
    stamped = Stages(spark, input_dir, now=now).enriched
    one = stamped.agg(F.max("load_timestamp").alias("load_timestamp"))
    return one.select("load_timestamp", run_date("load_timestamp").alias("run_date"))


def source_category_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emissions by source category and year, from the source fact."""
    return reporting.source_category_totals(Stages(spark, input_dir).source_facts)


def registry_coverage_by_province(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many facilities per province have a matched registry record."""
    s = Stages(spark, input_dir)
    return reporting.registry_coverage_by_province(s.gap, s.flags)
