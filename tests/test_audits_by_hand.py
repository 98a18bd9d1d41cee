"""Audits and dashboard rows against answers worked out by hand, on rows made up for the tests."""

from decimal import Decimal as D

from plangap.config import GAS_REQUIRED_COLUMNS, TIER_LARGE, TIER_TOP
from plangap.functions import format_pct
from plangap.operators import reconcile, reporting

GAP = """facility_id int, facility_name string, province string, naics_description string, emitter_tier string,
    has_p2_plan int, has_p2_activity int, latest_year_co2e_tonnes decimal(18,2), three_year_emissions_trend_pct decimal(10,2)"""
SELECTIONS = "selection_id bigint, provinces array<string>, sectors array<string>, tiers array<string>, plan_flags array<int>"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def gas_reports(spark, rows):
    """Reports from (ghgrp_id, year, name, province, sector); all other columns are null."""
    given = dict(zip(["ghgrp_id", "reference_year", "facility_name", "province", "naics_description"], range(5)))
    schema = ", ".join(f"{c} string" for c in GAS_REQUIRED_COLUMNS)
    return spark.createDataFrame([tuple(r[given[c]] if c in given else None for c in GAS_REQUIRED_COLUMNS) for r in rows], schema)


def test_unmatched_top_emitters(spark):
    enriched = spark.createDataFrame(
        [(1, "Power", D(100000)), (2, "Power", D("99999.99")), (3, None, D(200000)), (4, None, D(300000)), (5, "Power", D(500000))],
        "facility_id int, naics_description string, latest_year_co2e_tonnes decimal(18,2)",
    )
    flags = spark.createDataFrame([(5,)], "facility_id int")
    assert rows_of(reconcile.unmatched_top_emitters(enriched, flags)) == [("Power", 1, D("100000.00")), (None, 2, D("500000.00"))]


def gap_view(spark):
    return spark.createDataFrame(
        [
            (1, "Mill", "AB", "Paper", TIER_TOP, 0, 1, D("150000.50"), D("10.00")),
            (2, "Mill", "AB", "Paper", TIER_TOP, 0, 0, D("100000.00"), None),
            (3, "Plant", None, "Power", TIER_LARGE, 1, 1, None, D("-5.00")),
            (4, "Ghost", "AB", "Power", TIER_LARGE, 0, 0, None, None),
            (5, "Works", "ON", "Paper", TIER_TOP, 1, None, D("1234567.50"), D("2.00")),
        ],
        GAP,
    )


def test_report_layout(spark):
    requests = spark.createDataFrame([(1, ["AB", "Nowhere"]), (2, None)], "request_id bigint, provinces array<string>")
    layout = reporting.grouped_report(reporting.top_emitters_report(gap_view(spark), requests))
    header = lambda request, province: (request, province, "header", 0, None, None, None, None, None)
    mills = [("AB", "detail", 1, "Mill", "Paper", "150,001", "No", "Yes"), ("AB", "detail", 2, "Mill", "Paper", "100,000", "No", "No")]
    works = ("ON", "detail", 3, "Works", "Paper", "1,234,568", "Yes", "No")
    want = [header(1, "AB"), header(2, "AB"), header(2, "ON"), *[(r, *m) for r in (1, 2) for m in mills], (2, *works)]
    assert rows_of(layout) == sorted(want, key=str)


def test_gas_series_leaves_out_empty_years(spark):
    facts = spark.createDataFrame([(2018, "CO2", D(5)), (2018, "CO2", D(7)), (2021, "SF6", D("0.00"))], "year smallint, gas_type string, quantity_co2e_tonnes decimal(18,2)")
    assert rows_of(reporting.gas_series(facts)) == [(1, 2018, D("12.00"), None, None, None, None, None), (2, 2021, None, None, None, None, None, D("0.00"))]


def test_percent_text(spark):
    values = spark.createDataFrame([(0.66666,), (0.0,)], "v double")
    assert [r[0] for r in values.select(format_pct("v")).collect()] == ["66.7%", "0.0%"]
