"""Hand-built cases for the rules that are easy to get wrong.

Rows are made up for the tests; the expected answers are worked out by hand.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plangap.config import GAS_REQUIRED_COLUMNS, TIER_LARGE, TIER_REPORTING, TIER_TOP
from plangap.functions import clean_id, normalize_name, to_flag, to_integer, to_number
from plangap.operators import cleaning, identity, reconcile, registry, reporting, trend

D = Decimal


def _gas(spark, rows):
    """Gas report rows from dicts; unspecified columns are null."""
    cols = GAS_REQUIRED_COLUMNS + ["company_name"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


@pytest.mark.parametrize(
    "name,key",
    [
        ("  ACME Steel, Inc. ", "acme steel"),
        ("Ciment Québec Ltée", "ciment québec"),
        ("Zinc Corp Works", "zinc works"),
        ("Acme,Inc.", "acmeinc"),
        ("A.B.C. L.L.C.", "abc"),
        ("North-Inc Plant", "north- plant"),
        ("Acme Corporation", "acme corporation"),
        ("Incé Mine", "incé mine"),
        ("Acme Mill", "acme mill"),
        ("Inc.", ""),
        (None, ""),
        ("Inc Ltd Corp LLC Works", "works"),
        ("ÉNERGIE  DU\tNORD", "énergie du nord"),
    ],
)
def test_name_keys(spark, name, key):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(normalize_name("name")).first()[0] == key


def test_lenient_parsing(spark):
    texts = ["22.0", "0", "NA", "N/A", "null", "NaN", "-", "1,204.5", "see note", "-5.2", " 7 ", "1e5", "", None, "2021.5", "+3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.n, r.i, r.c) for r in df.select("t", to_number("t").alias("n"), to_integer("t").alias("i"), clean_id("t").alias("c")).collect()}
    assert got["22.0"] == (D("22.0000000000"), 22, 22)
    assert got["0"] == (D("0E-10"), 0, None)
    for junk in ["NA", "N/A", "null", "NaN", "-", "1,204.5", "see note", "1e5", "", "+3"]:
        assert got[junk] == (None, None, None), junk
    assert got["-5.2"][0] == D("-5.2") and got["-5.2"][1] is None
    assert got[" 7 "] == (D(7), 7, 7)
    assert got["2021.5"][1] is None


def test_required_columns_name_every_missing_one(spark):
    gas = _gas(spark, [{"ghgrp_id": "G1"}]).drop("co2_tonnes", "sf6_co2e")
    with pytest.raises(ValueError) as err:
        cleaning.require_columns(gas, GAS_REQUIRED_COLUMNS, "gas_reports")
    assert "gas_reports" in str(err.value) and "co2_tonnes" in str(err.value) and "sf6_co2e" in str(err.value)
    ok = cleaning.require_columns(_gas(spark, [{}]).withColumn("extra", F.lit(1)), GAS_REQUIRED_COLUMNS, "gas")
    assert [r.column for r in ok.collect()] == GAS_REQUIRED_COLUMNS


@pytest.fixture(scope="module")
def identity_case(spark):
    gas = _gas(
        spark,
        [
            {"ghgrp_id": "G1", "reference_year": "2020", "facility_name": "Old Plant", "npri_id": "11", "co2_tonnes": "100"},
            {
                "ghgrp_id": "G1", "reference_year": "2024", "facility_name": "New Plant", "npri_id": "0",
                "co2_tonnes": "200", "ch4_tonnes": "2", "ch4_co2e": "56", "hfc_total_co2e": "7",
            },
            {
                "ghgrp_id": "G2", "reference_year": "2022", "facility_name": "Mill", "npri_id": "22.0",
                "co2_tonnes": "-5", "n2o_tonnes": "1", "sf6_tonnes": "0.1", "sf6_co2e": "0.004",
            },
            {"ghgrp_id": "G2", "reference_year": "2023", "facility_name": "Mill", "npri_id": "22", "co2_tonnes": "0", "pfc_total_co2e": "abc"},
        ],
    )
    dim = identity.facility_dimension(gas)
    return gas, dim


def test_dimension_newest_row_wins_whole(identity_case):
    _, dim = identity_case
    rows = sorted((r.facility_id, r.ghgrp_id, r.facility_name, r.npri_id) for r in dim.collect())
    assert rows == [(1, "G1", "New Plant", None), (2, "G2", "Mill", 22)]


def test_gas_facts_unpivot_and_drops(identity_case):
    gas, dim = identity_case
    facts = identity.gas_fact_rows(gas, dim)
    got = sorted((r.facility_id, r.year, r.gas_type, r.quantity_tonnes, r.quantity_co2e_tonnes) for r in facts.collect())
    assert got == sorted(
        [
            (1, 2020, "CO2", D("100.00"), D("100.00")),
            (1, 2024, "CO2", D("200.00"), D("200.00")),
            (1, 2024, "CH4", D("2.00"), D("56.00")),
            (1, 2024, "HFC", None, D("7.00")),
            (2, 2022, "CO2", D("-5.00"), D("-5.00")),
            (2, 2022, "SF6", D("0.10"), D("0.00")),
        ]
    )
    latest = {r.facility_id: r.latest_year for r in trend.latest_totals(trend.yearly_totals(facts)).collect()}
    assert latest[2] == 2022


def test_source_rows(spark, identity_case):
    _, dim = identity_case
    schema = "ghgrp_id string, reference_year string, facility_name string, province string, npri_id string, source_category string, quantity_co2e_tonnes string"
    source = spark.createDataFrame(
        [
            ("G1", "2023", "x", "AB", "1", "EC_FlaringEmissions", "10"),
            ("G1", "2023", "x", "AB", "1", "EC_New", None),
            ("G2", "2023", "x", "AB", "1", None, "5"),
            ("G9", "2023", "x", "AB", "1", None, None),
            (None, "2023", "x", "AB", "1", "EC_WasteEmissions", "1"),
        ],
        schema,
    )
    facts = sorted((r.facility_id, r.source_category, r.quantity_co2e_tonnes) for r in identity.source_fact_rows(source, dim).collect())
    assert facts == [(1, "EC_New", None), (1, "Fugitives (Flaring)", D("10.00"))]
    rejects = sorted((r.ghgrp_id or "", r.reason) for r in identity.source_rejects(source, dim).collect())
    assert rejects == [("", "orphan_facility"), ("G2", "blank_category"), ("G9", "orphan_facility")]


def test_matching_rules(spark):
    dim = spark.createDataFrame(
        [(1, "Alpha", 10), (2, "Beta", 10), (3, "Gamma Ltd", None), (4, "GAMMA", None), (5, "Delta", 50)],
        "facility_id int, facility_name string, npri_id bigint",
    )
    flat_schema = T.StructType([T.StructField(c, T.StringType()) for c in ["npri_id", "ghgrp_id", "year", "facility_name", "province", "naics_code", "city"]] + [T.StructField("has_p2_plan", T.BooleanType()), T.StructField("has_p2_activity", T.BooleanType())])
    flat = spark.createDataFrame(
        [
            ("10", None, "2020", "Delta", "AB", "1", "Here", True, None),
            ("10", None, "2020", "Delta", "AB", "1", "There", True, None),
            ("0", None, "2020", "Gamma, Inc.", "AB", "1", "x", False, False),
            ("99", None, "2020", "Delta", "AB", "1", "x", False, False),
            ("77", None, "2020", "Omega", "AB", "1", "x", False, False),
        ],
        flat_schema,
    )
    dedup = registry.dedupe_registry(flat)
    assert dedup.count() == 4
    matched = registry.match_with_fallback(registry.parse_registry(dedup), dim)
    got = {r.facility_name + "|" + str(r.npri_id): (r.facility_id, r.match_method) for r in matched.collect()}
    assert got == {
        "Delta|10": (1, "id"),
        "Gamma, Inc.|None": (4, "name"),
        "Delta|99": (5, "name"),
        "Omega|77": (None, None),
    }
    audit = registry.match_audit(matched).first()
    assert (audit.total_records, audit.matched_by_id, audit.matched_by_name, audit.unmatched) == (4, 1, 2, 1)
    clean = registry.clean_registry_records(matched)
    assert {r.has_p2_activity for r in clean.where("npri_id = 10").collect()} == {True}
    strict = registry.clean_registry_records(matched, blank_as=False)
    assert {r.has_p2_activity for r in strict.where("npri_id = 10").collect()} == {False}
    ties = {(r.kind, r.value): (r.facility_count, r.chosen_facility_id) for r in registry.match_ties(dim).collect()}
    assert ties == {("id", "10"): (2, 1), ("name", "gamma"): (2, 4)}


YEARLY = {
    1: {2020: "100000", 2021: "120000", 2022: "130000", 2023: "140000", 2024: "150000"},
    2: {2018: "200000", 2020: "125000", 2023: "90000", 2024: "100000"},
    3: {2020: "20000", 2021: "67.80", 2024: "16000"},
    4: {2023: "30000", 2024: "25000"},
    5: {2021: "100", 2024: "10000"},
    6: {2019: "500", 2021: "0", 2024: "24999.99"},
    7: {2007: "400000", 2010: "300000"},
}


@pytest.fixture(scope="module")
def yearly(spark):
    rows = [(f, y, D(v)) for f, years in YEARLY.items() for y, v in years.items()]
    return spark.createDataFrame(rows, "facility_id int, year smallint, total_co2e_tonnes decimal(28,2)")


def test_trend_as_of_baseline(yearly):
    got = {r.facility_id: (r.latest_year, r.three_year_emissions_trend_pct, r.trend_baseline_flag) for r in trend.compute_trend(yearly).collect()}
    assert got == {
        1: (2024, D("25.00"), None),
        2: (2024, D("-20.00"), None),
        3: (2024, D("23498.82"), "low_base"),
        4: (2024, None, None),
        5: (2024, D("9900.00"), None),
        6: (2024, None, None),
        7: (2010, D("-25.00"), None),
    }
    base = {r.facility_id: (r.base_year, r.base_total) for r in trend.baseline_asof(yearly).collect()}
    assert base[2] == (2020, D("125000.00")) and base[6] == (2021, D("0.00")) and base[4] == (None, None)
    peak = {r.facility_id: (r.peak_total, r.peak_year) for r in trend.peak_totals(yearly).collect()}
    assert peak[2] == (D("200000.00"), 2018) and peak[7] == (D("400000.00"), 2007)


def test_trend_overflow_fails_the_job(spark):
    yearly = spark.createDataFrame([(1, 2020, D("0.01")), (1, 2024, D("9999999999"))], "facility_id int, year smallint, total_co2e_tonnes decimal(28,2)")
    with pytest.raises(Exception):
        trend.compute_trend(yearly).collect()


@pytest.fixture(scope="module")
def enriched(spark, yearly):
    dim = spark.createDataFrame(
        [
            (1, "F1", "AB", "Power"),
            (2, "F2", "AB", "Power"),
            (3, "F3", "NS", "Tires"),
            (4, "F4", "NS", "Tires"),
            (5, "F5", "ON", "Waste"),
            (6, "F6", "ON", "Waste"),
            (7, "F7", "ON", "Power"),
            (8, "F8", "AB", "Waste"),
        ],
        "facility_id int, facility_name string, province string, naics_description string",
    )
    p2 = spark.createDataFrame(
        [
            (1, 11, 2022, False, False),
            (1, 11, 2023, True, True),
            (2, 12, 2020, True, True),
            (2, 12, 2024, False, True),
            (4, 14, 2024, True, False),
            (None, 99, 2024, True, True),
        ],
        "facility_id int, npri_id bigint, year smallint, has_p2_plan boolean, has_p2_activity boolean",
    )
    flags = registry.latest_p2_flags(p2)
    return reconcile.enrich(dim, trend.compute_trend(yearly), flags), flags


def test_enrichment_and_headlines(enriched):
    en, flags = enriched
    plans = {r.facility_id: r.has_p2_plan for r in en.collect()}
    assert [f for f, p in sorted(plans.items()) if p == 1] == [1, 4]
    tiers = {r.facility_id: r.emitter_tier for r in reporting.p2_gap_analysis(en).collect()}
    assert {f for f, t in tiers.items() if t == TIER_TOP} == {1, 2, 7}
    assert {f for f, t in tiers.items() if t == TIER_LARGE} == {4}
    assert {f for f, t in tiers.items() if t == TIER_REPORTING} == {3, 5, 6, 8}
    h = reconcile.headline(en).first()
    assert (h.top_emitters, h.without_plan, h.pct_without_plan) == (3, 2, 66.7)
    m = reconcile.headline_matched_only(en, flags).first()
    assert (m.matched_top_emitters, m.matched_without_plan, m.matched_pct_without_plan, m.unmatched_top_emitters) == (2, 1, 50.0, 1)
    assert reconcile.headline(en.where("facility_id in (3, 5)")).count() == 0


def test_rollups(enriched):
    en, _ = enriched
    prov = {r.province: (r.facility_count, r.total_co2e_tonnes, round(r.pct_with_p2_plan, 6)) for r in reporting.province_summary(en).collect()}
    assert prov == {"AB": (3, D("250000.00"), round(1 / 3, 6)), "NS": (2, D("41000.00"), 0.5), "ON": (3, D("334999.99"), 0.0)}
    sect = {r.naics_description: r for r in reporting.sector_summary(en).collect()}
    assert sect["Power"].facility_count == 3 and sect["Power"].total_co2e_tonnes == D("550000.00")
    assert abs(sect["Power"].avg_3yr_trend_pct - (-20 / 3)) < 1e-9
    assert sect["Tires"].avg_3yr_trend_pct == pytest.approx(23498.82)
    assert sect["Waste"].avg_co2e_tonnes == pytest.approx(17499.995)
    share = {r.province: r.share for r in reporting.province_share(reporting.province_summary(en)).collect()}
    assert abs(share["AB"] - 0.4) < 1e-12 and abs(share["NS"] - 0.6) < 1e-12 and share["ON"] == 0.0


def test_flags_blank_as(spark):
    df = spark.createDataFrame([(None,), (True,), (False,)], "f boolean")
    assert [r[0] for r in df.select(to_flag("f")).collect()] == [True, True, False]
    assert [r[0] for r in df.select(to_flag("f", blank_as=False)).collect()] == [False, True, False]


def test_yearly_outliers(spark):
    rows = [
        (1, 2019, "1000"), (1, 2020, "50"), (1, 2021, "900"),          # dip between two normal years
        (2, 2019, "100"), (2, 2020, "5000"), (2, 2021, "120"),         # spike
        (3, 2019, "0"), (3, 2020, "5000"), (3, 2021, "100"),           # zero neighbour: not judged
        (4, 2019, "1000"), (4, 2020, "200"), (4, 2021, "900"),         # low but not tenfold
        (5, 2020, "10"), (5, 2021, "100000"),                          # last year has no next neighbour
    ]
    yearly = spark.createDataFrame([(f, y, D(v)) for f, y, v in rows], "facility_id int, year smallint, total_co2e_tonnes decimal(28,2)")
    got = sorted((r.facility_id, r.year, r.kind) for r in trend.yearly_outliers(yearly).collect())
    assert got == [(1, 2020, "dip"), (2, 2020, "spike")]
