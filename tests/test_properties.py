"""Properties: results do not depend on row order or partitioning, keys are dense,
matching keeps the row count.  Inputs are generated, including odd rows."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plangap.config import GAS_REQUIRED_COLUMNS
from plangap.operators import identity, registry, trend

IDS = st.sampled_from(["G1", "G2", "G3", "g1", "G1 ", None])
YEARS = st.sampled_from(["2019", "2020", "2021.0", "2022", "2024", "NA", None])
NAMES = st.sampled_from(["Acme Inc.", "ACME", "Mill, Ltd", "Mill", None, "Usine Ltée"])
NUMS = st.sampled_from(["100", "0", "-5", "0.004", "1,204.5", "NaN", "12.345", None, "250000"])
NPRI = st.sampled_from(["0", "11", "22.0", "NA", None, "33"])

ROW = st.fixed_dictionaries(
    {
        "ghgrp_id": IDS,
        "reference_year": YEARS,
        "facility_name": NAMES,
        "npri_id": NPRI,
        "province": st.sampled_from(["AB", "ON", None]),
        "co2_tonnes": NUMS,
        "ch4_co2e": NUMS,
        "sf6_tonnes": NUMS,
        "sf6_co2e": NUMS,
    }
)


def _frame(spark, rows, partitions):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in GAS_REQUIRED_COLUMNS])
    data = [tuple(r.get(c) for c in GAS_REQUIRED_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schema).repartition(partitions)


def _canon(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_dimension_and_trend_ignore_order_and_partitioning(spark, rows):
    a = _frame(spark, rows, 1)
    b = _frame(spark, list(reversed(rows)), 5)
    dim_a, dim_b = identity.facility_dimension(a), identity.facility_dimension(b)
    assert _canon(dim_a) == _canon(dim_b)
    n = dim_a.count()
    assert sorted(r.facility_id for r in dim_a.collect()) == list(range(1, n + 1))
    ta = trend.compute_trend(trend.yearly_totals(identity.gas_fact_rows(a, dim_a)))
    tb = trend.compute_trend(trend.yearly_totals(identity.gas_fact_rows(b, dim_b)))
    assert _canon(ta) == _canon(tb)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), names=st.lists(NAMES, min_size=1, max_size=20))
def test_matching_keeps_row_count(spark, rows, names):
    dim = identity.facility_dimension(_frame(spark, rows, 3))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["npri_id", "ghgrp_id", "year", "facility_name", "province", "naics_code"]] + [T.StructField("has_p2_plan", T.BooleanType()), T.StructField("has_p2_activity", T.BooleanType())])
    flat = spark.createDataFrame([(str(i % 4 * 11), None, "2020", n, None, None, None, True) for i, n in enumerate(names)], schema)
    records = registry.parse_registry(registry.dedupe_registry(flat))
    matched = registry.match_with_fallback(records, dim)
    assert matched.count() == records.count()
    ids = {r.facility_id for r in dim.collect()}
    assert {r.facility_id for r in matched.where(F.col("facility_id").isNotNull()).collect()} <= ids


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_headline_stable_under_shuffle_partitions(spark, sf_small, partitions):
    from plangap.plans import reports

    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        row = reports.top_emitter_headline(spark, sf_small).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    base = reports.top_emitter_headline(spark, sf_small).first()
    assert tuple(row) == tuple(base)
