"""Spark schemas of the landed inputs and the stored tables.

Stored tables carry the types the reporting store enforces; ``MAX_LENGTHS``
records the character limits of its text columns, which Spark's string type
does not enforce and ``operators.quality.constraint_violations`` checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

from plangap.config import P2_MAPPED_COLUMNS

_S = T.StringType()

REGISTRY_RECORD = T.StructType(
    [
        T.StructField("npriID", _S),
        T.StructField("ghgrpID", _S),
        T.StructField("year", _S),
        T.StructField("company", _S),
        T.StructField("facility", _S),
        T.StructField("city", _S),
        T.StructField("province", T.StructType([T.StructField("en", _S)])),
        T.StructField("naics", T.StructType([T.StructField("id", _S), T.StructField("en", _S)])),
        T.StructField("reportType", T.StructType([T.StructField("en", _S)])),
        T.StructField("hasP2Plan", T.BooleanType()),
        T.StructField("hasP2Activity", T.BooleanType()),
    ]
)

# One landed search-result page.
# A flat record's mapped fields, before any parsing.
P2_MAPPED = T.StructType([T.StructField(c, T.BooleanType() if c.startswith("has_") else _S) for c in P2_MAPPED_COLUMNS])

REGISTRY_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("records_total", T.LongType()),
        T.StructField("data", T.ArrayType(REGISTRY_RECORD)),
    ]
)

# One search response as the registry API returns it (landed as a JSON file).
REGISTRY_RESPONSE = T.StructType(
    [
        T.StructField("recordsTotal", T.LongType()),
        T.StructField("data", T.ArrayType(REGISTRY_RECORD)),
    ]
)

DIM_FACILITY = T.StructType(
    [
        T.StructField("facility_id", T.IntegerType()),
        T.StructField("ghgrp_id", _S),
        T.StructField("facility_name", _S),
        T.StructField("npri_id", T.LongType()),
        T.StructField("province", _S),
        T.StructField("naics_code", _S),
        T.StructField("naics_description", _S),
    ]
)

FACT_GAS = T.StructType(
    [
        T.StructField("facility_id", T.IntegerType()),
        T.StructField("year", T.ShortType()),
        T.StructField("gas_type", _S),
        T.StructField("quantity_tonnes", T.DecimalType(18, 2)),
        T.StructField("quantity_co2e_tonnes", T.DecimalType(18, 2)),
    ]
)

FACT_SOURCE = T.StructType(
    [
        T.StructField("facility_id", T.IntegerType()),
        T.StructField("year", T.ShortType()),
        T.StructField("source_category", _S),
        T.StructField("quantity_co2e_tonnes", T.DecimalType(18, 2)),
    ]
)

P2_RECORD = T.StructType(
    [
        T.StructField("facility_id", T.IntegerType()),
        T.StructField("npri_id", T.LongType()),
        T.StructField("year", T.ShortType()),
        T.StructField("has_p2_plan", T.BooleanType()),
        T.StructField("has_p2_activity", T.BooleanType()),
    ]
)

TREND = T.StructType(
    [
        T.StructField("facility_id", T.IntegerType()),
        T.StructField("latest_year", T.ShortType()),
        T.StructField("latest_year_co2e_tonnes", T.DecimalType(18, 2)),
        T.StructField("three_year_emissions_trend_pct", T.DecimalType(10, 2)),
        T.StructField("trend_baseline_flag", _S),
    ]
)

ENRICHED = T.StructType(
    [
        T.StructField("facility_id", T.IntegerType()),
        T.StructField("facility_name", _S),
        T.StructField("province", _S),
        T.StructField("naics_description", _S),
        T.StructField("latest_year", T.ShortType()),
        T.StructField("latest_year_co2e_tonnes", T.DecimalType(18, 2)),
        T.StructField("three_year_emissions_trend_pct", T.DecimalType(10, 2)),
        T.StructField("trend_baseline_flag", _S),
        T.StructField("has_p2_plan", T.IntegerType()),
        T.StructField("has_p2_activity", T.IntegerType()),
        T.StructField("load_timestamp", T.TimestampType()),
    ]
)

# Stored fact tables gain a row_id when loaded.
FACT_GAS_STORED = T.StructType([T.StructField("row_id", T.LongType(), False)] + FACT_GAS.fields)
FACT_SOURCE_STORED = T.StructType([T.StructField("row_id", T.LongType(), False)] + FACT_SOURCE.fields)

# Character limits of the stored text columns.
MAX_LENGTHS = {
    "ghgrp_id": 50,
    "facility_name": 300,
    "province": 50,
    "naics_code": 20,
    "naics_description": 300,
    "gas_type": 20,
    "source_category": 100,
    "trend_baseline_flag": 20,
}

# Decimal (precision, scale) limits of the stored numeric columns.
DECIMAL_LIMITS = {
    "quantity_tonnes": (18, 2),
    "quantity_co2e_tonnes": (18, 2),
    "latest_year_co2e_tonnes": (18, 2),
    "three_year_emissions_trend_pct": (10, 2),
}
