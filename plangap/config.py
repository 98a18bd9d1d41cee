"""Configuration: column maps, the gas spec, labels, suffixes and thresholds.

Every value here is a default; the operators take them as arguments so a
publisher's renamed headers or a different threshold need no code change.
"""

from __future__ import annotations

# Canonical gas-report columns, in mapping order (identity, parsed as text).
GAS_ID_COLUMNS = [
    "ghgrp_id",
    "reference_year",
    "facility_name",
    "province",
    "npri_id",
    "naics_code",
    "naics_description",
]

# Gas spec: (gas_type, tonnes column, CO2e column).  CO2 has no CO2e column
# because its CO2e equals its tonnes; HFC and PFC are reported as CO2e only.
GAS_SPEC = [
    ("CO2", "co2_tonnes", None),
    ("CH4", "ch4_tonnes", "ch4_co2e"),
    ("N2O", "n2o_tonnes", "n2o_co2e"),
    ("HFC", None, "hfc_total_co2e"),
    ("PFC", None, "pfc_total_co2e"),
    ("SF6", "sf6_tonnes", "sf6_co2e"),
]

GAS_TYPES = [g for g, _, _ in GAS_SPEC]

GAS_MEASURE_COLUMNS = [
    "co2_tonnes",
    "ch4_tonnes",
    "ch4_co2e",
    "n2o_tonnes",
    "n2o_co2e",
    "hfc_total_co2e",
    "pfc_total_co2e",
    "sf6_tonnes",
    "sf6_co2e",
]

# Every column the gas file must carry, in the order they are checked.
GAS_REQUIRED_COLUMNS = GAS_ID_COLUMNS + GAS_MEASURE_COLUMNS

SOURCE_REQUIRED_COLUMNS = [
    "ghgrp_id",
    "reference_year",
    "facility_name",
    "province",
    "npri_id",
    "source_category",
    "quantity_co2e_tonnes",
]

# Bilingual headers of the published CSV exports, mapped to canonical names.
GAS_EXPORT_HEADERS = {
    "GHGRP ID No. / No d'identification du PDGES": "ghgrp_id",
    "Reference Year / Année de référence": "reference_year",
    "Facility Name / Nom de l'installation": "facility_name",
    "Facility Province or Territory / Province ou territoire de l'installation": "province",
    "Facility NPRI ID / Numéro d'identification de l'INRP": "npri_id",
    "Facility NAICS Code / Code SCIAN de l'installation": "naics_code",
    "English Facility NAICS Code Description / Description du code SCIAN de l'installation en anglais": "naics_description",
    "CO2 (tonnes)": "co2_tonnes",
    "CH4 (tonnes)": "ch4_tonnes",
    "CH4 (tonnes CO2e / tonnes éq. CO2)": "ch4_co2e",
    "N2O (tonnes)": "n2o_tonnes",
    "N2O (tonnes CO2e / tonnes éq. CO2)": "n2o_co2e",
    "HFC Total (tonnes CO2e / tonnes éq. CO2)": "hfc_total_co2e",
    "PFC Total (tonnes CO2e / tonnes éq. CO2)": "pfc_total_co2e",
    "SF6 (tonnes)": "sf6_tonnes",
    "SF6 (tonnes CO2e / tonnes éq. CO2)": "sf6_co2e",
}

# The source export's quantity header has two spaces before "- excl.".
SOURCE_EXPORT_HEADERS = {
    "GHGRP ID No. / No d'identification du PDGES": "ghgrp_id",
    "Reference Year / Année de référence": "reference_year",
    "Facility Name / Nom de l'installation": "facility_name",
    "Facility Province or Territory / Province ou territoire de l'installation": "province",
    "Facility NPRI ID / Numéro d'identification de l'INRP": "npri_id",
    "Emission Source / Source d'emission": "source_category",
    "Total Emissions from Source (tonnes CO2e) / Émissions totales de la Source (tonnes éq. CO2)  - excl. CO2bio": "quantity_co2e_tonnes",
}

# Emission source codes and their display labels (exact, case-sensitive).
SOURCE_CATEGORY_LABELS = {
    "EC_GeneralStationaryCombustionEmissions": "Stationary Fuel Combustion",
    "EC_IndustrialProcessEmissions": "Industrial Process",
    "EC_OnSiteTransportationEmissions": "On-site Transportation",
    "EC_WasteEmissions": "Waste",
    "EC_WastewaterEmissions": "Wastewater",
    "EC_VentingEmissions": "Fugitives (Venting)",
    "EC_FlaringEmissions": "Fugitives (Flaring)",
    "EC_FugitiveEmissions": "Fugitives (Leakage)",
    "EC_CO2BiomassCombustion": "CO2 from Biomass Combustion",
}

# Legal-form words removed from facility names when building name keys.
# Dots are deleted before suffixes, so "inc." and "inc" are the same word.
LEGAL_SUFFIXES = ["inc", "ltd", "ltee", "ltée", "corp", "llc"]

# Columns of the raw P2 file, in file order.
RAW_P2_COLUMNS = [
    "npri_id",
    "ghgrp_id",
    "year",
    "company",
    "facility_name",
    "city",
    "province",
    "naics_code",
    "naics_description",
    "report_type",
    "has_p2_plan",
    "has_p2_activity",
]

# The eight registry fields the cleaning job maps; duplicates are judged on these.
P2_MAPPED_COLUMNS = [
    "npri_id",
    "ghgrp_id",
    "year",
    "facility_name",
    "province",
    "naics_code",
    "has_p2_plan",
    "has_p2_activity",
]

TOP_EMITTER_THRESHOLD = 100000
LARGE_EMITTER_THRESHOLD = 25000
TREND_YEARS = 3
LOW_BASE_RATIO = 0.01

TIER_TOP = "Top emitter (100kt+)"
TIER_LARGE = "Large emitter (25-100kt)"
TIER_REPORTING = "Reporting threshold (10-25kt)"

# Stored table names.
DIM_FACILITY = "dim_facility"
FACT_GAS = "fact_emissions_by_gas"
FACT_SOURCE = "fact_emissions_by_source"
FACT_ENRICHED = "fact_facility_enriched"
P2_DOCUMENTS = "p2_documents"

# Reporting views published for SQL users.
VIEW_GAP = "vw_p2_gap_analysis"
VIEW_SECTOR = "vw_sector_summary"
VIEW_PROVINCE = "vw_province_summary"
VIEW_TREND = "vw_emissions_trend_by_gas"
