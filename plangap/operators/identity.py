"""Facility identity: the dimension, surrogate keys and key lookups.

Facilities are keyed by the emissions program's stable ``ghgrp_id``, never by
name, because facilities are renamed over time.  The newest report row wins
whole, so an older registry ID is not recovered when the newest row lacks one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap import schemas
from plangap.functions import decode_labels, round_half_up, to_number, to_year
from plangap.operators.cleaning import conform, drop_blank_category, drop_empty_measures, parse_gas_identity, unpivot_gases
from plangap.operators.ordering import latest_per_key, ordered_position

ATTRIBUTES = ["facility_name", "npri_id", "province", "naics_code", "naics_description"]

# Newest year first (null years last), then the attributes ascending, nulls last.
NEWEST_ROW_ORDER = [("year", True)] + [(c, False) for c in ATTRIBUTES]


def latest_facility_attributes(gas: DataFrame) -> DataFrame:
    """One row per distinct ``ghgrp_id`` (nulls form one group) from its newest report."""
    parsed = parse_gas_identity(gas)
    latest = latest_per_key(parsed, ["ghgrp_id"], NEWEST_ROW_ORDER, ["year"] + ATTRIBUTES)
    return latest.select(
        "ghgrp_id",
        F.col("year").alias("latest_year"),
        *ATTRIBUTES,
    )


def assign_surrogate_key(latest: DataFrame, name: str = "facility_id") -> DataFrame:
    """Number facilities 1..N by newest year descending, then ``ghgrp_id`` ascending (nulls last)."""
    return ordered_position(latest, [("latest_year", True), ("ghgrp_id", False)], name=name)


def facility_dimension(gas: DataFrame, keep_latest_year: bool = False) -> DataFrame:
    """The facility dimension: surrogate key, ``ghgrp_id`` and newest attributes."""
    dim = assign_surrogate_key(latest_facility_attributes(gas))
    cols = ["facility_id", "ghgrp_id", "facility_name", "npri_id", "province", "naics_code", "naics_description"]
    return dim.select(*cols, *(["latest_year"] if keep_latest_year else []))


def attach_facility_id(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Many-to-one lookup of ``facility_id`` by ``ghgrp_id``.

    A null ID finds the facility formed by null IDs.  The
    join strategy is left to adaptive execution (broadcast when the
    dimension is small at run time, else a sort-merge join with skew splits).
    """
    lookup = dim.select(F.col("ghgrp_id").alias("_dim_ghgrp_id"), "facility_id")
    return df.join(lookup, df["ghgrp_id"].eqNullSafe(lookup["_dim_ghgrp_id"]), "left").drop("_dim_ghgrp_id")


def gas_measure_rows(gas: DataFrame) -> DataFrame:
    """Reported gas rows keyed by ``ghgrp_id``: empty measures and null years
    dropped, quantities rounded to the stored 2 places."""
    long = drop_empty_measures(unpivot_gases(gas)).where(F.col("year").isNotNull())
    return long.select(
        "ghgrp_id",
        "year",
        "gas_type",
        round_half_up("quantity_tonnes", 2).alias("quantity_tonnes"),
        round_half_up("quantity_co2e_tonnes", 2).alias("quantity_co2e_tonnes"),
    )


def gas_fact_rows_wide(gas: DataFrame, dim: DataFrame) -> DataFrame:
    """Gas facts before the stored types are applied (quantities rounded, not yet cast)."""
    facts = attach_facility_id(gas_measure_rows(gas), dim)
    return facts.select("facility_id", "year", "gas_type", "quantity_tonnes", "quantity_co2e_tonnes")


def gas_fact_rows(gas: DataFrame, dim: DataFrame) -> DataFrame:
    """The long emissions-by-gas fact: one row per facility, year and reported gas."""
    return conform(gas_fact_rows_wide(gas, dim), schemas.FACT_GAS)


def _source_with_keys(source: DataFrame, dim: DataFrame) -> DataFrame:
    # A null ghgrp_id belongs to the facility that null IDs form, as in the gas fact.
    return attach_facility_id(source, dim)


def source_fact_rows_wide(source: DataFrame, dim: DataFrame) -> DataFrame:
    keyed = _source_with_keys(source, dim).where(F.col("facility_id").isNotNull())
    kept = drop_blank_category(keyed)
    return kept.select(
        "facility_id",
        to_year("reference_year").alias("year"),
        decode_labels("source_category").alias("source_category"),
        round_half_up(to_number("quantity_co2e_tonnes"), 2).alias("quantity_co2e_tonnes"),
    )


def source_fact_rows(source: DataFrame, dim: DataFrame) -> DataFrame:
    """Emissions by source with decoded labels; blank categories and unknown facilities dropped."""
    return conform(source_fact_rows_wide(source, dim), schemas.FACT_SOURCE)


def source_rejects(source: DataFrame, dim: DataFrame) -> DataFrame:
    """The source rows the fact drops, with the reason (orphan first, then blank category)."""
    keyed = _source_with_keys(source, dim)
    reason = F.when(F.col("facility_id").isNull(), F.lit("orphan_facility")).when(
        F.col("source_category").isNull(), F.lit("blank_category")
    )
    return keyed.select(
        "ghgrp_id", "reference_year", "source_category", "quantity_co2e_tonnes", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def assign_row_id(df: DataFrame, after: int | None) -> DataFrame:
    """Add a unique, meaningless ``row_id`` greater than ``after``.

    ``monotonically_increasing_id`` is unique across partitions without any
    shuffle; shifting it past the stored maximum keeps appended IDs unique.
    """
    start = 0 if after is None else int(after) + 1
    return df.select((F.monotonically_increasing_id() + F.lit(start)).alias("row_id"), *df.columns)
