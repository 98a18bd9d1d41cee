"""Data-quality audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.operators import cleaning, identity, quality, reconcile, trend
from plangap.plans.stages import Stages

# Not-null columns of the stored tables.
NOT_NULL = {
    "dim_facility": ["facility_id", "facility_name"],
    "fact_emissions_by_gas": ["facility_id", "year", "gas_type"],
    "fact_emissions_by_source": ["facility_id", "year", "source_category"],
    "fact_facility_enriched": ["facility_id", "facility_name"],
}


def stored_table_checks(stages: Stages) -> dict:
    """Each stored table's rows before casting, its key and not-null columns."""
    wide_trend = trend.trend_wide(stages.yearly)
    enriched_wide = (
        stages.dim.select("facility_id", "facility_name", "province", "naics_description")
        .join(wide_trend, "facility_id", "left")
    )
    return {
        "dim_facility": (stages.dim, "facility_id", NOT_NULL["dim_facility"]),
        "fact_emissions_by_gas": (
            stages.gas_wide,
            None,
            NOT_NULL["fact_emissions_by_gas"],
        ),
        "fact_emissions_by_source": (
            stages.source_wide,
            None,
            NOT_NULL["fact_emissions_by_source"],
        ),
        "fact_facility_enriched": (enriched_wide, "facility_id", NOT_NULL["fact_facility_enriched"]),
    }


def constraint_violations_of(stages: Stages) -> DataFrame:
    return quality.constraint_violations(stored_table_checks(stages))


def orphans_of(stages: Stages) -> DataFrame:
    return quality.orphan_rows(
        stages.dim,
        {
            "fact_emissions_by_gas": stages.gas_facts,
            "fact_emissions_by_source": stages.source_facts,
            "fact_facility_enriched": stages.enriched,
        },
    )


def orphan_fact_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact and enriched rows whose facility has no dimension row."""
    return orphans_of(Stages(spark, input_dir))


def constraint_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Key, not-null, length and range violations of the tables about to be stored."""
    return constraint_violations_of(Stages(spark, input_dir))


def cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cleaning run's counts, printed too."""
    s = Stages(spark, input_dir)
    rejects = identity.source_rejects(s.source, s.dim)
    # The gas fact has a row for each reported gas, whatever its facility's key.
    counts = quality.cleaning_audit(s.dim, s.gas_measures, s.source_facts, rejects, s.flat, s.dedup, s.gas)
    row = counts.first()
    print("Cleaning counts:", row.asDict())
    return spark.createDataFrame([row], counts.schema)


def identity_fragmentation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facilities that keying by name would split."""
    return quality.identity_fragmentation(Stages(spark, input_dir).gas)


def repeated_facility_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facility-years with more than one gas row."""
    return quality.repeated_facility_years(Stages(spark, input_dir).gas)


def conflicting_registry_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registry facility-years whose deduplicated records disagree on the flags."""
    return quality.conflicting_registry_flags(Stages(spark, input_dir).dedup)


def _by_facility_id(rows: DataFrame, stages: Stages) -> DataFrame:
    """Rows already reduced per ``ghgrp_id``, which gives way to ``facility_id``."""
    others = [c for c in rows.columns if c != "ghgrp_id"]
    return identity.attach_facility_id(rows, stages.dim).select("facility_id", *others)


def name_variants_per_facility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Name spellings and name keys per facility."""
    s = Stages(spark, input_dir)
    return _by_facility_id(quality.name_variants_per_facility(s.gas), s)


def _headline_row(stages: Stages, identity_key: str) -> DataFrame:
    enriched, flags = stages.enriched, stages.flags
    head = reconcile.headline(enriched)
    matched = reconcile.headline_matched_only(enriched, flags)
    facilities = stages.dim.agg(F.count(F.lit(1)).alias("facilities"))
    parts = [
        facilities.select(F.inline(F.array(F.struct(F.lit("facilities").alias("m"), F.col("facilities").cast("double").alias("v"))))),
        head.select(
            F.inline(
                F.array(
                    F.struct(F.lit("top_emitters").alias("m"), F.col("top_emitters").cast("double").alias("v")),
                    F.struct(F.lit("without_plan").alias("m"), F.col("without_plan").cast("double").alias("v")),
                    F.struct(F.lit("pct_without_plan").alias("m"), F.col("pct_without_plan").alias("v")),
                )
            )
        ),
        matched.select(
            F.inline(
                F.array(
                    F.struct(F.lit("unmatched_top_emitters").alias("m"), F.col("unmatched_top_emitters").cast("double").alias("v")),
                    F.struct(F.lit("unmatched_pct").alias("m"), F.col("unmatched_pct").alias("v")),
                )
            )
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def m(name: str) -> F.Column:
        return F.max(F.when(F.col("m") == name, F.col("v")))

    return rows.agg(
        F.lit(identity_key).alias("identity_key"),
        m("facilities").cast("bigint").alias("facilities"),
        F.coalesce(m("top_emitters"), F.lit(0.0)).cast("bigint").alias("top_emitters"),
        F.coalesce(m("without_plan"), F.lit(0.0)).cast("bigint").alias("without_plan"),
        m("pct_without_plan").alias("pct_without_plan"),
        F.coalesce(m("unmatched_top_emitters"), F.lit(0.0)).cast("bigint").alias("unmatched_top_emitters"),
        m("unmatched_pct").alias("unmatched_pct"),
    )


def headline_keyed_by_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """The headline computed twice: facilities keyed by stable ID (as built) and
    keyed by normalised name (renamed facilities split, different facilities
    with one name merge).  The gap between the rows is the overstatement the
    ID fix removes."""
    by_id = _headline_row(Stages(spark, input_dir), "ghgrp_id")
    by_name = _headline_row(Stages(spark, input_dir, key_by_name=True), "name_key")
    return by_id.unionByName(by_name)


def facility_name_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each facility's reported names with the years they were used."""
    s = Stages(spark, input_dir)
    rows = cleaning.parse_gas_identity(s.gas).select("ghgrp_id", "facility_name", "year")
    return _by_facility_id(quality.facility_name_history(rows), s)


def facility_attribute_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Years in which each facility's reported province or sector changed."""
    s = Stages(spark, input_dir)
    rows = cleaning.parse_gas_identity(s.gas).where(F.col("year").isNotNull())
    return _by_facility_id(quality.facility_attribute_changes(rows), s)
