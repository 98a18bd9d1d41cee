"""Emissions cleaning queries over a folder of landed inputs.

Each function takes ``(spark, input_dir)`` and returns a DataFrame; the heavy
lifting is in ``plangap.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap import schemas
from plangap.config import DIM_FACILITY, FACT_GAS, FACT_SOURCE, GAS_REQUIRED_COLUMNS, SOURCE_REQUIRED_COLUMNS
from plangap.functions import clean_id
from plangap.operators import cleaning, identity
from plangap.plans.stages import Stages
from plangap.session import new_work_dir
from plangap.sources.store import TableStore


def parse_gas_identity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identity columns of every gas report row, parsed and renamed."""
    return cleaning.parse_gas_identity(Stages(spark, input_dir).gas)


def required_gas_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that the gas file carries every mapped column (fails naming the missing ones)."""
    return cleaning.require_columns(Stages(spark, input_dir).gas, GAS_REQUIRED_COLUMNS, "gas_reports")


def unpivot_gas_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Six rows per gas report row (one per gas) with exact tonnes and CO2e."""
    return cleaning.unpivot_gases(Stages(spark, input_dir).gas)


def _stored(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` written as ``table`` of a fresh store and read back."""
    return TableStore(spark, new_work_dir(spark, "clean")).write(table, rows)


def gas_fact_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored emissions-by-gas fact."""
    return _stored(spark, FACT_GAS, Stages(spark, input_dir).gas_facts)


def facility_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored dimension: one row per facility with its newest attributes and a dense key."""
    return _stored(spark, DIM_FACILITY, Stages(spark, input_dir).dim)


def latest_facility_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """The newest report row per ``ghgrp_id``, without numbering."""
    return identity.latest_facility_attributes(Stages(spark, input_dir).gas)


def parse_measure_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct measure text with its lenient parse."""
    return cleaning.parse_measure_values(Stages(spark, input_dir).gas)


def clean_npri_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct registry ID text of the three inputs with its parse (0 means none)."""
    s = Stages(spark, input_dir)
    texts = (
        s.gas.select(F.col("npri_id").alias("text"))
        .unionByName(s.source.select(F.col("npri_id").alias("text")))
        .unionByName(s.flat.select(F.col("npri_id").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", clean_id("text").alias("npri_id"))


def source_category_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every distinct source code with its label."""
    return cleaning.source_category_labels(Stages(spark, input_dir).source)


def source_fact_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored emissions-by-source fact."""
    return _stored(spark, FACT_SOURCE, Stages(spark, input_dir).source_facts)


def source_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Source rows the fact drops, with the reason."""
    s = Stages(spark, input_dir)
    return identity.source_rejects(s.source, s.dim)


def append_facts(store: TableStore, table: str, facts: DataFrame) -> None:
    """Append facts to a stored table with row IDs past the stored maximum."""
    current = store.read(table).agg(F.max("row_id")).first()[0]
    store.append(table, identity.assign_row_id(facts, current))


def append_gas_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Two successive loads of the gas facts (the second repeating the first)
    appended to a fresh stored table; returns the stored table."""
    facts = Stages(spark, input_dir).gas_facts
    store = TableStore(spark, new_work_dir(spark, "append-gas-facts"))
    store.create("fact_emissions_by_gas", schemas.FACT_GAS_STORED)
    append_facts(store, "fact_emissions_by_gas", facts)
    append_facts(store, "fact_emissions_by_gas", facts)
    return store.read("fact_emissions_by_gas")


def clean_emissions(stages: Stages, store: TableStore) -> DataFrame:
    """The cleaning job: validate both files, then write the dimension and both facts.

    Prints the written tables' row counts, which it returns, and what it dropped.
    """
    cleaning.require_columns(stages.gas, GAS_REQUIRED_COLUMNS, "gas_reports")
    cleaning.require_columns(stages.source, SOURCE_REQUIRED_COLUMNS, "source_reports")
    written = {
        "dim_facility": stages.dim,
        "fact_emissions_by_gas": stages.gas_facts,
        "fact_emissions_by_source": stages.source_facts,
    }
    counts = None
    for name, df in written.items():
        part = store.write(name, df).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    counts.show()
    print("Source rows dropped:")
    identity.source_rejects(stages.source, store.read(DIM_FACILITY)).groupBy("reason").count().show()
    return counts


def clean_emissions_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole cleaning job into a fresh store under the shared folder."""
    store = TableStore(spark, new_work_dir(spark, "clean-emissions"))
    return clean_emissions(Stages(spark, input_dir), store)
