"""The emissions job's stages as lazily built, shared DataFrames.

``Stages`` reads the landed inputs of one folder and exposes every
intermediate table (dimension, facts, registry matches, trends, enriched
rows, the gap view) as a property.  Each is built once per instance, so jobs
that need several of them share one plan; the dimension is checkpointed by
its surrogate-key step, which also cuts the lineage below everything keyed
on it.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap import schemas
from plangap.functions import normalize_name
from plangap.operators import identity, reconcile, registry, reporting, trend
from plangap.operators.cleaning import conform
from plangap.sources.readers import read_input, read_registry_pages


class Stages:
    """Intermediate tables for the inputs in ``input_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        now: _dt.datetime | None = None,
        blank_as: bool = True,
        key_by_name: bool = False,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.now = now
        self.blank_as = blank_as
        self.key_by_name = key_by_name

    def use(self, **tables: DataFrame) -> Stages:
        """Take ``tables``, named as the properties, instead of computing them.

        Call it before reading anything that is built from them.
        """
        self.__dict__.update(tables)
        return self

    # Landed inputs -----------------------------------------------------
    @cached_property
    def gas(self) -> DataFrame:
        gas = read_input(self.spark, self.input_dir, "gas_reports")
        if self.key_by_name:
            # Identity keyed by normalised name instead of the stable ID.
            gas = gas.withColumn("ghgrp_id", normalize_name("facility_name"))
        return gas

    @cached_property
    def source(self) -> DataFrame:
        return read_input(self.spark, self.input_dir, "source_reports")

    @cached_property
    def pages(self) -> DataFrame:
        return read_registry_pages(self.spark, f"{self.input_dir.rstrip('/')}/registry_pages.parquet")

    @cached_property
    def selections(self) -> DataFrame:
        return read_input(self.spark, self.input_dir, "dashboard_selections")

    @cached_property
    def requests(self) -> DataFrame:
        return read_input(self.spark, self.input_dir, "report_requests")

    # Emissions ---------------------------------------------------------
    @cached_property
    def dim(self) -> DataFrame:
        return identity.facility_dimension(self.gas)

    @cached_property
    def gas_wide(self) -> DataFrame:
        return identity.gas_fact_rows_wide(self.gas, self.dim)

    @cached_property
    def gas_facts(self) -> DataFrame:
        return conform(self.gas_wide, schemas.FACT_GAS)

    @cached_property
    def gas_measures(self) -> DataFrame:
        """The gas fact's rows by ``ghgrp_id``, for results that need no facility key."""
        rows = identity.gas_measure_rows(self.gas)
        return rows.select("ghgrp_id", F.col("year").cast("smallint").alias("year"), "gas_type", F.col("quantity_co2e_tonnes").cast("decimal(18,2)").alias("quantity_co2e_tonnes"))

    @cached_property
    def source_wide(self) -> DataFrame:
        return identity.source_fact_rows_wide(self.source, self.dim)

    @cached_property
    def source_facts(self) -> DataFrame:
        return conform(self.source_wide, schemas.FACT_SOURCE)

    # Registry ----------------------------------------------------------
    @cached_property
    def flat(self) -> DataFrame:
        return registry.flatten_registry(self.pages)

    @cached_property
    def dedup(self) -> DataFrame:
        return registry.dedupe_registry(self.flat)

    @cached_property
    def records(self) -> DataFrame:
        return registry.parse_registry(self.dedup)

    @cached_property
    def matched(self) -> DataFrame:
        return registry.match_with_fallback(self.records, self.dim)

    @cached_property
    def p2(self) -> DataFrame:
        return registry.clean_registry_records(self.matched, self.blank_as)

    @cached_property
    def flags(self) -> DataFrame:
        return registry.latest_p2_flags(self.p2)

    # Trends and reconciliation -----------------------------------------
    @cached_property
    def yearly(self) -> DataFrame:
        # Summed per ghgrp_id first, so the facility key is attached to one row
        # per facility and year rather than to every gas row.
        by_key = trend.yearly_totals(identity.gas_measure_rows(self.gas), key="ghgrp_id")
        keyed = identity.attach_facility_id(by_key, self.dim)
        return keyed.select("facility_id", "year", "total_co2e_tonnes")

    @cached_property
    def trend(self) -> DataFrame:
        return trend.compute_trend(self.yearly)

    @cached_property
    def enriched(self) -> DataFrame:
        return reconcile.enrich(self.dim, self.trend, self.flags, self.now)

    @cached_property
    def gap(self) -> DataFrame:
        return reporting.p2_gap_analysis(self.enriched)
