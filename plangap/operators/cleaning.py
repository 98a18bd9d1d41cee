"""Cleaning of the raw emissions reports: column checks, parsing and the unpivot.

All steps are projections and filters over one scan; the unpivot is a single
``inline`` generator, so the wide file is read once however many gases the
spec lists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plangap.config import GAS_MEASURE_COLUMNS, GAS_SPEC
from plangap.functions import decode_labels, to_number, to_year, clean_id

GasSpec = Sequence[tuple[str, str | None, str | None]]


def check_columns(columns: Sequence[str], required: Sequence[str]) -> list[tuple[str, bool]]:
    """``(column, present)`` for each required column; names match exactly."""
    have = set(columns)
    return [(c, c in have) for c in required]


def require_columns(df: DataFrame, required: Sequence[str], label: str) -> DataFrame:
    """Fail with ``ValueError`` naming ``label`` and every missing column; else
    return one ``(column, present)`` row per required column.  Extra columns
    are fine.  Only the schema is inspected; no job runs."""
    checks = check_columns(df.columns, required)
    missing = [c for c, ok in checks if not ok]
    if missing:
        raise ValueError(f"{label} is missing mapped columns: {', '.join(missing)}")
    schema = T.StructType([T.StructField("column", T.StringType()), T.StructField("present", T.BooleanType())])
    return df.sparkSession.createDataFrame(checks, schema)


def select_mapped(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns under their canonical names, in mapping order.

    Raw headers may contain dots and slashes, so they are quoted with backticks.
    """
    return df.select(*[F.col(f"`{raw}`").alias(name) for raw, name in mapping.items()])


def parse_gas_identity(gas: DataFrame) -> DataFrame:
    """The identity columns of every gas row, with year and registry ID parsed."""
    return gas.select(
        "ghgrp_id",
        to_year("reference_year").alias("year"),
        "facility_name",
        "province",
        clean_id("npri_id").alias("npri_id"),
        "naics_code",
        "naics_description",
    )


def unpivot_gases(gas: DataFrame, spec: GasSpec = GAS_SPEC, carry: Sequence[str] = ("ghgrp_id",)) -> DataFrame:
    """One row per input row and gas, in spec order, with exact tonnes and CO2e.

    A gas without a CO2e column takes its tonnes as CO2e (CO2); one without a
    tonnes column has null tonnes (HFC, PFC).  ``year`` is parsed and carried
    with the ``carry`` columns.
    """
    entries = []
    for gas_type, tonnes_col, co2e_col in spec:
        tonnes = to_number(tonnes_col) if tonnes_col else F.lit(None).cast("decimal(38,10)")
        co2e = to_number(co2e_col) if co2e_col else tonnes
        entries.append(
            F.struct(
                F.lit(gas_type).alias("gas_type"),
                tonnes.alias("quantity_tonnes"),
                co2e.alias("quantity_co2e_tonnes"),
            )
        )
    return gas.select(*carry, to_year("reference_year").alias("year"), F.inline(F.array(*entries)))


def drop_empty_measures(df: DataFrame, column: str = "quantity_co2e_tonnes") -> DataFrame:
    """Drop rows whose (unrounded) value is null or exactly 0; negatives stay."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != 0))


def drop_blank_category(df: DataFrame, column: str = "source_category") -> DataFrame:
    """Drop source rows with no category, whatever their quantity; empty text stays."""
    return df.where(F.col(column).isNotNull())


def parse_measure_values(gas: DataFrame, columns: Sequence[str] = GAS_MEASURE_COLUMNS) -> DataFrame:
    """Every distinct non-null measure text with its exact value (null if unparsable)."""
    texts = gas.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("text")).where(F.col("text").isNotNull())
    return texts.distinct().select("text", to_number("text").alias("value"))


def source_category_labels(source: DataFrame) -> DataFrame:
    """Every distinct source category (null once) with its decoded label."""
    return source.select("source_category").distinct().select(
        "source_category", decode_labels("source_category").alias("label")
    )


def _fitting_cast(name: str, dtype: T.DataType) -> F.Column:
    c = F.col(name)
    if isinstance(dtype, T.DecimalType):
        limit = F.lit(10 ** (dtype.precision - dtype.scale)).cast("decimal(38,0)")
        too_big = c.isNotNull() & (F.abs(F.round(c, dtype.scale)) >= limit)
        message = f"{name} does not fit {dtype.simpleString()}"
        return F.when(too_big, F.raise_error(F.lit(message)).cast(dtype)).otherwise(c.cast(dtype))
    return c.cast(dtype)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns, in its order, cast to its types.

    A value that does not fit its stored decimal type (a trend beyond
    decimal(10,2), say) fails the job instead of being lost, with or without
    ANSI mode.
    """
    return df.select(*[_fitting_cast(f.name, f.dataType).alias(f.name) for f in schema.fields])
