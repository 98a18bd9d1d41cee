"""Readers for landed inputs: Parquet tables, headed CSV exports and registry pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plangap import schemas
from plangap.sources.store import TableStore


def read_input(spark: SparkSession, input_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the landed table ``name`` (``<input_dir>/<name>.parquet``), optionally projected."""
    df = spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed UTF-8 CSV export with every column as text.

    Headers are kept exactly (bilingual headers contain dots and slashes, so
    select them with backticks).  A UTF-8 byte-order mark is dropped by the
    reader.  ``multi_line`` keeps quoted newlines inside one row; such files
    are not splittable, so convert them to Parquet early for large inputs.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file written by ``sinks.write_csv`` with a fixed all-text schema."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_registry_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed registry search pages with a fixed schema.

    Parquet pages carry the page columns; JSON pages are raw search responses
    (``recordsTotal`` and ``data``), one per file, which get the same columns
    (page identity and fetch time are unknown there and left null).
    """
    if fmt == "json":
        raw = spark.read.schema(schemas.REGISTRY_RESPONSE).option("multiLine", True).json(path)
        return raw.select(
            F.lit(None).cast("bigint").alias("page_id"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            F.lit(None).cast("bigint").alias("start_offset"),
            F.col("recordsTotal").alias("records_total"),
            "data",
        )
    return spark.read.schema(schemas.REGISTRY_PAGE).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read flat P2 documents (JSON Lines) with their fixed typed schema."""
    return spark.read.schema(schemas.P2_RECORD).json(path)


def read_clean(spark: SparkSession, clean_dir: str, table: str) -> DataFrame:
    """Read a table that the emissions cleaning job stored under ``clean_dir``.

    A missing table raises ``FileNotFoundError`` naming that job.
    """
    store = TableStore(spark, clean_dir)
    if not store.exists(table):
        raise FileNotFoundError(f"no clean table {table!r} in {clean_dir}; run the emissions cleaning job first")
    return store.read(table)
