"""Streaming queries over the landed registry pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plangap.session import new_work_dir
from plangap.streaming.registry_stream import ingest_registry_pages, read_ingested


def registry_pages_stream(spark: SparkSession, input_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landed pages into a sink and return the distinct records.

    With a ``root`` that an earlier call used, only pages that have landed since are read.
    """
    root = root or new_work_dir(spark, "registry-stream")
    # As a pattern the path may be one file or a folder of them; a plain path must be a folder.
    ingest_registry_pages(
        spark,
        f"{input_dir.rstrip('/')}/registry_pages.parque[t]",
        f"{root}/records",
        f"{root}/checkpoint",
    )
    return read_ingested(spark, f"{root}/records")
