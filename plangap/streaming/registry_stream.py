"""Incremental ingest of landed registry pages with Structured Streaming.

Pages land as Parquet (or JSON) files.  The stream flattens each page's
records, keeps the eight mapped fields and drops duplicates with streaming
state, so each distinct record is emitted once, whatever the page order,
overlaps, re-fetched pages or late runs.  The file sink and the checkpoint
together make progress durable: a restart resumes from the last committed
batch without losing or repeating records.

Deduplication state holds one key per distinct record (the size of the
result itself), spread over the shuffle partitions; for large histories run
it with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plangap import schemas
from plangap.config import P2_MAPPED_COLUMNS
from plangap.operators.registry import flatten_registry


def registry_record_stream(
    spark: SparkSession,
    landing: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """A streaming DataFrame of distinct mapped registry records from the page
    files landing in the folder ``landing`` (optionally only names matching
    ``file_pattern``)."""
    reader = spark.readStream.schema(schemas.REGISTRY_PAGE)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.option("multiLine", True).json(landing) if fmt == "json" else reader.parquet(landing)
    return flatten_registry(pages).select(*P2_MAPPED_COLUMNS).dropDuplicates(P2_MAPPED_COLUMNS)


def ingest_registry_pages(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    timeout_seconds: float | None = None,
    file_pattern: str | None = None,
) -> bool:
    """Process every page available now into ``sink`` and stop.

    Returns True when the run finished; a run cut short (or killed) resumes
    from ``checkpoint`` on the next call.
    """
    records = registry_record_stream(spark, landing, fmt, max_files_per_trigger, file_pattern)
    query = (
        records.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if query.isActive:
        query.stop()
    return finished is not False


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The committed records of the sink (the sink's own log decides what is committed)."""
    return spark.read.schema(schemas.P2_MAPPED).parquet(sink)
