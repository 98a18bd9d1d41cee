"""Stored tables of a run, and the record that publishes the run.

A run writes its tables as plain Parquet folders into a folder of its own.  When all are
complete, one small record under the common root makes the run current.  Readers look the
current run up first, so they see all tables of the old run or all of the new one, and a
run that stops part-way is never seen.  Nothing is deleted: earlier runs stay until
somebody prunes them.  One job publishes under a root at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = T.StructType(
    [
        T.StructField("run_no", T.IntegerType()),
        T.StructField("release", T.IntegerType()),
        T.StructField("run_root", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("row_counts", T.MapType(T.StringType(), T.LongType())),
    ]
)


class TableStore:
    """Typed tables in one folder, each written by one job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as a new table and return the stored rows."""
        df.write.mode("errorifexists").option("compression", "zstd").parquet(self.path(table))
        return self.read(table)

    def create(self, table: str, schema: T.StructType) -> DataFrame:
        """Store an empty table."""
        return self.write(table, self.spark.createDataFrame([], schema))

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows of the table's own types; if that fails, the stored rows stay as they were."""
        stored = self.read(table).schema
        have = {f.name: f.dataType.simpleString() for f in df.schema}
        wrong = [f"{f.name} ({f.dataType.simpleString()} expected, got {have.get(f.name)})" for f in stored if have.get(f.name) != f.dataType.simpleString()]
        if wrong:
            raise ValueError(f"cannot append to {table}: " + ", ".join(wrong))
        df.select(*stored.names).write.mode("append").option("compression", "zstd").parquet(self.path(table))

    def exists(self, table: str) -> bool:
        return _found(lambda: self.read(table)) is not None

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(table))
        return df.select(*columns) if columns else df


def _found(read) -> DataFrame | None:
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_run(root: str) -> str:
    """The folder for a run under ``root``, which nobody reads before it is published."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """All runs published under ``root``, numbered in order."""
    found = _found(lambda: spark.read.schema(RUN).json(f"{root.rstrip('/')}/published"))
    return spark.createDataFrame([], RUN) if found is None else found


def current_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest run published under ``root``, if any."""
    return published_runs(spark, root).agg(F.max_by("run_root", "run_no").alias("run_root")).first().run_root


def publish(spark: SparkSession, root: str, run_root: str, release: int | None = None, row_counts: Mapping[str, int] | None = None) -> None:
    """Make a complete run the current one by adding its record, a single small file."""
    run_no = (published_runs(spark, root).agg(F.max("run_no")).first()[0] or 0) + 1
    record = (run_no, release, run_root, _dt.datetime.now(_dt.timezone.utc), dict(row_counts or {}))
    spark.createDataFrame([record], RUN).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/published")
