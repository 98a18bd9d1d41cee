"""Top-1 per key and dense positions, without funnelling data through one task.

``latest_per_key`` keeps the whole first row per key under a total order.
Spark plans ``row_number() == 1`` as a group limit on both sides of the
shuffle, so every map task reduces its rows to one per key before the
exchange and a hot key costs no more than any other.

``ordered_position`` numbers rows 1..N (per group, optionally) in a total
order.  A global ``row_number`` would sort everything in one task; instead the
rows are range-partitioned on the order, numbered locally, and shifted by the
running row counts of the preceding partitions.  The ranged rows, with their
partition and local position, are written once to the shared folder, so the
partitioning the counts were taken from is the one that gets numbered even if
executors are lost and stages are recomputed.  Reading them back also gives
the planner real size statistics for the numbered table (a dimension can then
be broadcast when small and shuffled when not).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plangap.session import new_work_dir

# (column name, descending?) pairs; nulls always sort last.
OrderSpec = Sequence[tuple[str, bool]]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec, columns: Sequence[str]) -> DataFrame:
    """One row per ``keys`` value (nulls form a group): the first row under ``order``.

    ``columns`` are returned from that row whole.  Ties left by ``order`` go
    to the smallest ``columns`` tuple, so the result is deterministic.  The
    ``row_number() == 1`` filter is planned as a group limit applied on both
    sides of the shuffle, so each map task already keeps one row per key.
    """
    tie_break = [(c, False) for c in columns if c not in {name for name, _ in order}]
    w = Window.partitionBy(*keys).orderBy(*sort_columns(list(order) + tie_break))
    needed = list(dict.fromkeys([*keys, *[name for name, _ in order], *columns]))
    ranked = df.select(*needed).withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).select(*keys, *columns)


def sort_columns(order: OrderSpec) -> list[Column]:
    """Sort expressions for an order spec, nulls last."""
    return [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_last() for c, d in order]


def ordered_position(
    df: DataFrame,
    order: OrderSpec,
    partition_by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1.. per ``partition_by`` group in ``order`` (which must be total).

    Distributed: range partitioning on (groups, order), local numbering, and
    running counts of earlier partitions; only the per-partition count table
    (one row per partition and group) is combined in one place.
    """
    spark = df.sparkSession
    sort_cols = [F.col(c).asc_nulls_last() for c in partition_by] + sort_columns(order)
    staged = new_work_dir(spark, "positions")
    # The range partitioner samples its input in a job of its own; persisting
    # the input lets the sample and the write share one computation.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Without an explicit count, adaptive execution may merge adjacent
        # ranges into fewer partitions; merged partitions stay in range order.
        ranged_source = (
            source.repartitionByRange(num_partitions, *sort_cols)
            if num_partitions
            else source.repartitionByRange(*sort_cols)
        )
        (
            ranged_source.sortWithinPartitions(*sort_cols)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .write.mode("errorifexists")
            .parquet(staged)
        )
    finally:
        source.unpersist()
    ranged = spark.read.parquet(staged)
    counts = ranged.groupBy("_pid", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(c).alias(f"_o_{c}") for c in partition_by],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.col("_first"),
    )
    cond = [ranged["_pid"] == offsets["_o_pid"]] + [ranged[c].eqNullSafe(offsets[f"_o_{c}"]) for c in partition_by]
    numbered = ranged.join(offsets, cond, "inner").withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_pid", "_mid", "_o_pid", "_offset", "_first", *[f"_o_{c}" for c in partition_by])


def small_position(df: DataFrame, order: OrderSpec, partition_by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """``row_number`` over a window, for inputs bounded by a small dictionary
    (one row per sector, province or slicer value)."""
    w = Window.partitionBy(*partition_by).orderBy(*sort_columns(order))
    return df.withColumn(name, F.row_number().over(w).cast("int"))
