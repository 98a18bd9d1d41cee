"""Connected components of a link table, as repeated joins and aggregations.

Each round first points every neighbour with a larger id at the smallest
neighbour, then every neighbour with a smaller id, until all members of a
component point at its smallest id.  Links are written to the shared folder after
every round, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.session import new_work_dir


def _hook(links: DataFrame) -> DataFrame:
    """For links (u, v): each v, and u itself, now points at the smallest of u and its v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")), least.select("u", F.col("m").alias("v"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Links to null and from a node to itself are ignored; repeated links do no harm.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_dir(spark, "links")
        rows.where(F.col("u") > F.col("v")).distinct().write.parquet(path)
        written = spark.read.parquet(path)
        return written, tuple(written.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    current, state = stored(ends)
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moved, _ = _hook(both)
        large = moved.where(F.col("u") > F.col("v")).distinct()
        moved, own = _hook(large)
        current, new_state = stored(moved.unionByName(own))
        if new_state == state:
            break
        state = new_state
    roots = current.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
