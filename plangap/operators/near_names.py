"""Name keys a few characters apart, found without comparing all pairs.

A key cut into one part more than the allowed edits keeps at least one part
unchanged, and the edits move that part by no more places than there are edits.
So only keys that share a part near its place are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parts(length: Column, count: int) -> Column:
    """(part, start, size) of each of ``count`` parts of a text of ``length`` characters."""
    cuts = [F.floor(length * i / count).cast("int") for i in range(count + 1)]
    return F.array(*[F.struct(F.lit(i).alias("part"), cuts[i].alias("start"), (cuts[i + 1] - cuts[i]).alias("size")) for i in range(count)])


def near_keys(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of distinct ``left`` and ``right`` texts (column ``key`` of each) at most ``edits``
    inserted, deleted or replaced characters apart: ``left_key``, ``right_key``, ``distance``."""
    index = right.select("key").distinct().select(F.col("key").alias("right_key"), F.length("key").alias("length"))
    index = index.select("right_key", "length", F.inline(_parts(F.col("length"), edits + 1)))
    index = index.select("right_key", "length", "part", F.substring("right_key", F.col("start") + 1, F.col("size")).alias("piece"))

    probe = left.select("key").distinct().select(F.col("key").alias("left_key"), F.length("key").alias("_own"))
    probe = probe.select("*", F.explode(F.sequence(F.greatest(F.col("_own") - edits, F.lit(0)), F.col("_own") + edits)).alias("length"))
    probe = probe.select("*", F.inline(_parts(F.col("length"), edits + 1)))
    probe = probe.select("*", F.explode(F.sequence(F.col("start") - edits, F.col("start") + edits)).alias("_at"))
    probe = probe.where((F.col("_at") >= 0) & (F.col("_at") + F.col("size") <= F.col("_own")))
    probe = probe.select("left_key", "length", "part", F.substring("left_key", F.col("_at") + 1, F.col("size")).alias("piece"))

    # Each key stands for many pieces, which the planner's size estimate leaves out. Without
    # the hint it would collect them all in one place to broadcast them.
    pairs = probe.join(index.hint("merge"), ["length", "part", "piece"]).select("left_key", "right_key", F.levenshtein("left_key", "right_key", edits).alias("distance"))
    return pairs.where(F.col("distance") >= 0).distinct()
