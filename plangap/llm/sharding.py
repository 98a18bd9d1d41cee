"""Assignment of rows to shards by a weighted hash tree.

Shards hang under racks, and racks under regions.  A row descends level by
level: each child of the current node draws ``-ln(u) / weight`` from a hash of
the row's key and the child's name, and the smallest draw wins, so children
receive rows in proportion to their weights.  When weights change, only rows
entering or leaving the changed subtrees move.

A shard added as a region of its own takes rows only into itself: every other
draw stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, regions: int = 3, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards in ``regions`` x ``racks`` racks of almost equal size."""
    return [Shard(f"region-{i % regions}", f"rack-{i // regions % racks}", i) for i in range(shards)]


def grown(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, which forms a region of its own."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(f"added-{number}", "rack-0", number, weight)]


def _draw(key: Column, node: str, weight: float) -> Column:
    """An exponential draw with rate ``weight`` that depends on key and node only."""
    fraction = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(fraction) / F.lit(weight)


def _descend(key: Column, shards: Sequence[Shard], level: int = 0, path: str = "") -> Column:
    """The shard number below a node: draws among its children, then the same in the winner."""
    if level == 3:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for s in shards:
        children.setdefault((s.region, s.rack, str(s.number))[level], []).append(s)
    if len(children) == 1:
        name, inside = next(iter(children.items()))
        return _descend(key, inside, level + 1, f"{path}/{name}")
    draws = [F.struct(_draw(key, f"{path}/{n}", sum(s.weight for s in c)).alias("d"), F.lit(i).alias("i")) for i, (n, c) in enumerate(children.items())]
    below = [_descend(key, c, level + 1, f"{path}/{n}") for n, c in children.items()]
    winner = F.array_min(F.array(*draws))["i"]
    if level == 2:
        return F.element_at(F.array(*below), winner + 1)
    # An immediately used array holds the winner, so that its draws are made once.
    choose = lambda w: reduce(lambda rest, i: F.when(w == i, below[i]).otherwise(rest), range(len(below) - 1), below[-1])
    return F.transform(F.array(winner), choose)[0]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """Shard number for a key column.  A null key is a key like any other.
    Shards with no weight receive nothing."""
    usable = [s for s in tree if s.weight > 0]
    if not usable:
        raise ValueError("a shard tree needs at least one shard with a positive weight")
    return _descend(F.coalesce(key.cast("string"), F.lit("\0null")), usable).cast("int")


def assign_shards(df: DataFrame, key_col: str, tree: Sequence[Shard]) -> DataFrame:
    """``df`` with its ``shard`` and ``slot``, a gapless number from 0 in each shard.

    Slots follow hash buckets of the key and the key inside them, so numbering a
    shard is shared by many tasks; only one count per shard and bucket meets in
    one place.  Rows with equal keys get neighbouring slots in any order.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.drop("shard", "slot").withColumn("shard", shard_of(df[key_col], tree)).withColumn("_bucket", F.pmod(F.xxhash64(key_col), F.lit(buckets)).cast("int"))
    counts = placed.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = Window.partitionBy("shard", "_bucket").orderBy(F.col(key_col))
    numbered = placed.withColumn("_row", F.row_number().over(local) - 1).join(offsets, ["shard", "_bucket"])
    return numbered.withColumn("slot", (F.col("_before") + F.col("_row")).cast("bigint")).drop("_bucket", "_before", "_row")
