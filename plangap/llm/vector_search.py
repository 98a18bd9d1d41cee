"""Approximate nearest vectors by a permutation index.

A few vectors serve as pivots.  Every vector is represented by its nearest pivots
in order and posted, with the place it gives them, in the inverted file of each.
A query walks the files of its own pivots, adds up how far the places differ
(Spearman's footrule) and compares the closest share of the vectors exactly.

Vectors are searched among those of their own length, which has its own pivots.
Its rows are dealt into blocks with files of their own; each block of queries meets
each block of rows once.  Equal vectors in a block are indexed once.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cosine(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine in double precision; the same value for equal rows, wherever they stand."""
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum()))


def permutations(rows: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The ``prefix`` nearest pivots of each row, nearest first."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :prefix]


class PivotFiles:
    """The inverted files of one block: for each pivot its rows and their places."""

    def __init__(self, order: np.ndarray, n_pivots: int):
        self.rows, self.prefix = order.shape
        row, place = np.divmod(np.argsort(order, axis=None, kind="stable"), self.prefix)
        cuts = np.cumsum(np.bincount(order.ravel(), minlength=n_pivots))[:-1]
        self.files = list(zip(np.split(row, cuts), np.split(place, cuts)))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of every row to a query's permutation; a pivot missing on one
        side counts as placed just after the prefix."""
        far = np.full(self.rows, self.prefix * (self.prefix + 1), dtype=np.int32)
        for place, pivot in enumerate(order):
            rows, places = self.files[pivot]
            far[rows] += abs(places - place) - (self.prefix - places) - (self.prefix - place)
        return far


def nearest(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    queries: DataFrame,
    k: int = 5,
    n_pivots: int = 64,
    prefix: int = 32,
    share: float = 0.35,
    block_rows: int = 1 << 14,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (cosine): the ``k`` nearest
    of its length found for each row of ``queries``, itself excluded; ties go to the
    smaller id.

    ``queries`` has the columns of ``vectors``.  The pivots are the ``n_pivots``
    vectors of each length with the smallest hash of their id.  In each block the ``share`` of
    distinct vectors that the footrule ranks first, ties included, is compared
    exactly.  Null and zero vectors and those holding null or non-finite numbers
    take no part.  ``block_rows`` rows or queries are
    held by a task at a time.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(F.col("id").isNotNull())
        return rows.where(F.forall("v", finite) & F.exists("v", lambda x: x != 0)).withColumn("width", F.size("v"))

    rows, asked = usable(vectors), usable(queries)
    count = lambda df: {r["width"]: r["count"] for r in df.groupBy("width").count().collect()}
    n_rows, n_asked = count(rows), count(asked)
    widths = sorted(n_rows.keys() & n_asked.keys())
    result = "query_id bigint, vec_id bigint, score double"
    if not widths:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, asked = rows.where(F.col("width").isin(widths)), asked.where(F.col("width").isin(widths))
    by_hash = Window.partitionBy("width").orderBy(F.xxhash64("id"), "id")
    chosen = rows.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= n_pivots).orderBy("width", "place").collect()
    pivots = {width: np.array([r["v"] for r in of_width]) for width, of_width in groupby(chosen, lambda r: r["width"])}
    pivots = {width: p / np.linalg.norm(p, axis=1, keepdims=True) for width, p in pivots.items()}

    deal = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    blocks = lambda counts: F.create_map(*[F.lit(x) for w in widths for x in (w, counts[w] // block_rows + 1)])[F.col("width")]
    row_blocks, query_blocks = blocks(n_rows), blocks(n_asked)
    spread = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
    left = rows.withColumn("rows", deal(row_blocks)).withColumn("queries", spread(query_blocks))
    right = asked.withColumn("queries", deal(query_blocks)).withColumn("rows", spread(row_blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        return ids[order], flat.reshape(len(ids), -1)[order]

    def search(key: tuple[pa.Scalar, ...], block: pa.Table, questions: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if block.num_rows and questions.num_rows:
            ids, all_rows = matrix(block)
            own_pivots = pivots[key[0].as_py()]
            places = min(prefix, len(own_pivots))
            distinct, inverse = np.unique(all_rows, axis=0, return_inverse=True)
            members = np.argsort(inverse.ravel(), kind="stable")  # ascending ids inside each distinct vector
            begins = np.searchsorted(inverse.ravel()[members], np.arange(len(distinct) + 1))
            files = PivotFiles(permutations(distinct, own_pivots, places), len(own_pivots))
            reranked = min(len(distinct), max(int(np.ceil(share * len(distinct))), 50))
            query_ids, query_rows = matrix(questions)
            for query_id, query, order in zip(query_ids, query_rows, permutations(query_rows, own_pivots, places)):
                far = files.footrule(order)
                near = np.flatnonzero(far <= np.partition(far, reranked - 1)[reranked - 1])
                score = cosine(distinct[near], query)
                # The query itself may be one of the first, so one more is looked at.
                best = near[np.argsort(-score, kind="stable")] if len(near) <= k + 1 else near[score >= np.partition(score, -k - 1)[-k - 1]]
                own = [members[begins[i] : begins[i + 1]][: k + 1] for i in best]
                at = np.concatenate(own)
                value = np.repeat(cosine(distinct[best], query), [len(o) for o in own])
                other = ids[at] != query_id
                at, value = at[other], value[other]
                first = np.lexsort((ids[at], -value))[:k]
                found.append((np.full(len(first), query_id), ids[at[first]], value[first]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    keys = ("width", "rows", "queries")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
