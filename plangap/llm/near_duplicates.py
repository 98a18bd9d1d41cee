"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint bit is set when it is set in over half of the hashes of the text's
word shingles.  Distinct fingerprints link when they differ in few enough bits.
With ``max_bits`` differences over ``max_bits + 1`` bit blocks, one block is equal
on both sides, so fingerprints are dealt by each block in turn.  Below such a
common prefix the rest forms a binary trie: pairs of its nodes are traversed
together from the top, adding up differing bits and dropping pairs over budget.

Copies share one fingerprint and never form pairs; links of a task leave it as
one star per group, and ``components`` joins the stars.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.llm.components import connected_components
from plangap.session import new_work_dir

SEED = 42
BITS = 64
# Shingle hashes whose bits are counted at once.
COUNTED = 1 << 16


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, repeats included, joined by one space;
    of the whole text if it has fewer words; none if it has no words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    spans = zip(starts, ends[min(length, len(ends)) - 1 :])
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)


def fingerprint_of(hashes: np.ndarray) -> int:
    """The majority of each bit, as a signed 64-bit number; 0 without hashes."""
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at : at + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, length: int = 3) -> Column:
    """SimHash of a text column as bigint.  Null and blank texts have fingerprint 0."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        # One text is copied out of the batch at a time.
        return pa.array([fingerprint_of(shingle_hashes(t.as_py() or b"", length)) for t in texts], pa.int64())

    return simhash(text.cast("binary"))


def trie_links(values: np.ndarray, shared: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the ascending distinct 64-bit ``values`` that agree in their first
    ``shared`` bits and differ in at most ``max_bits`` of the others.

    A trie node at some depth is a range of the sorted values.  ``a`` and ``b``
    hold the left and right nodes of all pairs still within budget.
    """
    prefix = values >> np.uint64(BITS - shared) if shared else np.zeros(len(values), np.uint64)
    lo = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]])) if len(values) else np.zeros(0, np.int64)
    hi = np.append(lo[1:], len(values))
    a = b = np.stack([lo, hi])[:, hi - lo > 1]
    spent = np.zeros(a.shape[1], dtype=np.int64)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for depth in range(shared, BITS):
        if not a.shape[1]:
            break
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)).astype(np.int64)])
        split = lambda n: n[1] - (ones[n[1]] - ones[n[0]])  # the ones of a sorted node follow its zeros
        same = a[0] == b[0]
        ma, mb = split(a), split(b)
        a0, a1, b0, b1 = np.stack([a[0], ma]), np.stack([ma, a[1]]), np.stack([b[0], mb]), np.stack([mb, b[1]])
        pairs = [(a0, b0, spent, slice(None)), (a1, b1, spent, slice(None)), (a0, b1, spent + 1, slice(None)), (a1, b0, spent + 1, ~same)]
        a = np.concatenate([x[:, keep] for x, _, _, keep in pairs], axis=1)
        b = np.concatenate([y[:, keep] for _, y, _, keep in pairs], axis=1)
        spent = np.concatenate([n[keep] for _, _, n, keep in pairs])
        sizes = (a[1] - a[0]) * (b[1] - b[0])
        open_ = (spent <= max_bits) & (sizes > 0) & ~((a[0] == b[0]) & (sizes == 1))
        # Two single fingerprints are compared at once instead of bit by bit.
        leaf = open_ & (sizes == 1)
        x, y = a[0][leaf], b[0][leaf]
        near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        left.append(x[near])
        right.append(y[near])
        a, b, spent = a[:, open_ & ~leaf], b[:, open_ & ~leaf], spent[open_ & ~leaf]
    return np.concatenate(left), np.concatenate(right)


def _stars(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest index linked to it through ``left`` and ``right``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def fingerprint_links(prints: DataFrame, col: str, max_bits: int = 2, per_group: int = 1 << 18) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints.  About ``per_group`` of them, with all
    that share a block value, are joined in one task.
    """
    blocks = max_bits + 1
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    groups = prints.count() // per_group + 1
    turned = []
    for i in range(blocks):
        at, width = cuts[i], cuts[i + 1] - cuts[i]
        value = F.col(col)
        rotated = value if not at else F.shiftleft(value, at).bitwiseOR(F.shiftrightunsigned(value, BITS - at))
        turned.append(F.struct(F.lit(i).alias("block"), F.pmod(F.xxhash64(F.shiftrightunsigned(rotated, BITS - width)), F.lit(groups)).alias("part"), rotated.alias("value")))

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = key[0].as_py()
        values = np.sort(table.column("value").to_numpy().view(np.uint64))
        root = _stars(len(values), *trie_links(values, cuts[block + 1] - cuts[block], max_bits))
        at = np.flatnonzero(root != np.arange(len(root)))
        back = np.uint64(cuts[block])
        whole = (values >> back) | (values << (np.uint64(BITS) - back)) if back else values
        return pa.table({"a": pa.array(whole[at].view(np.int64)), "b": pa.array(whole[root[at]].view(np.int64))})

    dealt = prints.select(F.inline(F.array(*turned)))
    return dealt.groupBy("block", "part").applyInArrow(join, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id`` for every row.

    ``component_id`` is the smallest id reachable through fingerprints that
    differ in at most ``max_bits`` bits.  Rows without an id are linked like any
    other but name no component; a component of such rows only has a null id.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")).write.parquet(path)
    prints = spark.read.parquet(path)
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = fingerprint_links(classes.select("fingerprint"), "fingerprint", max_bits)
    joined = connected_components(links, "a", "b").select(F.col("node").alias("fingerprint"), "component")
    members = classes.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates: that with the smallest id.

    A row without an id stays only if no row of its group has one.  Rows that share
    an id are told apart by their texts, and of wholly equal ones a single row stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    # With the type that it has when read back, the join and the deduplication share one shuffle of whole texts.
    key_type = f"struct<no_id:boolean,id:{docs.schema[id_col].dataType.simpleString()},text:bigint>"
    keyed = docs.withColumn("_copy_key", key.cast(key_type))
    groups = near_duplicate_groups(keyed, "_copy_key", text_col, shingle, max_bits)
    copies = groups.where(F.col("_copy_key") != F.col("component_id")).select("_copy_key")
    # A broadcast join would not leave the rows dealt by the key.
    return keyed.join(copies.hint("merge"), "_copy_key", "left_anti").dropDuplicates(["_copy_key"]).select(*docs.columns)
