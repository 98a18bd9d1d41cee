"""Removal of lines that many documents repeat.

Two Bloom filters over line digests, one for digests seen at least once and one
for those seen at least twice, tell which lines may repeat at all.  Only lines
that the second filter knows leave their task: they are counted exactly by
digest, and each key found in enough documents stays in the document with the
largest id only.

The filters have a fixed size, whatever the input: they only save work.  When
they fill up, more lines are counted exactly and the result is the same.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.session import new_work_dir

# White space stripped from both ends of a line before it is compared.
EDGE_SPACE = b" \t\n\x0b\x0c\r"
SEGMENT_BITS = 1 << 20
# Positions gathered by a task before it hands them on.
BUFFERED = 1 << 22


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """16-byte digest of the stripped line with A-Z in lower case; None if it is
    shorter than ``min_chars`` code points."""
    key = line.strip(EDGE_SPACE)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return blake2b(key.lower(), digest_size=16).digest()


def _keys(text: bytes | None, min_chars: int) -> set[bytes]:
    return {k for line in (text or b"").split(b"\n") if (k := line_key(line, min_chars))}


def _positions(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """Two filter positions for each digest, one from either half."""
    halves = np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2)
    return halves & np.uint64(filter_bits - 1)


def seen_twice(docs: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """The filter of digests that at least two documents may share, as packed bits.

    ``docs`` has one binary column of texts.  Each task marks its own first and
    second sightings; merging per filter segment keeps two flags a position.
    """

    def sightings(batches):
        held: list[np.ndarray] = []
        size = 0

        def marks():
            at, n = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(at, np.arange(0, filter_bits + 1, min(SEGMENT_BITS, filter_bits), dtype=np.uint64))
            used = [s for s in range(len(cuts) - 1) if cuts[s] < cuts[s + 1]]
            once = [(at[cuts[s] : cuts[s + 1]] % SEGMENT_BITS).astype("<u4") for s in used]
            again = [o[n[cuts[s] : cuts[s + 1]] > 1] for s, o in zip(used, once)]
            return pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([o.tobytes() for o in once], pa.binary()), pa.array([a.tobytes() for a in again], pa.binary())],
                names=["segment", "once", "again"],
            )

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if keys := _keys(text, min_chars):
                    held.append(_positions(list(keys), filter_bits).ravel())
                    size += len(held[-1])
                if size >= BUFFERED:
                    yield marks()
                    held, size = [], 0
        if held:
            yield marks()

    def merge(batches):
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, first, second in zip(*(c.to_pylist() for c in batch.columns)):
                if segment not in once:
                    once[segment], twice[segment] = np.zeros((2, SEGMENT_BITS), dtype=bool)
                at = np.frombuffer(first, dtype="<u4")
                twice[segment][at[once[segment][at]]] = True
                twice[segment][np.frombuffer(second, dtype="<u4")] = True
                once[segment][at] = True
        for segment, bits in twice.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["segment", "bits"]
            )

    marked = docs.mapInArrow(sightings, "segment int, once binary, again binary")
    merged = marked.repartition("segment").mapInArrow(merge, "segment int, bits binary")
    packed = np.zeros(max(filter_bits, SEGMENT_BITS) // 8, dtype=np.uint8)
    for segment, bits in merged.toLocalIterator():
        packed[segment * SEGMENT_BITS // 8 : (segment + 1) * SEGMENT_BITS // 8] = np.frombuffer(bits, dtype=np.uint8)
    return packed


def drop_repeated_lines(
    docs: DataFrame, id_col: str, text_col: str, min_chars: int = 20, min_docs: int = 3, filter_bits: int = 1 << 26
) -> DataFrame:
    """``docs`` with repeated lines removed from the text, plus ``n_lines`` (before)
    and ``n_dropped``.

    A line counts once per document id.  Rows without an id keep their lines and
    are not counted.  A null text has one empty line and stays null.
    ``filter_bits`` is a power of two; the filter sent to every task has an
    eighth of that many bytes.
    """
    spark = docs.sparkSession
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = spark.sparkContext.broadcast(seen_twice(lines.select("text"), min_chars, filter_bits))

    def suspects(batches):
        for batch in batches:
            ids, keys = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                found = _keys(text, min_chars)
                keys.extend(found)
                ids.extend([i] * len(found))
            if not keys:
                continue
            at = _positions(keys, filter_bits)
            hit = ((known.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.array(ids)[hit])), pa.array([k for k, h in zip(keys, hit) if h], pa.binary())],
                names=["id", "key"],
            )

    id_type = lines.schema["id"].dataType.simpleString()
    staged = new_work_dir(spark, "repeated-lines")
    lines.mapInArrow(suspects, f"id {id_type}, key binary").write.parquet(staged)
    suspected = spark.read.parquet(staged)
    repeated = suspected.groupBy("key").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs)
    # Stored, so that the join below stands on plain shuffles, of which Spark splits
    # those parts that a very frequent line makes large.
    found = new_work_dir(spark, "repeated-lines")
    repeated.select("key", "keeper").write.parquet(found)
    drops = (
        suspected.join(spark.read.parquet(found), "key")
        .where(F.col("id") < F.col("keeper"))
        .groupBy("id")
        .agg(F.collect_set("key").alias("_drop"))
        .withColumnRenamed("id", "_drop_id")
    )

    result = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])

    @F.arrow_udf("n_lines bigint, n_dropped bigint, text string")
    def without(texts: pa.Array, drop: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(texts.to_pylist(), drop.to_pylist()):
            all_lines = (text or b"").split(b"\n")
            gone = set(keys or ())
            kept = [x for x in all_lines if line_key(x, min_chars) not in gone] if gone else all_lines
            out.append((len(all_lines), len(all_lines) - len(kept), None if text is None else b"\n".join(kept).decode("utf-8", "replace")))
        return pa.array(out, result)

    joined = docs.join(drops, docs[id_col] == drops["_drop_id"], "left")
    cleaned = joined.withColumn("_kept", without(docs[text_col].cast("binary"), F.col("_drop")))
    others = [docs[c] if c != text_col else F.col("_kept.text").alias(text_col) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*others, "_kept.n_lines", "_kept.n_dropped")
