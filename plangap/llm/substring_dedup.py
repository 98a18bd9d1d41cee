"""Removal of word passages that occur more than once, within or across documents.

A window of ``width`` words always contains one whole block of half its width,
counted from the start of its document.  These non-overlapping blocks are the
anchors: every rolling window of block width in the corpus probes them.  Where
an anchor recurs, all full windows around it are compared by their own hash, and
overlapping repeats join into maximal repeated passages, which are removed.

Texts are dealt once into bundles of bounded size and read three times from the
same shuffle; between the passes only packed hashes travel (see ``recurrence``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.llm.recurrence import PACKED, contains, pack, recurring, unpack
from plangap.llm.rolling import Words

# Text bytes hashed at once inside a bundle.
CHUNK_BYTES = 1 << 20


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Index of the first text, and texts of about ``CHUNK_BYTES`` together."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield begin, texts[begin : i + 1]
            begin, size = i + 1, 0


def _anchored(words: Words, width: int, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``width`` words around the anchors that recur."""
    block = (width + 1) // 2
    starts, hashes = words.windows(width)
    at, anchors = words.windows(block)
    aligned = (at - words.first[words.text[at]]) % block == 0
    hit = at[aligned][contains(recurrent, anchors[aligned])]
    marks = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    marks[hit + 1] -= 1
    np.add.at(marks, np.maximum(hit + block - width, 0), 1)
    near = np.cumsum(marks)[starts] > 0
    return starts[near], hashes[near]


def remove_repeated_passages(
    docs: DataFrame, id_col: str, text_col: str, width: int = 35, bundle_bytes: int = 4 << 20, part_hashes: int = 4 << 20
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``n_removed`` and the
    kept words joined by one space in ``text_col``.

    A word goes if any window of ``width`` words over it also starts elsewhere.
    A null text has no words and gives an empty text.  ``bundle_bytes`` of text
    and ``part_hashes`` hashes are what a task holds at a time; both counts of
    groups follow the size of the corpus.
    """
    total = docs.agg(F.sum(F.octet_length(text_col)).alias("n")).first()["n"] or 0
    bundles, parts = total // bundle_bytes + 1, total // (6 * part_hashes) + 1
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(bundles)).cast("int").alias("bundle"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    grouped = dealt.groupBy("bundle")
    block = (width + 1) // 2

    def long_texts(table: pa.Table) -> list[bytes]:
        return [t for t in table.column("text").to_pylist() if len(t) >= 2 * width - 1]

    def probes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rolling, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for _, texts in _chunks(long_texts(table)):
            words = Words(texts)
            at, hashes = words.windows(block)
            rolling.append(hashes)
            anchors.append(hashes[(at - words.first[words.text[at]]) % block == 0])
        return pack(key[0].as_py(), np.concatenate(rolling), parts, np.concatenate(anchors))

    def extensions(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        recurrent, found = unpack(answers), [np.zeros(0, np.uint64)]
        if len(recurrent):
            found += [_anchored(Words(texts), width, recurrent)[1] for _, texts in _chunks(long_texts(table))]
        return pack(key[0].as_py(), np.concatenate(found), parts)

    def kept(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = unpack(answers)
        texts, counts, removed, out = table.column("text").to_pylist(), [], [], []
        for _, chunk in _chunks(texts):
            words = Words(chunk)
            marks = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            if len(repeated):
                starts, hashes = words.windows(width)
                hit = starts[contains(repeated, hashes)]
                marks[hit] += 1
                np.subtract.at(marks, hit + width, 1)
            keep = np.cumsum(marks)[:-1] == 0
            for text, a, b in zip(chunk, words.first, words.first[1:]):
                stays = keep[a:b]
                counts.append(b - a)
                removed.append(b - a - int(stays.sum()))
                out.append(b" ".join(compress(text.split(), stays) if removed[-1] else text.split()))
        return pa.table(
            [table.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(out, pa.binary())],
            names=["id", "n_words", "n_removed", "text"],
        )

    id_type = dealt.schema["id"].dataType.simpleString()
    anchors = recurring(grouped.applyInArrow(probes, PACKED))
    repeats = recurring(grouped.cogroup(anchors.groupBy("bundle")).applyInArrow(extensions, PACKED))
    cleaned = grouped.cogroup(repeats.groupBy("bundle")).applyInArrow(kept, f"id {id_type}, n_words bigint, n_removed bigint, text binary")
    return cleaned.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").cast("string").alias(text_col))
