"""Which 64-bit hashes occur more than once across groups of documents.

Documents are dealt into bundles of bounded size.  A bundle sends its distinct
hashes in packed arrays, one per range of the hash space, and gets back those
that another bundle also has or that it marked as repeated itself.  A hash
costs eight bytes however many documents hold it, and a group of any number
of copies sends it once per bundle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

def to_bytes(ordered: np.ndarray) -> bytes:
    """Ascending hashes as eight rows of bytes, the highest last.  Those of one range
    share their first bits, so the upper rows shrink to little in a compressed shuffle."""
    return ordered.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


PACKED = "bundle int, part int, once binary, again binary, asked binary"


def pack(bundle: int, hashes: np.ndarray, parts: int, asked: np.ndarray | None = None) -> pa.Table:
    """Rows of ``PACKED``: hashes met once in the bundle, those met repeatedly, and
    those to answer for (all of them if ``asked`` is None), by range."""
    values, n = np.unique(hashes, return_counts=True)
    wanted = None if asked is None else np.unique(asked)
    width = (1 << 64) // parts + 1
    bounds = np.array([i * width for i in range(1, parts)], dtype=np.uint64)
    repeated = n > 1
    cut = lambda x: [to_bytes(part) for part in np.split(x, np.searchsorted(x, bounds))]
    once, again = cut(values[~repeated]), cut(values[repeated])
    questions = [None] * parts if wanted is None else cut(wanted)
    rows = [(bundle, i, o, a, q) for i, (o, a, q) in enumerate(zip(once, again, questions)) if o or a]
    columns = zip(*rows) if rows else [()] * 5
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["bundle", "part", "once", "again", "asked"])


def _recurring(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("bundle", "once", "again", "asked")))]
    values = np.sort(np.concatenate([from_bytes(x) for _, o, a, _ in rows for x in (o, a, a)]))
    shared = np.unique(values[1:][values[1:] == values[:-1]])
    for bundle, once, again, asked in rows:
        wanted = np.concatenate([from_bytes(once), from_bytes(again)]) if asked is None else from_bytes(asked)
        known = wanted[contains(shared, wanted)]
        if len(known):
            yield pa.RecordBatch.from_arrays([pa.array([bundle], pa.int32()), pa.array([to_bytes(np.sort(known))], pa.binary())], names=["bundle", "hashes"])


def recurring(packed: DataFrame) -> DataFrame:
    """For each bundle those of the hashes it asked for that occur at least twice over all bundles."""
    return packed.groupBy("part").applyInArrow(_recurring, "bundle int, hashes binary")


def unpack(table: pa.Table) -> np.ndarray:
    """Sorted hashes from the rows that ``recurring`` returned for one bundle."""
    return np.sort(np.concatenate([np.zeros(0, "<u8"), *map(from_bytes, table.column("hashes").to_pylist())]))


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among the ordered ones."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values
