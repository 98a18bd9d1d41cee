"""Removal of benchmark passages from training text.

Every normalised word window of the benchmark is filed under the hashes of the
blocks of half its width that it contains; this table is broadcast when it is
small.  A window that stands in a document covers a whole aligned block there, so
it is enough to look up each document's non-overlapping blocks.  What they suggest
is compared word by word with the text before it counts.  Everything runs as
built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    # Plain ASCII text, where no other letter can change, takes the faster function.
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(low, F.lit("")), f"{SEPARATORS}+"), lambda w: w != "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _block(width: int) -> int:
    """The longest block of which every window of ``width`` words covers an aligned one."""
    return (width + 1) // 2


def _block_hash(hashes: Column, start: Column, length: int) -> Column:
    """Hash of ``length`` words from ``start``, out of the words' own hashes."""
    return F.xxhash64(F.lit(length), *[F.get(hashes, start + i) for i in range(length)])


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, width: int = 10) -> DataFrame:
    """One row per distinct window: its ``words`` and the ids of the ``items`` holding it.

    An item of fewer words than ``width`` is one window; one without words has none.
    """
    tokens = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - width, F.lit(0)))
    windows = tokens.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i + 1, width))).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item").alias("items"))


def _filed(windows: DataFrame, widths: list[int]) -> DataFrame:
    """The windows under the ``hash`` of every block in them, ``offset`` words from their start."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    blocks = lambda n: F.transform(
        F.sequence(F.lit(0), F.lit(n - _block(n))), lambda i: F.struct(i.alias("offset"), _block_hash(F.col("_h"), i, _block(n)).alias("hash"))
    )
    by_width = F.coalesce(*[F.when(F.size("words") == n, blocks(n)) for n in widths])
    return windows.withColumn("_h", hashes).select("words", "items", F.inline(by_width))


def _aligned_blocks(hashes: Column, length: int) -> Column:
    """``start`` and ``hash`` of the non-overlapping blocks of ``length`` words."""
    last = F.size(hashes) - length
    block = lambda i: F.struct(i.alias("start"), _block_hash(hashes, i, length).alias("hash"))
    none = F.array().cast("array<struct<start:int,hash:bigint>>")
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last, F.lit(length)), block)).otherwise(none)


def _covered(spans: Column) -> Column:
    """How many positions the ``[start, end)`` spans cover together."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["end"] - F.greatest(done["end"], s["start"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], s["end"]).alias("end"),
        ),
        lambda done: done["n"],
    )


def _without(text: Column, spans: Column) -> Column:
    """The text without the words inside the spans and the separators before them."""
    pieces = F.regexp_extract_all(text, F.lit(f"{SEPARATORS}*{WORD}"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"])))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"{SEPARATORS}*$", 0))


def find_contamination(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    items: DataFrame,
    item_id_col: str,
    item_text_col: str,
    width: int = 10,
    broadcast_windows: int = 1_000_000,
) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit`` (words inside a benchmark window),
    ``items`` (sorted ids of the items found, as text) and ``clean_text`` (the
    text without those words).

    The window table is broadcast up to ``broadcast_windows`` windows of at most
    ``width`` words, and joined by its hashes otherwise.  Rows without an id, or
    sharing one, are each compared with their own text.  Input columns named
    like an added one are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items", "clean_text")
    windows = benchmark_windows(items, item_id_col, item_text_col, width)
    sizes = {r["n"]: r["count"] for r in windows.groupBy(F.size("words").alias("n")).count().collect()}
    widths = sorted(sizes) or [width]
    filed = _filed(windows, widths)
    filed = F.broadcast(filed) if sum(sizes.values()) <= broadcast_windows else filed

    tokens = docs.select(F.col(id_col).alias("_id"), F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)).alias("w"))
    blocks = tokens.select("_id", F.inline(F.concat(*[_aligned_blocks(F.col("w"), n) for n in sorted({_block(n) for n in widths})])))
    hit = F.struct((F.col("start") - F.col("offset")).alias("start"), "words", "items")
    hits = blocks.join(filed, "hash").where(F.col("start") >= F.col("offset")).groupBy("_id").agg(F.collect_set(hit).alias("_hits"))

    def verified(own: Column) -> Column:
        return F.filter("_hits", lambda h: F.slice(own, h["start"] + 1, F.size(h["words"])) == h["words"])

    def summary(found: Column) -> Column:
        spans = F.transform(found, lambda h: F.struct(h["start"].alias("start"), (h["start"] + F.size(h["words"])).alias("end")))
        return _let(
            spans,
            lambda s: F.struct(
                _covered(s).alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda h: h["items"])))).alias("items"),
                F.when(F.size(s) > 0, _without(docs[text_col], s)).otherwise(docs[text_col]).alias("clean_text"),
            ),
        )

    joined = docs.join(hits, docs[id_col].eqNullSafe(hits["_id"]), "left")
    checked = joined.withColumn("_found", F.when(F.col("_hits").isNotNull(), _let(_let(words(docs[text_col]), verified), summary)))
    parts = F.split(F.coalesce(docs[text_col], F.lit("")), f"{SEPARATORS}+")
    return checked.select(
        *[docs[c] for c in docs.columns],
        F.size(F.filter(parts, lambda w: w != "")).cast("bigint").alias("n_words"),
        F.coalesce("_found.n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("_found.items", F.array().cast("array<string>")).alias("items"),
        F.when(F.col("_found").isNull(), docs[text_col]).otherwise(F.col("_found.clean_text")).alias("clean_text"),
    )
