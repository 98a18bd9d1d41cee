"""Fill-in-the-middle texts: a document cut in three, with its middle moved to the end.

Cuts fall between units, which are words with the white space before them, so no
word is broken.  Every character of a batch of texts gets a class: inside a word,
last of a word, white space, or white space that ends its text.  A wavelet matrix
over the classes counts any class before any place.  The ranks of the two closing
classes add up to the units before a place, and a bisection on that sum finds the
place where a wanted number of units is complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plangap.llm.portions import portions

INSIDE, WORD_END, BLANK, LAST_BLANK = range(4)
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WaveletMatrix:
    """Counts how often a symbol stands before a place, in two lookups a bit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.append(np.packbits(ones), np.uint8(0))
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before each of ``places``."""
        begin, end = np.zeros(1, np.int64), places
        for bit, packed, before, zeros in self.levels:
            ones = [before[at >> 3] + np.bitwise_count(packed[at >> 3] >> (8 - (at & 7)).astype(np.uint8)) for at in (begin, end)]
            begin, end = (zeros + n if symbol >> bit & 1 else at - n for at, n in zip((begin, end), ones))
        return end - begin


def character_classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each character of texts that stand in a row and stop at ``ends``."""
    blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    closing = np.append(blank[1:], True)
    last = ends[np.diff(ends, prepend=0) > 0] - 1
    closing[last] = True
    classes = np.where(blank, BLANK, np.where(closing, WORD_END, INSIDE)).astype(np.uint8)
    classes[last[blank[last]]] = LAST_BLANK
    return classes


def cut_places(texts: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and for each row of ``draws`` the places after as many units
    as the draw leaves when divided by the number of possible cuts."""
    ends = np.cumsum([len(t) for t in texts])
    starts = np.append(0, ends[:-1])
    matrix = WaveletMatrix(character_classes(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), ends), 2)

    def complete(places: np.ndarray) -> np.ndarray:
        return matrix.rank(WORD_END, places) + matrix.rank(LAST_BLANK, places)

    before = complete(starts)
    units = complete(ends) - before
    wanted = before + draws % (units + 1)
    low, high = np.broadcast_to(starts, draws.shape), np.broadcast_to(ends, draws.shape)
    while (low < high).any():
        middle = (low + high) // 2
        enough = complete(middle) >= wanted
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    return units, low - starts


def cuts(text: Column, first: Column, second: Column) -> Column:
    """A struct of ``units`` and of the two places, in characters, where ``text`` is cut:
    after ``first`` and after ``second`` units, both taken modulo the units plus one."""

    @F.arrow_udf("units bigint, a bigint, b bigint")
    def find(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, *draws in batches:
            texts = [t or "" for t in batch.to_pylist()]
            drawn = np.stack([d.to_numpy(zero_copy_only=False) for d in draws])
            found = [np.zeros((3, 0), np.int64)]
            for part in portions(texts):
                units, places = cut_places(texts[part], drawn[:, part])
                found.append(np.vstack([units, np.sort(places, axis=0)]))
            yield pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["units", "a", "b"])

    return find(text, first, second)


def fill_in_middle(text: Column, key: Column, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> Column:
    """A struct of ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are cut at two random places; of those, ``suffix_first``
    percent take the form ``spm``, which shows the suffix before the prefix, the others
    ``psm``.  The rest, empty texts and texts that hold a marker stay ``plain``, with
    null lengths.  Only ``seed`` and ``key`` decide, so a rerun gives the same texts;
    a null key counts as an empty one, a null text as an empty text.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    first, second, chance, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4))
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (chance % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")

    def arranged(x: Column) -> Column:
        text, form, first, second = x["text"], x["form"], x["at"]["a"], x["at"]["b"]
        prefix = F.substring(text, F.lit(1), first.cast("int"))
        middle = F.substring(text, first.cast("int") + 1, (second - first).cast("int"))
        suffix = F.substring(text, second.cast("int") + 1, F.length(text))
        return F.struct(
            x["at"]["units"].alias("units"),
            form.alias("form"),
            F.when(form != "plain", first).alias("prefix_chars"),
            F.when(form != "plain", second - first).alias("middle_chars"),
            F.when(form == "plain", text)
            .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .alias("output"),
        )

    given = F.struct(text.alias("text"), form.alias("form"), cuts(text, first, second).alias("at"))
    return F.transform(F.array(given), arranged)[0]


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` has put into ``output``."""

    def between(begin: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), begin, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
