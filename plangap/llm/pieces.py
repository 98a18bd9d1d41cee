"""SentencePiece encoding and decoding of whole texts with a BPE vocabulary.

The distinct words of a batch are joined into one text and indexed by a suffix
array.  A binary search for every piece of the vocabulary gives all places where
it occurs: the edges of a lattice over the characters.  Sorted by word, merge
rank and position, the edges are relaxed until none applies: an edge joins the
two neighbouring tokens that make up its piece, best rank first in each word.
What no piece covers is written as UTF-8 byte pieces.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# Characters of distinct words indexed together, texts' characters handled
# together, and words whose encoding a task remembers.
INDEXED, HANDLED, REMEMBERED = 1 << 18, 1 << 20, 1 << 18
# Piece ids decoded together.
DECODED = 1 << 19


# Characters, of 21 bits each, compared as one number.
PACKED = 3


def _packed(characters: Sequence[np.ndarray]) -> np.ndarray:
    first, second, third = (c.astype(np.uint64) for c in characters)
    return first << np.uint64(42) | second << np.uint64(21) | third


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, with their merge ranks; ``None`` for ids that text cannot match."""

    pieces: tuple[str | None, ...]
    ranks: np.ndarray
    output: tuple[bytes, ...]
    byte_ids: np.ndarray

    @cached_property
    def matched(self) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Ids and lengths of the matchable pieces in lexical order, and their characters.

        Characters are compared ``PACKED`` at a time.  For each such part: the rows of the
        pieces that reach it, the part as one number, and a mask of the places it fills."""
        order = sorted((p, i) for i, p in enumerate(self.pieces) if p)
        ids, lengths = np.array([i for _, i in order]), np.array([len(p) for p, _ in order])
        width = -(-int(lengths.max()) // PACKED) * PACKED
        codes = np.zeros((len(order), width), dtype=np.uint64)
        for row, (piece, _) in enumerate(order):
            codes[row, : len(piece)] = [ord(c) for c in piece]
        filled = np.where(np.arange(width) < lengths[:, None], np.uint64(0x1FFFFF), np.uint64(0))
        parts = []
        for begin in range(0, width, PACKED):
            rows = np.flatnonzero(lengths > begin)
            parts.append((rows, *(_packed(x[rows, begin : begin + PACKED].T) for x in (codes, filled))))
        return ids, lengths, parts

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces in a row, and where each begins and how many it has."""
        sizes = np.array([len(b) for b in self.output])
        return np.frombuffer(b"".join(self.output), np.uint8), np.cumsum(sizes) - sizes, sizes

    @cached_property
    def word(self) -> re.Pattern:
        """Stretches that no piece reaches across."""
        long = [p for p in self.pieces if p and len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in long):
            return re.compile(r"(?s).+")
        line = "" if any("\n" in p for p in long) else "\n"
        whole = f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + (line and f"|{line}")
        # A word ends before a mark that no piece has after a letter.
        reached = {b for p in long for a, b in zip(p, p[1:]) if re.match(r"[^\W\d_]", a)}
        marks = re.escape("".join(c for c in string.punctuation if c not in reached))
        return re.compile(rf"{SPACE}*[^\W\d_]+(?=[{marks}])|{whole}" if marks else whole)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece BPE model that leaves text as it is but for its spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
        raise ValueError(f"{model_file} changes text before it encodes it, which is not supported")
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    pieces = [None if special[i] or model.is_byte(i) else model.id_to_piece(i) for i in ids]
    by_score = np.argsort([-model.get_score(i) for i in ids], kind="stable")
    ranks = np.empty(len(pieces), dtype=np.int32)
    ranks[by_score] = np.arange(len(pieces))
    output = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else (pieces[i] or "").replace(SPACE, " ").encode() for i in ids]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    return Vocabulary(tuple(pieces), ranks, tuple(output), byte_ids)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` characters that follow (ties in any order)."""
    padded = np.append(codes, np.zeros(PACKED, codes.dtype))
    key, seen = _packed([padded[i : len(codes) + i] for i in range(PACKED)]).view(np.int64), PACKED
    while True:
        order = np.argsort(key)
        if seen >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(key), dtype=np.int64)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))[: len(key)]
        ahead = np.append(rank[seen:] + 1, np.zeros(min(seen, len(rank)), np.int64))[: len(rank)]
        key = rank * (len(rank) + 1) + ahead
        seen *= 2


def occurrences(codes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and id of every occurrence of every piece."""
    ids, lengths, parts = vocabulary.matched
    depth = PACKED * len(parts)
    order = suffix_array(codes, int(lengths.max()))
    padded = np.append(codes, np.zeros(depth + PACKED, codes.dtype))
    ahead = _packed([padded[i : len(padded) - PACKED + i] for i in range(PACKED)])

    def bound(after: bool) -> np.ndarray:
        """First suffix that is not before (or is after) each piece and its continuations."""
        low, high = np.zeros(len(ids), np.int64), np.full(len(ids), len(order))
        while (low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, len(order) - 1)]
            smaller, equal = np.zeros(len(ids), bool), np.ones(len(ids), bool)
            for i, (rows, piece, mask) in enumerate(parts):
                here = ahead[at[rows] + PACKED * i] & mask
                smaller[rows] |= equal[rows] & (here < piece)
                equal[rows] &= here == piece
            right = (smaller | equal if after else smaller) & (low < high)
            low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(middle, high))
        return low

    first, last = bound(False), bound(True)
    count = last - first
    at = order[_ragged(first, count)]
    return tuple(x.astype(np.int32) for x in (at, at + np.repeat(lengths, count), np.repeat(ids, count)))


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of many stretches in a row."""
    return np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in a row, and how many each word has."""
    joined = "\0".join(words) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    begins = np.cumsum([0] + [len(w) + 1 for w in words])
    word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(begins))
    start, end, piece = occurrences(codes, vocabulary)
    single = end - start == 1
    token = np.full(len(codes) + 1, -1)  # id of the token that begins at a character
    token[start[single]] = piece[single]
    start, end, piece = start[~single], end[~single], piece[~single]
    rank = vocabulary.ranks[piece]
    by = np.lexsort((start, rank, word[start]))
    start, end, piece, rank, of = start[by], end[by], piece[by], rank[by], word[start[by]]
    cut = np.ones(len(codes) + 1, dtype=bool)
    while len(start):
        before = np.cumsum(cut) - cut  # token boundaries to the left of each place
        inner = before[end] - before[start] - 1
        live = cut[start] & cut[end] & (inner > 0)
        start, end, piece, rank, of, inner = (x[live] for x in (start, end, piece, rank, of, inner))
        ready = np.flatnonzero(inner == 1)
        if not len(ready):
            break
        words_ready = of[ready]
        leads = np.append(True, words_ready[1:] != words_ready[:-1])
        best = rank[ready][leads][np.cumsum(leads) - 1]
        ready = ready[rank[ready] == best]
        # Of a run of overlapping equal pairs, every other one is joined, from the left.
        index = before[start[ready]]
        runs = np.append(True, np.diff(index) != 1)
        place = np.arange(len(ready))
        ready = ready[(place - place[runs][np.cumsum(runs) - 1]) % 2 == 0]
        borders = np.flatnonzero(cut)
        cut[borders[before[start[ready]] + 1]] = False
        token[start[ready]] = piece[ready]
    at = np.flatnonzero(cut[:-1])
    at = np.delete(at, np.searchsorted(at, begins[1:] - 1))  # the separators
    ids, of = token[at], word[at]
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        spelled = [chr(c).encode("utf-8", "replace") for c in codes[at[unknown]]]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = [len(b) for b in spelled]
        ids, of, known = np.repeat(ids, sizes), np.repeat(of, sizes), np.repeat(ids >= 0, sizes)
        ids[~known] = vocabulary.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return ids.astype(np.int32), np.bincount(of, minlength=len(words))


class Encoder:
    """Encodes texts, remembering the words met so far up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        found = []
        begin = size = 0
        for i, word in enumerate(words):
            size += len(word) + 1
            if size >= INDEXED or i == len(words) - 1:
                found.append(encode_words(words[begin : i + 1], self.vocabulary))
                begin, size = i + 1, 0
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in found)])

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and how many each text has."""
        split = [self.vocabulary.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        self.learn(sorted(set().union(*split) - self.known.keys(), key=len))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = self.sizes[words]
        starts = (np.cumsum(self.sizes) - self.sizes)[words]
        sums = np.append(0, np.cumsum(sizes))
        return self.ids[_ragged(starts, sizes)], np.diff(sums[np.cumsum([0] + [len(s) for s in split])])


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this Python worker, which later tasks use again."""
    key = hash((vocabulary.pieces, vocabulary.ranks.tobytes()))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def _portions(texts: list[str | None]) -> Iterable[list[str | None]]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= HANDLED or i == len(texts) - 1:
            yield texts[begin : i + 1]
            begin, size = i + 1, 0


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """A struct of ``ids``, the piece ids of a text column, and ``round_trip``, whether
    they give the text back.  An empty text has no ids; a null text gives null ids
    and counts as given back."""

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            texts, parts, same = batch.to_pylist(), [], []
            for portion in _portions(texts):
                ids, sizes = encoder(portion)
                parts.append((ids, sizes))
                same += [t is None or t == back for t, back in zip(portion, decode_ids(ids, np.cumsum(sizes), vocabulary))]
            values = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
            offsets = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in parts)])).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()), mask=pa.array([t is None for t in texts], pa.bool_()))
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], names=["ids", "round_trip"])

    return to_ids(text)


def decode_ids(ids: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The texts whose piece ids stand in a row in ``ids`` and stop at ``ends``, each
    without the space put before its first word."""
    data, starts, sizes = vocabulary.spelling
    written = sizes[ids]
    text = data[_ragged(starts[ids], written)].tobytes()
    cuts = np.append(0, np.cumsum(written))[np.append(0, ends)].tolist()
    return [text[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:])]


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of a column of piece ids; null for null.  Special ids give no text."""

    @F.arrow_udf("string")
    def to_text(column: pa.Array) -> pa.Array:
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64)
        values, texts, row = column.flatten().to_numpy(), [], 0
        while row < len(column):
            begin = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, begin + DECODED)))
            texts += decode_ids(values[begin : ends[stop - 1]], ends[row:stop] - begin, vocabulary)
            row = stop
        return pa.array([t if valid else None for t, valid in zip(texts, column.is_valid().to_pylist())], pa.string())

    return to_text(ids)
