"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers spell the same bytes, so every byte offset where tokens of both end
cuts a text into groups, and the tokens of a group are linked.  Most groups hold one
token of each side with the same bytes.  An array made once from the vocabularies maps
each id of the first tokenizer to the id of the second with the same bytes; links that
follow it are counted in vectors as long as the vocabulary.  Only the other links are
shuffled as pairs, once for each chunk of documents that holds them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plangap.llm.portions import portions
from plangap.session import new_work_dir

# The split pattern of byte-level BPE files that use their own pattern.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters of text whose documents are scored together.
CHUNK = 1 << 23


class ByteTokenizer:
    """A byte-level BPE vocabulary from the text of its JSON file."""

    def __init__(self, content: str):
        model = json.loads(content)
        if model["model"]["type"] != "BPE" or model["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} or model["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies that leave text as it is are supported")
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.spelling = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.spelling[i] = token
        self.model = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text after a space."""
        return [self.model.encode_ordinary(" " + t) if t else [] for t in texts]


class PieceTokenizer:
    """A SentencePiece vocabulary, which puts a space before each text, from the bytes of its model file."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.spelling = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Links between the tokens of a byte-level and a piece vocabulary."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.a, self.b = ByteTokenizer(byte_json), PieceTokenizer(piece_model)
        ids = {token: i for i, token in reversed(list(enumerate(self.b.spelling))) if token}
        ids |= {token: i for i, token in enumerate(self.b.spelling) if token and not self.b.model.is_byte(i)}
        #: For each id of the first vocabulary, the id with the same bytes in the second, or -1.
        self.same = np.array([ids.get(token, -1) for token in self.a.spelling])

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(token) for token in x.spelling]) for x in (self.a, self.b))

    @cached_property
    def written(self) -> np.ndarray:
        """Decimal ids, each followed by a comma, a bar or a semicolon."""
        size = max(len(self.a.spelling), len(self.b.spelling))
        return np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], dtype=object)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both vocabularies; none where either does not give the text back."""
        both = self.a.encode(texts), self.b.encode(texts)
        for i, text in enumerate(texts):
            data = b" " + text.encode() if text else b""
            if any(b"".join(map(x.spelling.__getitem__, ids[i])) != data for x, ids in zip((self.a, self.b), both)):
                both[0][i] = both[1][i] = []
        return both

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its numbers of tokens, groups and links, and its groups as text;
        then text, pair and weight of every distinct link.  A pair is written as one number."""
        encoded = self.encode(texts)
        n_a, n_b = (np.array([len(ids) for ids in x], np.int64) for x in encoded)
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in encoded)
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        reached = np.zeros(int(end_a[-1]) + 1 if len(a) else 1, np.uint8)
        reached[end_a] += 1
        reached[end_b] += 1
        last_a, last_b = reached[end_a] == 2, reached[end_b] == 2
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        text = np.repeat(np.arange(len(texts)), n_a)[last_a]
        in_a, in_b = np.bincount(group_a, minlength=len(text)), np.bincount(group_b, minlength=len(text))

        size = len(self.written) // 3
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + size * last_a
        order[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + 2 * size * last_b
        tokens, ends = self.written[order].tolist(), np.cumsum(n_a + n_b).tolist()
        groups = ["".join(tokens[i:j])[:-1] for i, j in zip([0, *ends], ends)]

        single = (in_a == 1) & (in_b == 1)
        of, pair, weight = self._crossed(group_a, a, group_b, b, ~single)
        of = np.append(text[of], text[single])
        pair = np.append(pair, a[single[group_a]] * size + b[single[group_b]])
        weight = np.append(weight, np.ones(int(single.sum()), np.int64))
        key = of * size**2 + pair
        by = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[by], prepend=-1))
        totals = np.add.reduceat(weight[by], starts) if len(starts) else weight
        counts = np.vstack([n_a, n_b, np.bincount(text, minlength=len(texts)), np.bincount(text, in_a * in_b, len(texts)).astype(np.int64)])
        return counts, groups, of[by][starts], pair[by][starts], totals

    def _crossed(self, group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, pair and weight of the links in the ``wanted`` groups, from the distinct
        tokens of each group, so that a token repeated in a long group is crossed once."""
        size = len(self.written) // 3
        sides = []
        for group, ids in ((group_a, a), (group_b, b)):
            key, count = np.unique((group * size + ids)[wanted[group]], return_counts=True)
            sides.append((key // size, key % size, count))
        (of_a, a, times_a), (of_b, b, times_b) = sides
        first, partners = np.searchsorted(of_b, of_a), np.bincount(of_b, minlength=len(wanted))[of_a]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) + np.repeat(first - (np.cumsum(partners) - partners), partners)
        return of_a[left], a[left] * size + b[right], times_a[left] * times_b[right]


@lru_cache(maxsize=1)
def _aligner(byte_json: str, piece_model: bytes) -> Aligner:
    """The aligner of this Python worker, which later tasks use again."""
    return Aligner(byte_json, piece_model)


def _lists(of: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """``n`` lists with the ``values`` of each, which are sorted by list."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)).astype(np.int32)), pa.array(values))


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = "chunk bigint, " + "".join(f"{c} bigint, " for c in COUNTS) + "groups_sha256 string, same_ids array<int>, same_n array<int>, pairs array<bigint>, pair_n array<int>"
SCORES = ["n_best", "count_sum"]


def align_tokens(docs: DataFrame, id_col: str, text_col: str, byte_json: str, piece_model: bytes) -> DataFrame:
    """One row per row of ``docs`` with ``id_col`` and the alignment of its tokens.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links, that is
    all pairs of occurrences of tokens within a group.  ``groups_sha256`` is the digest of
    the groups written as ``a1,a2|b1;a3|b2``.  The count of a pair of ids is the number of
    rows that hold it linked: ``count_sum`` adds it up over the links of a row, and
    ``n_best`` counts the links whose pair has the highest count of its first id.  Texts
    that are null, empty or not given back by both vocabularies have no tokens: zeros and
    an empty digest.

    The vocabularies are passed as the contents of their files, so executors need no copy.
    """
    spark = docs.sparkSession
    size = len(_aligner(byte_json, piece_model).written) // 3

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = _aligner(byte_json, piece_model), 0
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in portions(texts):
                counts, groups, of, pair, weight = aligner.align(texts[part])
                chunk = (TaskContext.get().partitionId() << 32) + held // CHUNK
                held += sum(map(len, texts[part]))
                regular = aligner.same[pair // size] == pair % size
                n = len(groups)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part],
                        pa.array(np.full(n, chunk)),
                        *map(pa.array, counts),
                        pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                        _lists(of[regular], (pair[regular] // size).astype(np.int32), n),
                        _lists(of[regular], weight[regular].astype(np.int32), n),
                        _lists(of[~regular], pair[~regular], n),
                        _lists(of[~regular], weight[~regular].astype(np.int32), n),
                    ],
                    names=["id", *[x.split()[0] for x in ALIGNED.split(", ")]],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    path = new_work_dir(spark, "aligned")
    docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(align, f"id {id_type}, {ALIGNED}").write.parquet(path)
    aligned = spark.read.parquet(path)

    pairs = aligned.select(F.col("chunk").alias("asker"), F.explode("pairs").alias("pair")).groupBy("asker", "pair").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("n"))
    same, best = _vocabulary_counts(aligned, totals, size)
    asked = pairs.select("asker", "pair").join(totals, "pair")

    def score(key: tuple[pa.Scalar, ...], rows: pa.Table, answers: pa.Table) -> pa.Table:
        known, counts = (answers.column(c).to_numpy() for c in ("pair", "n"))
        by = np.argsort(known)
        known, counts = known[by], counts[by]
        ids, same_n, pair, pair_n = (rows.column(c).combine_chunks() for c in ("same_ids", "same_n", "pairs", "pair_n"))
        a, p = ids.flatten().to_numpy(), pair.flatten().to_numpy()
        found = [np.zeros(len(rows), np.int64) for _ in SCORES]
        for lists, token, count, times in ((ids, a, same[a], same_n), (pair, p // size, counts[np.searchsorted(known, p)] if len(p) else p, pair_n)):
            weight = times.flatten().to_numpy().astype(np.int64)
            ends = np.cumsum(lists.value_lengths().to_numpy())
            for total, values in zip(found, (weight * (count == best[token]), weight * count)):
                sums = np.append(0, np.cumsum(values))
                total += sums[ends] - sums[np.append(0, ends[:-1])]
        return rows.select(["id", *COUNTS, "groups_sha256"]).append_column(SCORES[0], pa.array(found[0])).append_column(SCORES[1], pa.array(found[1]))

    schema = f"id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", groups_sha256 string, " + ", ".join(f"{c} bigint" for c in SCORES)
    scored = aligned.groupBy("chunk").cogroup(asked.groupBy("asker")).applyInArrow(score, schema)
    return scored.select(F.col("id").alias(id_col), *COUNTS, *SCORES, "groups_sha256")


def _vocabulary_counts(aligned: DataFrame, totals: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each id of the first vocabulary, the count of its pair with the same bytes, and
    its highest count with any partner: two vectors as long as the vocabulary."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["a", "n"])

    def vector(rows: DataFrame) -> np.ndarray:
        values = np.zeros(size, np.int64)
        table = rows.toArrow()
        values[table.column(0).to_numpy()] = table.column(1).to_numpy()
        return values

    same = vector(aligned.select("same_ids").mapInArrow(counted, "a bigint, n bigint").groupBy("a").agg(F.sum("n")))
    odd = vector(totals.groupBy(F.expr(f"pair div {size}").alias("a")).agg(F.max("n")))
    return same, np.maximum(same, odd)
