"""Language identification by error-correcting output codes.

Every known language gets a codeword of +1/-1 bits.  For each bit one binary
classifier over hashed letter trigrams (naive Bayes with equal language priors)
predicts on which side of the split a text lies.  Decoding compares the
predicted margins with every codeword under the logistic loss and takes the
nearest one, so a single wrong bit does not change the answer; a text whose two
nearest codewords are almost equally near is flagged as ambiguous.

``fit`` learns from about ``per_language`` texts of each language, drawn by hash,
which bounds what is counted and the model's size.  ``predict`` adds columns to every row and reads whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
# Characters handled at once inside a batch: bounds the margins held in memory.
CHUNK_CHARS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """``codes``: languages x bits of +1/-1; ``weights``: trigram bucket x bits."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray


@cache
def _letter_table() -> np.ndarray:
    """Code point to its lower-case letter, or 0 for anything that is not a letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for cp in range(0x110000):
        ch = chr(cp)
        if ch.isalpha():
            low = ch.lower()
            table[cp] = ord(low) if len(low) == 1 else cp
    return table


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all texts in a row, whether each one is centred on a
    letter, and the offset at which each text begins."""
    joined = "\0\0" + "".join(t + "\0" for t in texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = _letter_table()[np.minimum(codes, 0x10FFFF)].astype(np.uint64)
    mixed = letters[:-2] * np.uint64(0x9E3779B97F4A7C15)
    mixed += letters[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed += letters[2:] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    return (mixed >> np.uint64(48)).astype(np.int64), letters[1:-1] != 0, starts


def codewords(n: int) -> np.ndarray:
    """``n`` distinct rows of +1/-1: all splits for up to five languages, else the
    best-separated of a fixed series of random codes."""
    if n <= 5:
        splits = range(1, 1 << (n - 1)) if n > 1 else range(0)
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(n)], dtype=np.int8).reshape(n, len(splits))
    rng = np.random.default_rng(n)
    bits = int(np.ceil(10 * np.log2(n)))
    best, apart = None, -1
    for _ in range(50):
        code = rng.choice(np.array([-1, 1], dtype=np.int8), size=(n, bits))
        code = code[:, np.abs(code.sum(axis=0)) < n]  # a bit equal for all languages says nothing
        agree = code.astype(np.int32) @ code.T.astype(np.int32)
        distance = int((code.shape[1] - agree)[~np.eye(n, dtype=bool)].min())
        if distance > apart:
            best, apart = code, distance
    return best


def fit(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = 2000) -> LanguageModel:
    """Learn from rows with a text and a language; other rows are ignored.

    Of languages with more rows, a share that gives about ``per_language`` is drawn by
    hash where the rows lie, so a frequent language costs no task more than any other.
    With no usable row the model knows no language and answers ``und``.
    """
    text, lang = F.col(text_col), F.col(lang_col)
    rows = labelled.where(text.isNotNull() & lang.isNotNull())
    # The model has a codeword for each language, so their list is short enough for the driver.
    shares = {r.lang: min(1.0, per_language / r["count"]) for r in rows.groupBy(lang.alias("lang")).count().collect()}
    share_of = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else F.create_map(F.lit(""), F.lit(0.0))
    drawn = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 32)) / (1 << 32)
    sample = rows.where(drawn < F.try_element_at(share_of, lang)).select(text.alias("text"), lang.alias("lang"))

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                bucket, centred, _ = _trigrams([text])
                counts = seen.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                counts += np.bincount(bucket[centred], minlength=BUCKETS)
        for lang, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(counts[at], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    counts = sample.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    return _train(counts.toArrow())


def _train(counts: pa.Table) -> LanguageModel:
    langs = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((len(langs), BUCKETS), 0.0)
    index = {lang: i for i, lang in enumerate(langs)}
    rows = np.array([index[x] for x in counts.column("lang").to_pylist()], dtype=np.int64)
    table[rows, counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    share = (table + 0.05) / (table + 0.05).sum(axis=1, keepdims=True)
    codes = codewords(len(langs))
    weights = np.zeros((BUCKETS, codes.shape[1]), dtype=np.float32)
    for bit in range(codes.shape[1]):
        side = codes[:, bit] > 0
        weights[:, bit] = np.log(share[side].mean(axis=0)) - np.log(share[~side].mean(axis=0))
    return LanguageModel(tuple(langs), codes, weights)


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row of margins, its share of the weight among all
    codewords (0 to 1), and the loss by which the runner-up is farther."""
    loss = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in codes], axis=1)
    best = loss.argmin(axis=1)
    ordered = np.sort(loss, axis=1)
    gap = ordered[:, 1] - ordered[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
    score = 1 / np.exp(ordered[:, :1] - ordered).sum(axis=1)
    return best, score, gap


def _margins(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Per text and bit the summed trigram evidence over the root of their number,
    and how many trigrams have a letter in the middle.  Long texts are summed in
    pieces, so memory does not grow with their length."""
    total = np.zeros((len(texts), model.weights.shape[1]))
    letters = np.zeros(len(texts), dtype=np.int64)
    pieces: list[tuple[int, str]] = []
    size = 0

    def flush():
        nonlocal size
        if pieces:
            bucket, centred, starts = _trigrams([p for _, p in pieces])
            evidence = model.weights[bucket] * centred[:, None]
            rows = [i for i, _ in pieces]
            np.add.at(total, rows, np.add.reduceat(evidence, starts[:-1], axis=0))
            np.add.at(letters, rows, np.add.reduceat(centred.astype(np.int64), starts[:-1]))
        pieces.clear()
        size = 0

    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), CHUNK_CHARS):
            piece = text[at : at + CHUNK_CHARS]
            pieces.append((i, piece))
            size += len(piece)
            if size >= CHUNK_CHARS:
                flush()
    flush()
    return total / np.sqrt(np.maximum(letters, 1))[:, None], letters


def predict(text: Column, model: LanguageModel, min_gap: float = 0.1) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    A null text, or one without any letter, is ``und`` with score 0 and not
    ambiguous; so is every text when the model knows no language.
    """
    result = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def identify(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        if not model.languages:
            return pa.array([(UNDETERMINED, 0.0, False)] * len(texts), result)
        margins, letters = _margins(texts, model)
        best, score, gap = decode(margins, model.codes)
        known = letters > 0
        return pa.StructArray.from_arrays(
            [
                pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, score, 0.0), pa.float64()),
                pa.array(known & (gap < min_gap), pa.bool_()),
            ],
            names=["lang", "score", "ambiguous"],
        )

    # Declared so that a filter on the answer does not compute it a second time.
    return identify.asNondeterministic()(text)
