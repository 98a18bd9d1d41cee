"""Plain-Python statements of what the operators return, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
SPACE = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repeated_lines(docs: dict[int, str | None], min_chars: int = 20, min_docs: int = 3) -> dict[int, tuple]:
    """Per document: lines, dropped lines, kept text."""
    key = lambda line: line.strip(SPACE).translate(UPPER)
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs and i != max(holders[key(line)])
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(i, x)]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def contamination(docs: dict[int, str | None], items: list[tuple], width: int = 10) -> dict[int, tuple]:
    """Per document: words, hit words, sorted ids of the items found."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for at in range(max(len(w) - width, 0) + 1 if w else 0):
            windows[tuple(w[at : at + width])].add(str(item))
    out = {}
    for i, text in docs.items():
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if (window := tuple(w[at : at + n])) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[window]
        out[i] = (len(w), len(hit), sorted(found))
    return out


def repeated_passages(docs: dict[int, str | None], width: int = 35) -> dict[int, tuple]:
    """Per document: words, removed words, kept words joined by a space."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs.items()}
    seen = Counter(tuple(w[a : a + width]) for w in words.values() for a in range(len(w) - width + 1))
    out = {}
    for i, w in words.items():
        gone = {p for a in range(len(w) - width + 1) if seen[tuple(w[a : a + width])] > 1 for p in range(a, a + width)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def simhash(text: str | None, length: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    shingles = [" ".join(words[a : a + length]) for a in range(max(len(words) - length, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(docs: dict[int, str | None], max_bits: int = 2) -> dict[int, tuple]:
    """Per document: fingerprint and smallest reachable id."""
    prints = {i: simhash(t) for i, t in docs.items()}
    group = {i: i for i in docs}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(docs)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (prints[i], root(i)) for i in docs}
