"""A plain statement of token alignment, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer


def _byte_of() -> dict[str, int]:
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def alignment(texts: list[str | None], byte_json: str, piece_model: str) -> list[tuple]:
    """Per text: tokens of both, groups, links, links with the highest count, sum of counts, digest."""
    a_model, b_model = Tokenizer.from_file(byte_json), sentencepiece.SentencePieceProcessor(model_file=piece_model)
    a_model.encode_special_tokens = True
    byte = _byte_of()
    spell_a = lambda i: bytes(byte[c] for c in a_model.id_to_token(i))
    spell_b = lambda i: bytes([int(m[1], 16)]) if (m := re.fullmatch("<0x(..)>", b_model.id_to_piece(i))) else b_model.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        if text and not b"".join(map(spell_a, a)) == b"".join(map(spell_b, b)) == (" " + text).encode():
            a, b = [], []
        groups, x, y, i, j, at_a, at_b = [], 0, 0, 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b:
                at_a, i = at_a + len(spell_a(a[i])), i + 1
            else:
                at_b, j = at_b + len(spell_b(b[j])), j + 1
            if at_a == at_b:
                groups.append((a[x:i], b[y:j]))
                x, y = i, j
        found.append((a, b, groups, Counter((p, q) for ga, gb in groups for p in ga for q in gb)))
    count = Counter(pair for *_, links in found for pair in links)
    best = {}
    for (p, _), n in count.items():
        best[p] = max(best.get(p, 0), n)
    out = []
    for a, b, groups, links in found:
        written = ";".join(f"{','.join(map(str, ga))}|{','.join(map(str, gb))}" for ga, gb in groups)
        out.append(
            (
                len(a), len(b), len(groups), sum(links.values()),
                sum(n for pair, n in links.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in links.items()),
                hashlib.sha256(written.encode()).hexdigest() if written else "",
            )
        )
    return out
