"""Texts of an Arrow batch, handled a bounded number of characters at a time."""

from __future__ import annotations

from collections.abc import Iterator

# Characters handled together.
HANDLED = 1 << 20


def portions(texts: list[str], size: int = HANDLED) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``size`` characters, or one longer text."""
    begin = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size or i == len(texts) - 1:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
