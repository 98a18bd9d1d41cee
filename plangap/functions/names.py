"""Normalised facility-name keys.

Names differ between sources in case, punctuation, legal suffix and spacing.
The key lower-cases the name, deletes dots and commas (so ``Acme,Inc.`` gives
``acmeinc``), deletes legal-form words wherever they stand, collapses every
white-space run (the no-break space too) to one space and trims.  Accents and
hyphens stay.  A null name gives the empty key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plangap.config import LEGAL_SUFFIXES


def suffix_pattern(suffixes: Sequence[str] = LEGAL_SUFFIXES) -> str:
    """Unicode-aware whole-word pattern for the given suffix words."""
    words = sorted({s.replace(".", "").lower() for s in suffixes if s.replace(".", "")}, key=len, reverse=True)
    return r"(?U)\b(" + "|".join(words) + r")\b"


def normalize_name(c: Column | str, suffixes: Sequence[str] = LEGAL_SUFFIXES) -> Column:
    name = F.col(c) if isinstance(c, str) else c
    key = F.lower(F.coalesce(name, F.lit("")))
    key = F.regexp_replace(key, r"[.,]", "")
    key = F.regexp_replace(key, suffix_pattern(suffixes), "")
    key = F.regexp_replace(key, r"(?U)\s+", " ")
    return F.trim(key)
