"""Decoding of emission source codes to display labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from plangap.config import SOURCE_CATEGORY_LABELS


def decode_labels(c: Column | str, labels: Mapping[str, str] = SOURCE_CATEGORY_LABELS) -> Column:
    """Label of a known code (exact match); unknown codes pass through, null stays null."""
    code = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)
